"""Exact duplicates, however large one group of copies is.

Texts are compared by the SHA-256 of what remains without ASCII white space.
A Misra-Gries summary of the digests names those that may be frequent; their
true counts and winners form a small table that is broadcast, so their rows
are settled where they lie.  Only the other digests, none of which is
frequent, are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: Digests the summary reports, and those it tracks: one that holds more than
#: about one row in 3,000 cannot be missed.
REPORTED, TRACKED = 1024, 4096


def without_blanks(text: Column) -> Column:
    """The text without space, tab, line breaks, vertical tab and form feed."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), " \n\t\r\x0b\x0c", text)


def exact_duplicates(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the most characters stays, then the one with
    the smallest doc_id.  A null text equals an empty one.  Rows that repeat
    the winner's doc_id are all marked as kept.  The digests are stored once
    below ``folder``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs.select(F.col(doc_id).alias("doc_id"), F.sha2(without_blanks(whole), 256).alias("text_sha256"),
                F.length(whole).alias("size")).write.parquet(folder)
    digests = docs.sparkSession.read.parquet(folder)
    best = F.min(F.struct((-F.col("size")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    group_size = F.count("*")

    maybe = digests.agg(F.expr(f"approx_top_k(text_sha256, {REPORTED}, {TRACKED})").alias("top")) \
        .select(F.explode("top").alias("top")).select("top.item")
    frequent = digests.join(F.broadcast(maybe), F.col("text_sha256") == F.col("item")) \
        .groupBy("text_sha256").agg(best.alias("best"), group_size.alias("group_size"))
    frequent.write.parquet(f"{folder}-frequent")
    frequent = F.broadcast(docs.sparkSession.read.parquet(f"{folder}-frequent"))

    equal = Window.partitionBy("text_sha256")
    settled = digests.join(frequent, "text_sha256")
    others = digests.join(frequent, "text_sha256", "left_anti").withColumns(
        {"best": best.over(equal), "group_size": group_size.over(equal)})
    return settled.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), fresh_dir(spark, "digests"))
