"""A corpus of pages and the rejects beside it, replaced archive by archive.

Rows go to ``root``/records/kind=page and kind=reject, each partitioned by
archive, in one write, so an archive without pages has no partition of pages.  A table of commits names the run whose rows count for
each archive.  Writing that line is what makes a run's rows valid: those of a
run that was stopped before are never seen, and an archive read again leaves
no row of its earlier reading, in either kind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "archive string, run string, committed_at timestamp"
LEDGER = "listing string, line string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_outcomes(outcomes: DataFrame, root: str, run: str, within: tuple[str, ...] = ()) -> dict[str, int]:
    """Write one run's rows (kind, archive, html and others) and count them while they are written.

    ``within`` names columns to partition by before the archive, such as year
    and month.  Returns pages, rejects and page_bytes.
    """
    seen = Observation(run)
    page = F.col("kind") == "page"
    counted = outcomes.observe(seen, F.count_if(page).alias("pages"), F.count_if(F.col("kind") == "reject").alias("rejects"),
                               F.coalesce(F.sum(F.when(page, F.octet_length("html"))), F.lit(0)).cast("long").alias("page_bytes"))
    counted.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("kind", *within, "archive").parquet(f"{root}/records")
    return dict(seen.get)


def commit(archives: DataFrame, root: str, run: str) -> None:
    """Make a run's rows valid for each of ``archives`` (archive), those without rows included."""
    archives.select("archive", F.lit(run).alias("run"), F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(f"{root}/commits")


def committed(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    """The valid rows of one kind, 'page' or 'reject'; ``schema`` lists the stored columns beside archive."""
    latest = read_or_empty(spark, f"{root}/commits", COMMITS).groupBy("archive").agg(F.max_by("run", F.struct("committed_at", "run")).alias("run"))
    rows = read_or_empty(spark, f"{root}/records", f"{schema}, run string, kind string, archive string")
    return rows.filter(F.col("kind") == kind).join(latest, ["archive", "run"], "left_semi").drop("run", "kind")


def append_ledger(finished: DataFrame, root: str) -> None:
    """Record finished archives (listing, line) so that no later run reads them again."""
    finished.select("listing", "line").write.mode("append").parquet(f"{root}/ledger")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/ledger", LEDGER)


def write_with_rejects(rows: DataFrame, folder: str) -> DataFrame:
    """Store rows in one write, those with a ``reason`` as rejects beside the good ones, and return the rejects."""
    kind = F.when(F.col("reason").isNull(), "good").otherwise("reject")
    rows.withColumn("kind", kind).write.partitionBy("kind").parquet(folder)
    schema = rows.schema.add("kind", "string")
    return rows.sparkSession.read.schema(schema).parquet(folder).filter("kind = 'reject'").drop("kind")
