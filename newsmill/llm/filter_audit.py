"""What each filter of a chain removes, for every order in which the chain can run.

A document is reduced to the set of filters that it fails.  Documents are
counted by part and set, which leaves at most 2 ** n cells a part.  A walk in
Gray code order then visits every set of active filters by switching one
filter at a time: each cell knows how many active filters it fails, and its
documents leave or rejoin the survivors when that number leaves or reaches
zero.  What a filter removes behind any others is the difference of two of the
stored states, so no order has to be run.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: ASCII white space as a regular expression.
BLANK = r"[\x20\x09-\x0D]"

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: str = "text") -> dict[str, Column]:
    """What makes a text fail each filter that looks at the text alone; a null text is an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, f"{BLANK}+"), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,                                      # short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repetitive
        "C": 100 * capitals > 2 * F.length(whole),                     # many capitals
        "D": whole.rlike(r"[#$%&*|]"),                                 # symbols of code and markup
    }


def switched(filters: int) -> list[int]:
    """The filter that each step of the Gray code switches."""
    return [(step & -step).bit_length() - 1 for step in range(1, 1 << filters)]


def survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """For each set of active filters, how many documents pass them all.

    The last axis of ``cells`` counts documents by the set of filters they
    fail, that of the result by the set of active ones; filter i is bit i.
    """
    failed = np.arange(1 << filters)
    active_failures = np.zeros(1 << filters, np.int64)
    states = np.empty_like(cells)
    running, active = cells.sum(axis=-1), 0
    states[..., 0] = running
    for i in switched(filters):
        concerned = (failed >> i & 1).astype(bool)
        active ^= 1 << i
        if active >> i & 1:
            running = running - cells[..., concerned & (active_failures == 0)].sum(axis=-1)
            active_failures[concerned] += 1
        else:
            active_failures[concerned] -= 1
            running = running + cells[..., concerned & (active_failures == 0)].sum(axis=-1)
        states[..., active] = running
    return states


def every_order(parts: list[str], cells: np.ndarray, names: str) -> pd.DataFrame:
    """A row for each part, order and step; ``cells`` is [part, (documents, good, toxic), failed filters]."""
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    active = np.cumsum(1 << orders, axis=1)
    before = active - (1 << orders)
    states = survivors(cells, n)
    removed, good, toxic = np.moveaxis(states[..., before] - states[..., active], 1, 0)
    own = np.array([(np.arange(1 << n) >> i & 1) for i in range(n)])
    failing = cells[:, 0] @ own.T
    share = np.stack([(removed * (orders == i)).sum(axis=(1, 2)) for i in range(n)], axis=1)
    flat = {
        "kept": states[:, 0][:, active], "removed": removed, "redundant": failing[:, orders] - removed,
        "unique_fails": cells[:, 0][:, 1 << orders], "good_lost": good, "toxic_lost": toxic, "shapley": share[:, orders],
    }
    texts = ["".join(names[i] for i in order) for order in orders]
    return pd.DataFrame({
        "part": np.repeat(np.array(parts, object), orders.size),
        "filter_order": np.tile(np.repeat(texts, n), len(parts)),
        "step": np.tile(np.arange(1, n + 1), len(parts) * len(orders)),
    } | {name: values.reshape(-1) for name, values in flat.items()})


def audit_filters(failed: DataFrame, names: str) -> DataFrame:
    """The audit of documents given as (part, failed, documents, good, toxic).

    ``failed`` is a number whose bit i stands for the filter names[i]; rows may
    repeat and are summed.  The result has one row for each part, order of the
    filters and step: documents ``kept`` after the step and ``removed`` by it,
    those that fail its filter but were removed earlier (``redundant``) or fail
    no other (``unique_fails``), the good and toxic ones among the removed, and
    ``shapley``, what its filter removes summed over all orders.  An empty
    table gives an empty result.
    """
    cells = failed.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))

    def run(batches):
        for rows in batches:
            counts = np.zeros((len(rows), 3, 1 << len(names)), np.int64)
            for i, found in enumerate(rows["cells"]):
                for cell in found:
                    counts[i, :, cell["failed"]] = cell["documents"], cell["good"], cell["toxic"]
            for first in range(0, len(rows), 1000):
                yield every_order(rows["part"].tolist()[first:first + 1000], counts[first:first + 1000], names)

    return parts.mapInPandas(run, RESULT)


def failed_filters(docs: DataFrame, labels: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                   part: str = "source") -> DataFrame:
    """Documents as input of the audit, with a last filter E: a smaller doc_id has the same text.

    Nothing but a digest and a few numbers of each document is stored (below
    ``folder``) and shuffled.  Null parts count as the empty part, null texts as
    empty texts.  Rows with a null doc_id are copies of nothing, and rows that
    share a doc_id not of each other.  A document is good or toxic if any label
    of its doc_id says so.
    """
    conditions = list(text_failures("text").values())
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text")) \
        .select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")) \
        .write.parquet(f"{folder}/texts")
    texts = docs.sparkSession.read.parquet(f"{folder}/texts")
    # Stored, so that the join with a text delivered very often can be split.
    texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .filter("first < last").select("digest", "first").write.parquet(f"{folder}/copied")
    copied = docs.sparkSession.read.parquet(f"{folder}/copied")
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << len(conditions)).otherwise(0)
    texts.join(copied, "digest", "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed")) \
        .write.parquet(f"{folder}/failed")
    failed = docs.sparkSession.read.parquet(f"{folder}/failed")
    labelled = labels.filter("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"))
    return failed.select("part", "failed", F.lit(1).alias("documents"), F.lit(0).alias("good"), F.lit(0).alias("toxic")) \
        .union(failed.join(labelled, "doc_id").select("part", "failed", F.lit(0), "good", "toxic"))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in all 120 orders."""
    failed = failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fresh_dir(spark, "filter-audit"))
    return audit_filters(failed, "ABCDE")
