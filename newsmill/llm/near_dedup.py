"""Near duplicates by min-max hashing, confirmed on whole shingle sets.

A document is the set of its word shingles.  Each hash permutation gives two
signature values, the minimum and the maximum, so a signature costs half the
hash evaluations of plain MinHash.  Values are banded; documents that share a
band are compared by their full sets.  Equal sets are one node from the start.
Inside a band's bucket every node is first compared with the smallest and the
largest only; what these links join needs no further comparison.  Nodes that
still lie in different components are described by how they differ from the
smallest one.  Two of them can only be similar if they differ in the same way
in enough places, so only nodes that share one of their rarer differences are
compared as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.llm.packed import BLANKS, Block, annotate, byte_class, hasher, mix, spans
from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: Two texts at the threshold of 0.8 miss each other in all bands about twice in a million.
BANDS, BAND_VALUES = 25, 4


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each text's distinct shingles in order, bounds of each text)."""
    starts, ends = spans(block.data, block.bounds, byte_class(BLANKS, False))
    words = hasher(block.data)(starts, ends)
    bounds = np.searchsorted(starts, block.bounds)
    n = np.diff(bounds)
    joined = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], n) - np.arange(len(words))  # words from here to the text's end
    for i in range(size):
        own = np.flatnonzero(left > i)
        joined[own] = mix(joined[own] + words[own + i] + np.uint64(i + 1))
    first = np.repeat(n, n) == left
    joined = joined[(left >= size) | first]
    bounds = np.concatenate([[0], np.cumsum(np.where(n > 0, np.maximum(n - size + 1, 1), 0))])
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        joined[a:b].sort()
    new = np.ones(len(joined), bool)
    new[1:] = joined[1:] != joined[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return joined[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(128-bit digest of each set as two numbers, one key for each band); sets must not be empty."""
    starts = bounds[:-1]
    digest = np.stack([np.add.reduceat(mix(values ^ np.uint64(k)), starts) for k in (1, 2)], axis=1)
    kept = []
    for i in range(BANDS * BAND_VALUES // 2):
        a, b = mix(np.array([2 * i + 1, 2 * i + 2]))
        permuted = values * (a | np.uint64(1)) + b
        kept += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        for value in kept[band::BANDS]:
            keys[:, band] = mix(keys[:, band] + value + np.uint64(band + 1))
    return digest, keys


SIGNED = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("a", T.LongType()),
                       T.StructField("b", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])


def sign(docs: DataFrame, size: int, text: str, keep: list[str]) -> DataFrame:
    """Add each text's set size, set digest and band keys (none for a text without words)."""

    def of(block):
        import pyarrow as pa

        values, bounds = shingles(block, size)
        n = np.diff(bounds)
        some = np.flatnonzero(n > 0)
        digest, keys = np.zeros((len(n), 2), np.uint64), np.zeros((0, BANDS), np.uint64)
        if len(some):
            digest[some], keys = signatures(values, np.append(bounds[:-1][some], bounds[-1]))
        offsets = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
        return [n, digest[:, 0].view(np.int64), digest[:, 1].view(np.int64),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))]

    return annotate(docs, text, SIGNED, lambda: of, keep)


def shingle_sets(docs: DataFrame, size: int, text: str, keep: list[str]) -> DataFrame:
    """Add ``set``, the hashes of each text's distinct shingles."""

    def of(block):
        import pyarrow as pa

        values, bounds = shingles(block, size)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))]

    return annotate(docs, text, T.StructType([T.StructField("set", T.ArrayType(T.LongType()))]), lambda: of, keep)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write and reread, which cuts the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of all nodes in ``links`` (u, v): the component is its smallest node.

    Alternates two steps that join every node to the smallest one it sees,
    until nothing changes; the number of rounds grows with the logarithm of
    the longest chain.
    """
    turned = lambda e: e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()
    edges, before, step = stored(turned(links), f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = turned(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = turned(small.select("v", "m").union(least.select("u", "m")).toDF("u", "v"))
        edges, before, step = stored(small, f"{folder}/{step + 1}"), state, step + 1


def open_pairs(open_: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Those pairs (u, v) of ``open_`` (low, node, component) with one ``low`` that may be similar enough.

    ``low`` has been compared with all its nodes.  If x and y differ from it in
    d and e shingles, o of them the same, they differ from each other in
    d + e - 2 * o.  Similar nodes that share no difference are both similar to
    ``low`` and thus in its component.  All others meet in the rarest difference
    they share, and o is at most what either has from there on (``left``).
    """
    base = sets.select(F.col("node").alias("low"), F.col("set").alias("base"))
    differences = F.concat(F.array_except("set", "base"), F.array_except("base", "set"))
    apart = stored(open_.join(sets, "node").join(base, "low").select(
        "low", "node", "component", F.size("set").alias("n"), F.greatest(F.size("base") / 16, F.lit(1)).alias("width"),
        differences.alias("differences")), f"{folder}/apart")
    items = apart.withColumn("d", F.size("differences")).withColumn("item", F.explode("differences")).drop("differences")
    common = items.groupBy("low", "item").agg(F.count("*").alias("nodes")).filter("nodes > 1")
    last_first = Window.partitionBy("low", "node").orderBy(F.desc("nodes"), F.desc("item"))
    # Within one component nothing is open, so the largest stays on one side of the join.
    largest = apart.groupBy("low", "component").count().groupBy("low").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    reach = F.col("n") * (100 - percent) / percent  # similar nodes differ in no more shingles
    placed = stored(items.join(common, ["low", "item"]).withColumn("left", F.row_number().over(last_first)).join(largest, "low")
                    .withColumn("main", F.col("component") == F.col("largest")).withColumn("reach", reach)
                    .filter("left >= d - reach").select("low", "item", "node", "component", "n", "d", "left", "main", "reach", "width"),
                    f"{folder}/placed")
    # The nearer node names all ranges of d in which the farther one may lie.
    step = lambda d: F.floor(d / F.col("width"))
    far = placed.select("low", "item", "main", step(F.col("d")).alias("range"), *(F.col(c).alias(f"far_{c}") for c in ("node", "component", "n", "d", "left")))
    furthest = F.col("reach") + 2 * F.col("left") - F.col("d")
    near = placed.filter(furthest >= F.col("d")).withColumn("range", F.explode(F.sequence(step(F.col("d")), step(furthest)))) \
        .withColumn("main", F.explode(F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    unlike = F.col("d") + F.col("far_d") - 2 * F.least("left", "far_left")
    return near.join(far, ["low", "item", "main", "range"]).filter(
        (F.col("component") != F.col("far_component")) & (F.col("d") <= F.col("far_d"))
        & ((100 + percent) * unlike <= (100 - percent) * (F.col("n") + F.col("far_n")))) \
        .select(F.greatest("node", "far_node").alias("u"), F.least("node", "far_node").alias("v")).distinct()


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are linked if their intersection holds at least ``percent`` of their
    union; the component is the smallest doc_id reachable, and that document
    stays.  Texts without words are linked with nothing; a text of fewer than
    ``size`` words is one shingle.  Rows of one doc_id count as one document,
    rows with a null doc_id as documents of their own that link nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(sign(docs, size, "text", ["doc_id"]), f"{folder}/signed")
    some = signed.filter("n_shingles > 0 and doc_id is not null")
    equal = ["n_shingles", "a", "b"]
    classes = some.groupBy(*equal).agg(F.min("doc_id").alias("node"))
    members = stored(some.drop("bands").join(classes, equal).select("doc_id", "node", "n_shingles"), f"{folder}/members")
    heads = some.join(classes.withColumnRenamed("node", "doc_id"), [*equal, "doc_id"], "left_semi")
    bands = heads.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    shared = stored(bands.join(buckets, "band"), f"{folder}/shared")
    involved = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.join(involved, "doc_id", "left_semi"), size, "text", ["doc_id"])
                  .select(F.col("doc_id").alias("node"), "set"), f"{folder}/sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (u, v) that are similar enough."""
        u, v = sets.select(F.col("node").alias("u"), F.col("set").alias("x")), sets.select(F.col("node").alias("v"), F.col("set").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        counted = pairs.join(u, "u").join(v, "v").select("u", "v", common.alias("both"), (F.size("x") + F.size("y")).alias("all"))
        return counted.filter(100 * F.col("both") >= percent * (F.col("all") - F.col("both"))).select("u", "v")

    ends = shared.select("node", F.explode(F.array("low", "high")).alias("end")).filter("node != end")
    links = stored(confirmed(ends.select(F.greatest("node", "end").alias("u"), F.least("node", "end").alias("v")).distinct()), f"{folder}/links")
    joined = components(links, f"{folder}/joined")

    label = shared.join(joined, "node", "left").select("band", "low", "node", F.coalesce("component", "node").alias("component"))
    split = label.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other")).filter("one < other").select("band")
    open_ = label.join(split, "band", "left_semi").select("low", "node", "component").distinct()
    more = confirmed(open_pairs(open_, sets, percent, folder))
    final = components(links.union(more), f"{folder}/final")

    named = members.join(final, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id"), "n_shingles")
    alone = signed.filter("n_shingles = 0 or doc_id is null").select("doc_id", F.col("doc_id").alias("component_id"), "n_shingles")
    return named.union(alone).select("doc_id", "n_shingles", "component_id",
                                     F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), fresh_dir(spark, "near-duplicates"), size=2)
