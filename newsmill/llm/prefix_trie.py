"""How conversations share their openings, as counts on a trie of their turns.

A node is a distinct sequence of first turns.  Conversations are dealt to
shards in order of their ids, and each shard lists the distinct prefixes of its
conversations by digest.  Totals of a node over all shards then return to those
shards, where a minimal perfect hash gives each digest a slot, counts lie in
flat arrays by slot, and an array of parent slots carries them up from the
deepest nodes to the root.  A node's own weight is entered in one shard only,
that of its smallest conversation.  All ancestors lie in that shard as well, so
the shards' sums add up to the true ones, and an opening that very many
conversations share is one row in each shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.llm.packed import mix
from newsmill.session import fresh_dir

#: Turns of which a shard consists, or more where one conversation has more.
SHARD_TURNS = 1 << 20

LISTED = "shard long, a long, b long, above_a long, above_b long, depth long, size long, n long, least long, ended long, ends string"
SUMMED = ("a long, b long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long")


class Slots:
    """A minimal perfect hash: n distinct keys of 128 bits get the slots 0 to n - 1.

    On each level the keys that fall on a place of their own get their slot,
    and the others go on to the next level.  A found slot is compared with its
    key, so a foreign key is never taken for one of them.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        rest, used = np.arange(len(a)), 0
        while len(rest):
            at = self.place(a[rest], b[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + used, -1)
            settled = alone[at]
            own = slots[at[settled]]
            self.a[own], self.b[own] = a[rest[settled]], b[rest[settled]]
            self.levels.append(slots)
            used += len(own)
            rest = rest[~settled]

    @staticmethod
    def place(a: np.ndarray, b: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(a + mix(b + np.uint64(level))) % np.uint64(places)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        found, rest = np.full(len(a), -1), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            found[rest] = slots[self.place(a[rest], b[rest], level, len(slots))]
            rest = rest[found[rest] < 0]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def listed(conv: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """The distinct prefixes of whole conversations, given as one row for the start and one for each turn."""
    rows = np.arange(len(conv))
    new = np.ones(len(conv), bool)
    new[1:] = conv[1:] != conv[:-1]
    start = np.maximum.accumulate(np.where(new, rows, 0))
    depth = rows - start
    prefix = []
    for half in (a, b):  # a turn's digest depends on its place, so their sum depends on the order
        total = np.cumsum(np.where(depth > 0, mix(half + mix(depth.astype(np.uint64))), np.uint64(0)))
        prefix.append(total - total[start])
    a, b = prefix
    order = np.lexsort((rows, b, a))
    first = np.ones(len(order), bool)
    first[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(first) - 1
    head = order[first]
    above = np.maximum(head - 1, 0)
    last = np.append(new[1:], True)
    n = np.bincount(node)
    ended = np.bincount(node[last], minlength=len(n))
    by_node = np.argsort(node[last], kind="stable")
    names = np.char.mod("%d", conv[last][by_node]).tolist()
    bounds = np.concatenate([[0], np.cumsum(ended)])
    ends = [",".join(names[x:y]) if y > x else None for x, y in zip(bounds.tolist(), bounds[1:].tolist())]
    root = depth[head] == 0
    return [a[head], b[head], np.where(root, np.uint64(0), a[above]), np.where(root, np.uint64(0), b[above]), depth[head],
            size[head], n, conv[head], ended, ends]


def list_shards(turns: DataFrame) -> DataFrame:
    """Each shard's distinct prefixes from (conv_id, turn, size, a, b) in order, turn -1 being the start."""
    columns = ["conv_id", "size", "a", "b"]

    def run(batches):
        shard, held = TaskContext.get().partitionId() << 32, []

        def rows():
            conv, size, a, b = (np.concatenate(x) for x in zip(*held))
            new = listed(conv, size, a.view(np.uint64), b.view(np.uint64))
            signed = [x.view(np.int64) if isinstance(x, np.ndarray) and x.dtype == np.uint64 else x for x in new]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(new[0]), shard)), *map(pa.array, signed[:-1]), pa.array(signed[-1], pa.string())],
                                              names=[c.split()[0] for c in LISTED.split(", ")])

        for batch in batches:
            part = [batch.column(c).to_numpy() for c in columns]
            held.append(part)
            if sum(len(x[0]) for x in held) >= SHARD_TURNS:
                begun = part[0] != part[0][-1]  # the last conversation may go on in the next batch
                cut = int(np.flatnonzero(begun)[-1]) + 1 if begun.any() else 0
                if cut:
                    held[-1] = [x[:cut] for x in part]
                    yield rows()
                    shard, held = shard + 1, [[x[cut:] for x in part]]
        if held:
            yield rows()

    return turns.mapInArrow(run, LISTED)


def climb(nodes: pa.Table) -> pa.Table:
    """The sums of one shard's subtrees, from the nodes' totals over all shards."""
    get = lambda name: nodes.column(name).to_numpy()
    key = lambda name: get(name).astype(np.int64).view(np.uint64)
    slots = Slots(key("a"), key("b"))
    order = np.argsort(slots.find(key("a"), key("b")))  # from here on the row of a node is its slot
    depth, size, total, least = (get(c)[order] for c in ("depth", "size", "total", "first"))
    own = (get("least")[order] == least).astype(np.int64)
    parent = slots.find(key("above_a")[order], key("above_b")[order])
    below = np.flatnonzero(depth > 0)
    children = np.bincount(parent[below], own[below], len(depth)).astype(np.int64)
    leaves = own * (get("all_ended")[order] == total)
    saved = own * (total - 1) * size
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(int(depth.max()) + 2))
    for level in range(int(depth.max()), 0, -1):
        at = by_depth[bounds[level]:bounds[level + 1]]
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    return pa.table({
        "a": slots.a.view(np.int64), "b": slots.b.view(np.int64), "conv_id": least, "depth": depth,
        "parent_conv_id": pa.array(least[np.maximum(parent, 0)], mask=depth == 0), "n_convs": total,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def digests_of_ends(shards: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the SHA-256 of the ids, in order, of the conversations that end in a node."""
    ends, result = shards.filter("ends is not null").select("a", "b", "shard", "ends"), pa.schema(
        [("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def hashed(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(result)], schema=result)

    def run(batches):
        node, digest, done = None, None, []
        for batch in batches:
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ends"))):
                if (a, b) == node:
                    digest.update(b"," + text.encode())
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(text.encode())
            yield hashed(done)
            done = []
        yield hashed([(*node, digest.hexdigest())] if node is not None else [])

    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "shard").drop("shard") \
        .mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text.  A conversation is its turns in
    order of ``turn``, null first and equal numbers in a fixed order of their
    contents; null roles and texts equal empty ones, and turns without a
    conv_id belong to no conversation.  ``conversations`` (conv_id) may name
    further ones, which have no turns.  Without any conversation there is no
    row.

    A node is named by its smallest conversation and its depth.  The result
    has parent_conv_id (null for the root), n_convs that begin so, n_children,
    n_leaves and saved_tokens of its subtree (for each node the characters of
    its last text for every conversation but one) and ends_sha256, the digest
    of the ascending ids, joined by commas, of the conversations that end there.
    Texts are neither shuffled nor stored.  A shard holds whole
    conversations, at about 100 bytes a turn.
    """
    folder = fresh_dir(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
        F.length(text).cast("long").alias("size"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    said.write.parquet(f"{folder}/turns")
    said = turns.sparkSession.read.parquet(f"{folder}/turns")
    named = said.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    zero = F.lit(0).cast("long")
    starts = named.distinct().select("conv_id", F.lit(0).alias("kind"), zero.alias("turn"), zero.alias("size"), zero.alias("a"), zero.alias("b"))
    ordered = starts.union(said).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "a", "b")
    list_shards(ordered.drop("kind", "turn")).write.parquet(f"{folder}/shards")
    shards = turns.sparkSession.read.parquet(f"{folder}/shards")

    totals = shards.groupBy("a", "b").agg(F.sum("n").alias("total"), F.min("least").alias("first"), F.sum("ended").alias("all_ended"))
    summed = shards.drop("ends").join(totals, ["a", "b"]).groupBy("shard").applyInArrow(climb, SUMMED)
    nodes = summed.groupBy("a", "b").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return nodes.join(digests_of_ends(shards), ["a", "b"], "left").drop("a", "b") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
