"""Likelihood of texts by partial matching of byte contexts.

Training texts are read as bytes (A-Z lower-cased) with an end mark.  The model
is a trie of contexts of up to five bytes and the bytes that followed them.  A
byte is predicted from the longest context known; where that context never saw
it, an escape leads to the next shorter one, with the bytes already ruled out
excluded (escape estimate C: as many escapes as distinct successors).  The trie
holds every context of the corpus.  It stays in buckets by the last two bytes
of the context: all successors of a context, and all longer contexts that end
in it, lie in one bucket, which therefore gives exact probabilities by itself.

Beside it stands the plain baseline: every token's share of the training
tokens.  What is common travels with the job, counts of tokens as well as
probabilities of bytes after their contexts; everything rarer is looked up by a
shuffle to its bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.labelled import key_remainder
from newsmill.llm.packed import BLANKS, Block, Places, blocks, byte_class, distinct, hasher, spans, sums
from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: Longest context in bytes.
ORDER = 5
#: Orders below this one are small at any corpus size and go to every task.
SHARED = 2
#: Smallest share of the training bytes (or tokens) that is sent along.
SHARE = 2.0 ** -20
#: Bytes of text handled at once, and grams held before they are counted; both bound a task's memory.
SCORED, HELD = 1 << 19, 2 << 20
#: Never part of UTF-8: ends a text, and so also precedes the next.
END = 0xFE
TOKENS, GRAMS = 0, 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _low(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(each byte and end mark with the bytes before it, packed; bounds of each text)."""
    n = len(block)
    text = np.full(len(block.data) + n + 1, END, np.uint64)
    inner = np.ones(len(text), bool)
    inner[0] = False
    bounds = block.bounds + np.arange(n + 1)
    inner[bounds[1:]] = False
    text[inner] = LOWER[block.data]
    packed, held = text, 1
    while held <= ORDER:  # each step joins what two places hold
        step = min(held, ORDER + 1 - held)
        packed, before = packed.copy(), packed
        packed[step:] |= before[:-step] << np.uint64(8 * step)
        held += step
    packed = packed[1:]
    for i in range(ORDER):  # nothing before the previous end mark counts
        at = bounds[:-1] + i
        at = at[at < bounds[1:]]
        packed[at] &= _low(i + 2)
    return packed, bounds


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words up to each text's bounds)."""
    starts, ends = spans(block.data, block.bounds, byte_class(BLANKS, False))
    return hasher(block.data)(starts, ends), np.searchsorted(starts, block.bounds)


#: Spreads grams over the high bits, one to one.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the end token among word hashes.
END_TOKEN = np.uint64(1)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")  # fast on sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


class Tally:
    """Sums of counts by key, merged whenever the parts outgrow the whole."""

    def __init__(self):
        self.keys, self.counts, self.parts, self.waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(1 << 20, len(self.keys)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self.parts:
            self.keys, self.counts = merged(*(np.concatenate(x) for x in zip((self.keys, self.counts), *self.parts)))
            self.parts, self.waiting = [], 0
        return self.keys, self.counts


def _bucket(kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """Tokens are dealt out by hash; grams by the last two bytes of their context, so that whole contexts stay in one bucket."""
    if kind == GRAMS:
        keys = (keys >> np.uint64(8) & _low(2)) * np.uint64(0x9E3779B97F4A7C15)
    return ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def _rows(kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> list[tuple]:
    bucket = _bucket(kind, keys, buckets)
    order = np.argsort(bucket, kind="stable")
    at = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [(kind, b, keys[order[x:y]].tobytes(), counts[order[x:y]].tobytes())
            for b, (x, y) in enumerate(zip(at, at[1:])) if y > x]


def corpus_counts(texts: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """(kind, bucket, keys, counts): how often each token and each gram occurs, as packed arrays, one row a bucket."""
    import pyarrow as pa

    names = ["kind", "bucket", "keys", "counts"]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=names)

    def count(batches):
        found, held = (Tally(), Tally()), []
        for block in blocks(batches, text, SCORED):
            words, _ = tokens(block)
            codes, unique, _ = distinct(words)
            found[TOKENS].add(np.append(unique, END_TOKEN), np.append(np.bincount(codes, minlength=len(unique)), len(block)))
            held.append(grams(block)[0])
            if sum(map(len, held)) > HELD:
                found[GRAMS].add(*counted(np.concatenate(held)))
                held = []
        if held:
            found[GRAMS].add(*counted(np.concatenate(held)))
        for kind in (TOKENS, GRAMS):
            if rows := _rows(kind, *found[kind].total(), buckets):
                yield batch(rows)

    def add(batches):
        found: dict[tuple, Tally] = {}
        for part in batches:
            for kind, bucket, keys, counts in zip(*(part.column(c).to_pylist() for c in names)):
                found.setdefault((kind, bucket), Tally()).add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))
        for (kind, bucket), tally in found.items():
            keys, counts = tally.total()
            yield batch([(kind, bucket, keys.tobytes(), counts.tobytes())])

    schema = "kind int, bucket int, keys binary, counts binary"
    return texts.select(text).mapInArrow(count, schema).repartition(2 * buckets, "kind", "bucket").mapInArrow(add, schema)


class ContextModel:
    """The trie, or a bucket of it, as sorted arrays for each order."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for each order from 0 the packed (context, byte) pairs, sorted, and their counts."""
        self.levels = []
        for order, (keys, counts) in enumerate(levels):
            context = keys >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
            total = np.add.reduceat(counts, first) if len(keys) else counts
            kinds = np.diff(np.append(first, len(keys)))
            above, escapes = np.zeros(len(first), np.int64), kinds
            if order and len(keys):
                upper, upper_counts = levels[order - 1]
                # what the shorter context counted for these same bytes
                above = np.add.reduceat(upper_counts[np.searchsorted(upper, keys & _low(order))], first)
                # how often the context occurred without a successor
                at = np.minimum(np.searchsorted(upper, context[first]), len(upper) - 1)
                escapes = kinds + np.where(upper[at] == context[first], np.maximum(upper_counts[at] - total, 0), 0)
            self.levels.append((keys, counts, context[first], total, kinds, above, escapes))

    def _log_probability(self, packed: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""
        out = np.zeros(len(packed))
        open_ = np.arange(len(packed))
        gone, gone_kinds = np.zeros(len(packed), np.int64), np.zeros(len(packed), np.int64)
        for order in range(len(self.levels) - 1, -1, -1):
            keys, counts, contexts, total, kinds, above, escapes = self.levels[order]
            if not len(keys) or not len(open_):
                continue
            own = packed[open_] & _low(order + 1)
            at = np.minimum(np.searchsorted(contexts, own >> np.uint64(8)), len(contexts) - 1)
            seen = contexts[at] == own >> np.uint64(8)
            rows, at, own = open_[seen], at[seen], own[seen]
            left, some = total[at] - gone[rows], kinds[at] > gone_kinds[rows]
            escape = escapes[at] - gone_kinds[rows]
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[place] == own
            weight = np.where(hit, counts[place], escape)
            out[rows[some]] += np.log10(weight[some] / (left + escape)[some])
            gone[rows], gone_kinds[rows] = above[at], kinds[at]
            done = np.zeros(len(packed), bool)
            done[rows[hit]] = True
            open_ = open_[~done[open_]]
        out[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
        return out


def bucket_model(shared: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, counts: np.ndarray) -> ContextModel:
    """The model of one bucket's grams; ``shared`` holds the lowest orders of the whole corpus."""
    longer = []
    for order in range(ORDER, SHARED - 1, -1):
        keys, counts = merged(keys & _low(order + 1), counts)
        longer.append((keys, counts))
    return ContextModel([*shared, *reversed(longer)])


class Corpus:
    """What scoring needs: sizes, the counts of common tokens, the context model's lowest orders, and the
    log10 probabilities of common grams."""

    def __init__(self, counts: DataFrame):
        size = {r.kind: (r.total, r.kinds) for r in self._sizes(counts)}
        self.n_tokens, self.n_kinds = size.get(TOKENS, (0, 0))
        least = {k: max(1, SHARE * size.get(k, (0, 0))[0]) for k in (TOKENS, GRAMS)}
        found = [Tally() for _ in range(SHARED + 1)]
        for r in self._common(counts, least[TOKENS]).toLocalIterator():
            found[r.level].add(np.frombuffer(r.keys, np.uint64), np.frombuffer(r.counts, np.int64))
        self.common = found[-1].total()
        self.levels = [tally.total() for tally in found[:-1]]
        parts = [(np.frombuffer(r.keys, np.uint64), np.frombuffer(r.worth, float))
                 for r in self._frequent(counts, self.levels, least[GRAMS]).toLocalIterator()]
        self.frequent = tuple(np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0)), *parts))

    @staticmethod
    def _sizes(counts):
        def size(batches):
            import pyarrow as pa

            for b in batches:
                held = [np.frombuffer(x, np.int64) for x in b.column("counts").to_pylist()]
                yield pa.RecordBatch.from_pydict({"kind": b.column("kind"), "total": [int(x.sum()) for x in held],
                                                  "kinds": [len(x) for x in held]})

        return counts.mapInArrow(size, "kind int, total long, kinds long").groupBy("kind").agg(
            F.sum("total").alias("total"), F.sum("kinds").alias("kinds")).collect()

    @staticmethod
    def _common(counts, least):
        """(level, keys, counts) of the lowest orders, as partial sums of at most 65,536 pairs, and of tokens with the least count."""

        def common(batches):
            import pyarrow as pa

            for b in batches:
                for kind, keys, number in zip(*(b.column(c).to_pylist() for c in ("kind", "keys", "counts"))):
                    keys, number = np.frombuffer(keys, np.uint64), np.frombuffer(number, np.int64)
                    levels = [(SHARED, keys[number >= least], number[number >= least])]
                    if kind == GRAMS:
                        levels = [(order, *merged(keys & _low(order + 1), number)) for order in range(SHARED)]
                    for level, k, n in levels:
                        yield pa.RecordBatch.from_arrays([pa.array([level], pa.int32()), pa.array([k.tobytes()], pa.binary()),
                                                          pa.array([n.tobytes()], pa.binary())], names=["level", "keys", "counts"])

        return counts.mapInArrow(common, "level int, keys binary, counts binary")

    @staticmethod
    def _frequent(counts, levels, least):
        """(keys, worth) of the grams with the least count."""

        def frequent(batches):
            import pyarrow as pa

            for b in batches:
                for keys, number in zip(*(b.column(c).to_pylist() for c in ("keys", "counts"))):
                    keys, number = np.frombuffer(keys, np.uint64), np.frombuffer(number, np.int64)
                    kept = keys[number >= least]
                    worth = bucket_model(levels, keys, number)._log_probability(kept)
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (kept, worth)], names=["keys", "worth"])

        return counts.filter(F.col("kind") == GRAMS).select("keys", "counts").mapInArrow(frequent, "keys binary, worth binary")


PARTS = "uid long, bucket int, doc_ids array<long>, a binary, b binary"


def score_texts(docs: DataFrame, counts: DataFrame, buckets: int, folder: str, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Score whole texts by the corpus that ``counts`` describes (see :func:`corpus_counts`).

    Returns doc_id, n_tokens (with the end), n_known, train_tokens, base_score
    and score, one row for each row of ``docs``; null texts count as empty.
    Intermediate results go below ``folder``.
    """
    spark = docs.sparkSession
    corpus = Corpus(counts)
    train_tokens = corpus.n_tokens
    below = np.log10(train_tokens + 0.5 * (corpus.n_kinds + 1))
    shared = spark.sparkContext.broadcast((corpus.levels, *corpus.common, *corpus.frequent))

    def pack(rows):
        import pyarrow as pa

        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                          names=["uid", "bucket", "doc_ids", "a", "b"])

    def score(batches):
        _, common, numbers, frequent, chance = shared.value
        places, likely = Places(10), Places(10)  # they grow with what they hold
        places.add(common)
        likely.add(frequent * SPREAD)
        worth = np.append(np.log10(numbers + 0.5), 0)  # the last one stands for words that are not common
        uid = TaskContext.get().partitionId() << 32

        def questions(kind, keys, bounds, rare):
            """Rows that ask the buckets for rare keys; grams have the buckets behind those of the tokens."""
            of_doc = np.searchsorted(bounds, rare, "right") - 1
            bucket = _bucket(kind, keys[rare], buckets)
            order = np.argsort(bucket, kind="stable")
            at = np.searchsorted(bucket[order], np.arange(buckets + 1))
            return [(uid, kind * buckets + b, [], keys[rare[order[x:y]]].tobytes(), of_doc[order[x:y]].astype(np.uint32).tobytes())
                    for b, (x, y) in enumerate(zip(at, at[1:])) if y > x]

        for block in blocks(batches, "text", SCORED):
            words, bounds = tokens(block)
            packed, ends = grams(block)
            place = likely.find(packed * SPREAD)
            own = np.zeros(len(packed))
            own[place >= 0] = chance[place[place >= 0]]
            found = places.find(words)
            known, end = found >= 0, places.find(np.array([END_TOKEN]))[0]
            base = sums(np.where(known, worth[found], 0.0), bounds) + (worth[end] if end >= 0 else np.log10(0.5))
            out = np.column_stack([np.diff(bounds) + 1, sums(known, bounds) + (end >= 0), base, sums(own, ends)])
            rows = [(uid, -1, block.rows.column("doc_id").to_pylist(), out.astype(float).tobytes(), b"")]
            rows += questions(TOKENS, words, bounds, np.flatnonzero(~known)) + questions(GRAMS, packed, ends, np.flatnonzero(place < 0))
            uid += 1
            yield pack(rows)

    def look_up(batches):
        """Rows come ordered by bucket, its counts first.  Each question is answered at once, with sums for
        the documents it names and no others."""
        levels, table, model, now = shared.value[0], None, None, None
        for part in batches:
            answers = []
            for uid, bucket, a, b in zip(*(part.column(c).to_pylist() for c in ("uid", "bucket", "a", "b"))):
                if uid < 0 or now != bucket:  # without a row of counts nothing was counted there
                    table, now, model = (np.frombuffer(a if uid < 0 else b"", np.uint64), np.frombuffer(b if uid < 0 else b"", np.int64)), bucket, None
                if uid < 0:
                    continue
                keys, of_doc = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint32)
                first = np.flatnonzero(np.concatenate([[True], of_doc[1:] != of_doc[:-1]]))
                if bucket >= buckets:
                    model = model or bucket_model(levels, *table)
                    values = [model._log_probability(keys)]
                else:
                    count = np.zeros(len(keys), np.int64)
                    if len(table[0]):
                        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
                        count = np.where(table[0][at] == keys, table[1][at], 0)
                    values = [count > 0, np.log10(count + 0.5)]
                summed = np.stack([np.add.reduceat(v.astype(float), first) for v in values])
                answers.append((uid, len(values), [], of_doc[first].tobytes(), summed.tobytes()))
            if answers:
                yield pack(answers)

    def finish(batches):
        """A block's answers come before its own row."""
        import pyarrow as pa

        more = {}
        for part in batches:
            for uid, values, doc_ids, a, b in zip(*(part.column(c).to_pylist() for c in ("uid", "bucket", "doc_ids", "a", "b"))):
                if values > 0:
                    more.setdefault(uid, []).append((np.frombuffer(a, np.uint32), np.frombuffer(b, float).reshape(values, -1)))
                    continue
                n, known, base, own = np.frombuffer(a, float).reshape(-1, 4).T.copy()
                for at, x in more.pop(uid, []):
                    for total, part_sum in zip((known, base) if len(x) == 2 else (own,), x):
                        total[at] += part_sum
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": n.astype(np.int64), "n_known": known.astype(np.int64),
                    "train_tokens": np.full(len(n), train_tokens, np.int64), "base_score": base - n * below, "score": own})

    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, PARTS) \
        .withColumn("own", F.col("bucket") < 0).write.partitionBy("own").parquet(folder)
    parts = spark.read.schema(PARTS + ", own boolean").parquet(folder)
    tables = counts.select(
        F.lit(-1).cast("long").alias("uid"), (F.col("bucket") + F.col("kind") * buckets).alias("bucket"), F.array().cast("array<long>").alias("doc_ids"),
        F.col("keys").alias("a"), F.col("counts").alias("b"))
    asked = parts.filter(~F.col("own")).drop("own").unionByName(tables)
    answers = asked.repartition(2 * buckets, "bucket").sortWithinPartitions("bucket", "uid").mapInArrow(look_up, PARTS)
    both = answers.unionByName(parts.filter("own").drop("own")).repartition("uid")
    return both.sortWithinPartitions("uid", F.desc("bucket")).mapInArrow(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of four fifths of them, beside the unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = key_remainder(F.col("doc_id"), 5) == 1
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = fresh_dir(spark, "language-model")
    corpus_counts(docs.filter(~held_out), buckets).write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")
    scored = score_texts(docs, counts, buckets, f"{stored}/parts")
    return scored.withColumn("held_out", held_out)
