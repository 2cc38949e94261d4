"""Benchmark passages inside training texts, found with an FM-index.

Texts are compared word by word.  The words of each block of texts are turned
into numbers; a word that no benchmark item uses ends a stretch, since no
phrase can reach across it, and stretches too short for any phrase are left
out.  What remains is indexed: suffix order, Burrows-Wheeler transform, ranks
in a wavelet matrix, and every eighth suffix position.  All phrases are then
searched backwards at once, their occurrences located, and overlapping ones
merged into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.llm.packed import Block, Places, annotate, byte_class, distinct, hasher, spans
from newsmill.sources.tables import read_table

#: Consecutive words of an item that make a phrase; a shorter item is one phrase.
PHRASE = 10
#: Benchmark items searched for in one pass over the texts.
ITEMS = 50_000
#: Every so many-th suffix position is kept.
SAMPLE = 8
#: Letters, digits and all bytes beyond ASCII.
WORD = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


class FmIndex:
    """Counts and locates phrases in a sequence of numbers below ``kinds``."""

    def __init__(self, sequence: np.ndarray, kinds: int):
        rank, n, step = sequence.astype(np.int64), len(sequence), 1
        while True:  # sort by twice as many places each time
            follow = np.zeros(n, np.int64)
            follow[:-step] = rank[step:] + 1
            key = rank * (max(n, kinds) + 2) + follow
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank[order] = new
            if new[-1] == n - 1 or step >= n:
                break
            step *= 2
        self.last = sequence[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=kinds))])
        self.sampled = np.where((order % SAMPLE == 0) | (self.last == 0), order, -1)  # no walk leaves its stretch
        self.levels = []
        symbols = self.last
        for bit in range(int(kinds - 1).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(n - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before ``end``."""
        start = np.zeros(len(symbol), np.int64)
        for bit, ones, zeros in self.levels:
            set_ = (symbol >> bit & 1).astype(bool)
            start = np.where(set_, zeros + ones[start], start - ones[start])
            end = np.where(set_, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first, last): the suffixes that start with each phrase found; phrases end at the last column."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            now = np.flatnonzero(lengths[alive] >= phrases.shape[1] - column)
            symbol = phrases[alive[now], column]
            low[now] = self.before[symbol] + self.rank(symbol, low[now])
            high[now] = self.before[symbol] + self.rank(symbol, high[now])
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in these rows."""
        steps, at = np.zeros(len(rows), np.int64), rows.copy()
        while len(left := np.flatnonzero(self.sampled[at] < 0)):
            symbol = self.last[at[left]]
            at[left] = self.before[symbol] + self.rank(symbol, at[left])
            steps[left] += 1
        return self.sampled[at] + steps


class Phrases:
    """The phrases of some benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str]], size: int = PHRASE):
        texts = [t.encode() for _, t in items]
        block = Block(None, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))
        starts, ends = spans(block.data, block.bounds, WORD)
        codes, self.words, _ = distinct(hasher(block.data)(starts, ends)) if len(starts) else (np.zeros(0, np.int64), np.zeros(0, np.uint64), None)
        bounds = np.searchsorted(starts, block.bounds)
        found: dict[tuple, set[str]] = {}
        for (name, _), a, b in zip(items, bounds.tolist(), bounds[1:].tolist()):
            own = (codes[a:b] + 1).tolist()
            for i in range(max(1, b - a - size + 1) if b > a else 0):
                found.setdefault(tuple(own[i:i + size]), set()).add(name)
        self.items = [sorted(names) for names in found.values()]
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.table = np.array([(0,) * (size - len(p)) + p for p in found], np.int64).reshape(-1, size)

    def places(self) -> Places:
        table = Places(max(10, (4 * len(self.words)).bit_length()))
        table.add(self.words)
        return table

    def hits(self, words: np.ndarray, of_text: np.ndarray, known: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first word, length) of every occurrence among ``words``, none across two texts."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(words):
            return none, none, none
        codes = known.find(words).astype(np.int64) + 1
        edge = np.concatenate([[True], (of_text[1:] != of_text[:-1]) | (codes[1:] == 0) | (codes[:-1] == 0), [True]])
        cuts = np.flatnonzero(edge)
        lengths = np.diff(cuts)
        kept = (lengths >= self.lengths.min()) & (codes[cuts[:-1]] > 0)
        if not kept.any():
            return none, none, none
        starts, lengths = cuts[:-1][kept], lengths[kept]
        stretch = np.repeat(np.arange(len(starts)), lengths)
        word = np.arange(len(stretch)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[stretch]
        sequence = np.zeros(len(word) + len(starts), np.int64)  # a 0 after each stretch
        at = np.arange(len(word)) + stretch
        sequence[at] = codes[word]
        word_at = np.zeros(len(sequence), np.int64)
        word_at[at] = word
        index = FmIndex(sequence, len(self.words) + 1)
        phrase, low, high = index.search(self.table, self.lengths)
        times = high - low
        rows = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        phrase = np.repeat(phrase, times)
        return phrase, word_at[index.locate(rows)], self.lengths[phrase]


FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                      T.StructField("items", T.ArrayType(T.StringType())),
                      T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))])


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    held = []
    for row in benchmark.select(F.col(item_id).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        held.append((row[0] or "", row[1]))
        if len(held) == ITEMS:
            yield held
            held = []
    yield held


def find_phrases(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add n_words, n_hit (words inside a benchmark phrase), items (ids of the
    items found, as sorted strings) and spans (first and last byte offset of
    each passage, merged where they overlap or touch).

    Null texts have no words.  Items without words find nothing; an item
    without id is reported as ''.  More than ITEMS items are searched for in
    several passes.
    """
    found, wanted = docs, None if keep is None else list(dict.fromkeys([*keep, text]))
    for number, items in enumerate(_item_blocks(benchmark, item_id, item_text)):
        shared = docs.sparkSession.sparkContext.broadcast(Phrases(items))
        last = len(items) < ITEMS
        found = _search(found, shared, text, keep if last and not number else wanted, number > 0)
    return found if keep is None else found.select(*keep, *FOUND.names)


def _search(docs: DataFrame, shared, text: str, keep: list[str] | None, again: bool) -> DataFrame:
    def measure():
        phrases = shared.value
        known = phrases.places()

        def of(block):
            starts, ends = spans(block.data, block.bounds, WORD)
            bounds = np.searchsorted(starts, block.bounds)
            of_text = np.repeat(np.arange(len(block)), np.diff(bounds))
            phrase, first, length = phrases.hits(hasher(block.data)(starts, ends), of_text, known)
            names = [set() for _ in range(len(block))]
            if len(phrase):
                for pair in np.unique(of_text[first] * len(phrases.lengths) + phrase).tolist():
                    names[pair // len(phrases.lengths)].update(phrases.items[pair % len(phrases.lengths)])
            change = np.bincount(first, minlength=len(starts) + 1) - np.bincount(first + length, minlength=len(starts) + 1)
            hit = np.cumsum(change)[:-1] > 0
            if again:
                for i, (old, cut) in enumerate(zip(block.rows.column("items").to_pylist(), block.rows.column("spans").to_pylist())):
                    names[i].update(old)
                    for a, b in cut:
                        own = slice(bounds[i], bounds[i + 1])
                        hit[own] |= (starts[own] - block.bounds[i] >= a) & (ends[own] - block.bounds[i] <= b)
            merged = [[] for _ in range(len(block))]
            for a, b in _edges(hit, of_text):
                i = of_text[a]
                merged[i].append([int(starts[a] - block.bounds[i]), int(ends[b] - block.bounds[i])])
            total = np.concatenate([[0], np.cumsum(hit)])
            return [np.diff(bounds), total[bounds[1:]] - total[bounds[:-1]], [sorted(n) for n in names], merged]

        return of

    return annotate(docs, text, FOUND, measure, keep, also=["items", "spans"] if again else [])


def _edges(hit: np.ndarray, of_text: np.ndarray) -> list[list[int]]:
    """First and last word of each stretch of hits within one text."""
    at = np.flatnonzero(hit)
    if not len(at):
        return []
    new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(of_text[at]) > 0)])
    return np.column_stack([at[new], at[np.concatenate([new[1:], [True]])]]).tolist()


def drop_phrases(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all other text and all rows stay."""
    found = find_phrases(docs, benchmark, text)
    raw = F.col(text).cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s[1]))
    starts = F.concat(F.transform("spans", lambda s: s[0]), F.array(F.octet_length(text).cast("long")))
    rest = F.array_join(F.zip_with(ends, starts, lambda a, b: F.decode(
        F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8")), "")
    return found.select(*(F.when(F.size("spans") > 0, rest).otherwise(F.col(text)).alias(c) if c == text else F.col(c)
                          for c in docs.columns))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_phrases(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
