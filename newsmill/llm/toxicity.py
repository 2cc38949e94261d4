"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, letters of other scripts that look Latin
and digits that stand for letters become that letter, punctuation becomes a
space.  An Aho-Corasick automaton then finds the lexicon's terms in one pass.
Terms inside an exception phrase do not count.  The weights found are set in
relation to the text's length.

The lexicon is learned from labelled documents: beginnings of words (so that
inflected and disguised endings are covered) and whole words that are many
times more frequent in toxic documents than in others.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.llm.labelled import fit_logistic, key_remainder, labelled_sample, sigmoid
from newsmill.llm.packed import Block, annotate, blocks
from newsmill.sources.tables import read_table

#: Labelled documents the lexicon is learned from, at most.
TRAINING_ROWS = 12_000
#: A term must occur in so many toxic training documents, and in such a share of them.
SUPPORT, SUPPORT_SHARE = 5, 0.01
#: Natural logarithm of how much more frequent a term must be in toxic documents.
LEAST_WEIGHT = 2.5
#: Lengths of the word beginnings that are tried as terms.
STEMS = range(4, 9)

#: Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKE = "авеёкмнорстухіјѕԁαβεικνορτυχ"
LATIN = "abeekmhopctyxijsdabeiknoptux"
#: Digits and signs written for letters.
DISGUISE = "013457@$"
MEANT = "oieastas"

FOLD = np.array([c if chr(c).isalnum() else 32 for c in range(128)] + list(range(128, 256)), np.uint8)
FOLD[65:91] += 32
FOLD[[ord(a) for a in DISGUISE]] = [ord(b) for b in MEANT]
#: The Latin letter for the two bytes of each lookalike.
TWINS = np.zeros(65536, np.uint8)
for _a, _b in zip(LOOKALIKE + LOOKALIKE.upper(), LATIN * 2):
    TWINS[int.from_bytes(_a.encode(), "big")] = ord(_b)


def fold(block: Block) -> list[str]:
    """The texts as the automaton reads them: one character for each byte, a space at either end."""
    data, bounds = FOLD[block.data], block.bounds
    pair = block.data[:-1].astype(np.uint16) << 8 | block.data[1:]
    capital = np.flatnonzero((pair >= 0xC380) & (pair < 0xC39F))
    data[capital + 1] += 32
    twin = np.flatnonzero(TWINS[pair])
    if len(twin):
        data[twin] = TWINS[pair[twin]]
        kept = np.ones(len(data), bool)
        kept[twin + 1] = False
        data, bounds = data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    raw, at = data.tobytes().decode("latin-1"), bounds.tolist()
    return [f" {raw[a:b]} " for a, b in zip(at, at[1:])]


def words_of(text: str) -> list[str]:
    return [w for w in text.split(" ") if w]


def terms_of(text: str) -> set[str]:
    """All candidate terms of a folded text: word beginnings, and whole words with their closing space."""
    words = set(words_of(text))
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if n <= len(w)}


@dataclass
class Lexicon:
    """Terms and exception phrases as folded text, and the scale from weights to a probability."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float] = (0.0, 0.0, -40.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.terms.keys() | self.exceptions:
            found.add_word(phrase, (len(phrase), self.terms.get(phrase, 0.0), phrase in self.exceptions))
        found.make_automaton()
        return found

    def features(self, texts: list[str], automaton) -> np.ndarray:
        """For each folded text: the weight found, and that weight for a hundred characters, both as logarithms."""
        out = np.zeros((len(texts), 2))
        if not len(self.terms):
            return out
        for i, text in enumerate(texts):
            found = list(automaton.iter(text))
            if found:
                weight, begun = 0.0, math.inf  # from the last end to the first; the earliest start of exceptions that end no sooner
                for end, own in groupby(reversed(found), key=lambda hit: hit[0]):
                    own = [hit for _, hit in own]
                    begun = min([begun, *(end - size for size, _, spare in own if spare)])
                    weight += sum(w for size, w, _ in own if w and end - size < begun)
                out[i] = math.log1p(weight), math.log1p(100 * weight / len(text))
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ np.array(self.scale[:2]) + self.scale[2])


def _weight(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _count(labelled: DataFrame, parts) -> DataFrame:
    """(term, toxic, clean): documents of each label in which ``parts`` finds the term, counted task by task, then summed."""

    def count(batches):
        import pyarrow as pa

        found = Counter(), Counter()
        for block in blocks(batches, "text"):
            for text, label in zip(fold(block), block.rows.column("label").to_pylist()):
                found[label > 0].update(parts(text))
                found[label > 0][""] += 1
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": [found[1][t] for t in terms],
                                          "clean": [found[0][t] for t in terms]})

    return labelled.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn terms, exceptions and scale from a bounded DataFrame of (text, label), label 1 being toxic.

    Without toxic or without clean rows the lexicon is empty and every text scores 0.
    """
    counts = {r.term: (r.toxic, r.clean) for r in _count(labelled, terms_of).filter(
        (F.col("term") == "") | (F.col("toxic") >= SUPPORT) & (F.col("toxic") > F.col("clean"))).collect()}
    totals = counts.pop("", (0, 0))
    if not min(totals):
        return Lexicon()
    weights = {t: w for t, (a, b) in counts.items() if a >= SUPPORT_SHARE * totals[0]
               and (w := _weight(a, b, *totals)) >= LEAST_WEIGHT}
    terms: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (-weights[t] * counts[t][0], len(t), t)):
        if not any(term.startswith(known) or known.startswith(term) for known in terms):
            terms[term] = weights[term]
    lexicon = Lexicon(terms)

    def phrases(text: str) -> set[str]:
        """The terms of a text with the word before or after them."""
        words = words_of(text)
        own = [i for i, w in enumerate(words) if any(f" {w[:n]}" in terms for n in STEMS) or f" {w} " in terms]
        return {f" {' '.join(words[a:a + 2])} " for i in own for a in (i - 1, i) if 0 <= a < len(words) - 1}

    lexicon.exceptions = {r.term for r in _count(labelled, phrases).filter(
        (F.col("clean") >= SUPPORT) & (F.col("term") != "")).collect() if _weight(r.toxic, r.clean, *totals) < 0}

    def measure(batches):
        import pyarrow as pa

        automaton = lexicon.automaton()
        for block in blocks(batches, "text"):
            x = lexicon.features(fold(block), automaton)
            yield pa.RecordBatch.from_pydict({"a": x[:, 0], "b": x[:, 1], "label": block.rows.column("label")})

    rows = np.array([tuple(r) for r in labelled.mapInArrow(measure, "a double, b double, label double").collect()])
    lexicon.scale = tuple(fit_logistic(rows[:, :2], rows[:, 2], steps=1500).tolist())
    return lexicon


SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` between 0 and 1, higher for more toxic; a null text scores like an empty one."""

    def measure():
        automaton = lexicon.automaton()
        return lambda block: [lexicon.probability(lexicon.features(fold(block), automaton))]

    return annotate(docs, text, SCORE, measure, keep)


def corpus_lexicon(spark: SparkSession, folder: str, docs: DataFrame) -> Lexicon:
    """The lexicon learned from ``docs`` and the folder's labels, without the held-out quarter."""
    labels = read_table(spark, folder, "labels").filter(key_remainder(F.col("doc_id"), 4) != 2)
    labelled = labelled_sample(docs, labels, "toxic", TRAINING_ROWS).persist()
    lexicon = learn_lexicon(labelled)
    labelled.unpersist()
    return lexicon


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document by a lexicon that has seen no document of the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, corpus_lexicon(spark, folder, docs), keep=["doc_id"]).select(
        "doc_id", (key_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
