"""Licence scan: which licences a text names, quotes or is put under.

Texts are read as plain words.  A rule's pattern is searched only where its
keywords occur, so most texts are settled by looking at their words.  Of
detections that overlap, one that lies within another is dropped unless it
ranks higher: "general public license" inside "lesser general public license"
says nothing of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from newsmill.llm.license_rules import Rule, phrase_rules, stock_rules
from newsmill.llm.packed import annotate
from newsmill.sources.tables import read_table

#: Phrases that always count, wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case.
PLAIN = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))

FOUND = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("confidence", T.DoubleType()),
    T.StructField("start", T.LongType()), T.StructField("words", T.LongType())]))


def by_keyword(rules: Iterable[Rule]) -> dict[bytes, list[tuple[int, frozenset[bytes]]]]:
    """For one word of each set of keywords, the rules' numbers and the set."""
    index: dict[bytes, list[tuple[int, frozenset[bytes]]]] = {}
    for number, rule in enumerate(rules):
        for words in rule.keywords:
            needed = frozenset(w.encode() for w in words)
            index.setdefault(min(needed, key=lambda w: (len(w) < 4, w)), []).append((number, needed))
    return index


def without_contained(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of (start, -end, rank, rule), those that lie within no other of the same or a higher rank.

    Rank 0 always stays.  One pass over the sorted detections keeps the
    furthest end seen for each rank.
    """
    kept, ends = [], {}
    for hit in sorted(found):
        _, end, rank, _ = hit
        if rank == 0 or not any(r <= rank and e >= -end for r, e in ends.items()):
            kept.append(hit)
        ends[rank] = max(ends.get(rank, 0), -end)
    return kept


def scanner(rules: list[Rule]):
    """A function from a text in UTF-8 to its number of words and its detections in order."""
    index = by_keyword(rules)
    keywords = frozenset(index)

    def scan(text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(PLAIN).split()
        gates = keywords.intersection(words)
        if not gates:
            return len(words), []
        held = set(words)
        chosen = sorted({number for gate in gates for number, needed in index[gate] if needed <= held})
        if not chosen:
            return len(words), []
        plain = b" " + b" ".join(words) + b" "
        found = [(m.start(1), -m.end(1), rules[i].rank, i) for i in chosen for m in rules[i].pattern.finditer(plain)]
        out, at, word = [], 0, -1
        for start, end, _, i in without_contained(found):
            word, at = word + plain.count(b" ", at, start), start
            out.append((rules[i].label, rules[i].kind, rules[i].confidence, word, plain.count(b" ", start, -end) + 1))
        return len(words), out

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add n_words and licenses, the detections of each text in order.

    A detection has its label, kind (phrase, tag, text, notice or name),
    confidence, first word (from 0) and number of words.  Null and empty texts
    have neither words nor licences.  Input columns of these two names give way.
    """
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("licenses", FOUND)])

    def measure():
        import pyarrow as pa

        scan, kind = scanner(phrase_rules(phrases) + stock_rules()), to_arrow_type(FOUND)

        def of(block):
            counts, found = zip(*map(scan, block.texts()))
            return [np.array(counts), pa.array(found, kind)]

        return of

    return annotate(docs, text, added, measure, keep)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of each document, and where the plain phrases among them stand."""
    found = scan_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    base = F.filter("licenses", lambda x: x["kind"] == "phrase")
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")
    doubt = F.aggregate("licenses", F.lit(1.0), lambda left, x: left * (1 - x["confidence"]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"), (1 - doubt).alias("score"))
