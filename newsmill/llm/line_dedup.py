"""Repeated passages: later copies of a run of words are deleted.

Every run of ``gram`` words is hashed and the hashes are winnowed: of each
``window`` neighbouring ones the smallest becomes a fingerprint.  Two copies of
a passage of ``least_words`` words therefore have a fingerprint in common,
wherever they start and end and whatever surrounds them.  Each fingerprint is
matched with its first occurrence.  Neighbouring fingerprints of a passage
touch, so matches that touch and lead to one stretch of one earlier text are
joined to a run, and each run is extended word by word to either side as far as
the texts agree.  A run of enough words, all of which have thus stood together
before, is deleted from the later text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: Shorter runs are left alone.
LEAST_WORDS = 25


def pieces(text: Column) -> Column:
    """The text's words, each with the white space that follows it."""
    return F.split(text, r"(?<=\s)(?=\S)")


def hashes(text: Column) -> Column:
    """A hash of each word of the text, without white space."""
    return F.transform(F.split(F.btrim(text, F.lit(" \n\r\t\x0b\f")), r"\s+"), lambda w: F.xxhash64(w))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once a row wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def joined(values: Column, width: int, join: Callable[..., Column]) -> Column:
    """``join`` over each ``width`` neighbouring values; none where fewer are left."""
    def further(held: int, reached: int) -> Callable[[Column], Column]:
        steps = sorted({min(i * held, reached - held) for i in range(1, 4)})
        return lambda v: F.transform(v, lambda x, i: join(x, *(F.get(v, i + s) for s in steps)))

    held = 1
    while held < width:  # each step joins what up to four places hold
        reached = min(4 * held, width)
        values, held = once(values, further(held, reached)), reached
    return once(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - width + 1, F.lit(0))))


def widths(least_words: int) -> tuple[int, int]:
    """(words in a fingerprint, neighbours of which one is chosen): any ``least_words`` words hold a
    chosen one, and the next is never further away than its own width."""
    gram = (least_words + 2) // 2
    return gram, max(1, least_words - gram + 1)


def fingerprints(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """(uid, rank, print, position) of each selected run of words in ``texts`` (uid, rank, text).

    A run is selected if ``window`` neighbouring ones, itself among them, hold no smaller hash.
    Deep inside one word repeated on and on all runs are alike, and one is kept for each
    stretch that has just enough words to be deleted: those between would add nothing.
    """
    runs = texts.select("uid", "rank", joined(hashes(F.col("text")), gram, F.xxhash64).alias("prints")) \
        .select("uid", "rank", "prints", F.posexplode_outer("prints").alias("position", "print"))
    order = lambda value: F.shiftright(value, 31)  # of equal ones the left is the smaller

    def larger(side: int) -> Column:
        """How many neighbours in a row are larger on one side."""
        count = F
        for i in range(1, window):
            other, own = order(F.get("prints", F.col("position") + side * i)), order(F.col("print"))
            count = count.when(~F.coalesce(other > own if side < 0 else other >= own, F.lit(False)), i - 1)
        return count.otherwise(window - 1) if window > 1 else F.lit(0)

    like = lambda step: F.coalesce(F.get("prints", F.col("position") + step) == F.col("print"), F.lit(False))
    spare = like(1) & like(-gram) & like(gram) & (F.col("position") % (gram + window - 1) != 0)
    return runs.filter(F.col("print").isNotNull() & (larger(-1) + larger(1) >= window - 1) & ~spare).select("uid", "rank", "print", "position")


def before(words: Column, at: Column, reach: int) -> Column:
    """Up to ``reach`` words that end at a place, the nearest first."""
    return F.reverse(F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))


def after(words: Column, at: Column, reach: int) -> Column:
    """Up to ``reach`` words from a place on."""
    return F.slice(words, at + 1, F.lit(reach))


def repeated_runs(texts: DataFrame, rows: DataFrame, text: str, least_words: int, folder: str) -> DataFrame:
    """(uid, edges): for each of ``texts`` (uid, rank, text) the left and right edges in turn of the runs that stand earlier in the corpus.

    An edge has its place ``at`` and the hashes ``near`` of the words that lie beyond it in the earlier text,
    which is read from column ``text`` of the whole ``rows`` (uid, row).
    """
    spark, (gram, window) = rows.sparkSession, widths(least_words)
    fingerprints(texts, gram, window).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    # Stored, so that a join with a very common fingerprint can be split.
    prints.groupBy("print").agg(F.min(F.struct("rank", "uid", "position")).alias("first"), F.count("*").alias("copies")) \
        .filter("copies > 1").select("print", "first").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    later = prints.join(first, "print").filter(F.struct("rank", "uid", "position") > F.col("first"))
    # How far the later copy is displaced; within one stretch of an earlier text it stays the same.
    matches = later.select("uid", "position", F.col("first.uid").alias("source"), F.col("first.position").alias("place")) \
        .withColumn("shift", F.col("position") - F.col("place"))
    stretch = ["uid", "source", "shift"]
    ordered = Window.partitionBy(*stretch).orderBy("position")
    new = F.coalesce(F.col("position") > F.lag("position").over(ordered) + gram, F.lit(True)).cast("int")
    match = F.struct("position", "source", "place")
    runs = matches.withColumn("new", new).withColumn("part", F.sum("new").over(ordered)).groupBy(*stretch, "part").agg(
        F.min(match).alias("left"), F.max(match).alias("right")).withColumn("run", F.struct("source", "shift", "part"))
    runs.select("uid", "run", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), "left.*"), F.struct(F.lit(1).alias("side"), "right.*")))).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    wanted = edges.groupBy(F.col("source").alias("uid")).agg(F.collect_set(F.struct("side", "place")).alias("wanted"))
    # The text is taken out of the whole row, so that this join and the caller's share one shuffle.
    around = once(F.col("row"), lambda r: once(hashes(r[text]), lambda h: F.transform("wanted", lambda x: F.struct(
        x["side"].alias("side"), x["place"].alias("place"),
        F.when(x["side"] == 0, before(h, x["place"], window - 1)).otherwise(after(h, x["place"] + gram, window - 1)).alias("near")))))
    near = rows.join(wanted.hint("shuffle_hash"), "uid").select(F.col("uid").alias("source"), F.inline(around)) \
        .dropDuplicates(["source", "side", "place"])
    edge = F.struct("run", "side", (F.col("position") + F.col("side") * gram).alias("at"), "near")
    return edges.join(near, ["source", "side", "place"]).groupBy("uid").agg(F.sort_array(F.collect_list(edge)).alias("edges"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of passages taken out of ``text``, and ``removed``, the number of words taken out.

    The copy that stays is that of the smallest doc_id (null ids first).  No word
    goes unless ``least_words`` in a row around it stood in one text before;
    where a passage was quoted in parts earlier, a few words between the parts
    may stay.  Rows equal in id and text are one document to this operator: all
    or none of them lose a passage.  Null texts stay null.  An input column
    named ``removed`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "removed"]
    rows = docs.select(F.xxhash64(doc_id, text).alias("uid"), F.struct(*columns).alias("row"))
    texts = docs.select(F.xxhash64(doc_id, text).alias("uid"), F.col(doc_id).alias("rank"), F.col(text).alias("text")).filter("text is not null")
    runs = repeated_runs(texts, rows, text, least_words, fresh_dir(docs.sparkSession, "repeated-passages"))
    reach = widths(least_words)[1] - 1

    def agreeing(own: Column, near: Column) -> Column:
        same = F.zip_with(own, near, lambda a, b: F.coalesce(a == b, F.lit(False)))
        return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")

    def grown(h: Column) -> Column:
        """Each run as the places of its words."""
        def run(i):
            left, right = F.get("edges", 2 * i), F.get("edges", 2 * i + 1)
            return F.sequence(left["at"] - agreeing(before(h, left["at"], reach), left["near"]),
                              right["at"] + agreeing(after(h, right["at"], reach), right["near"]) - 1)
        return F.transform(F.sequence(F.lit(0), (F.size("edges") / 2).cast("int") - 1), run)

    def shortened(part: Column) -> Column:
        long = F.filter(once(hashes(F.col("row")[text]), grown), lambda r: F.size(r) >= least_words)
        return once(F.array_distinct(F.flatten(long)), lambda gone: F.struct(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(part) - 1), gone), lambda i: F.get(part, i)), "").alias("text"),
            F.size(gone).alias("removed")))

    short = rows.join(runs.hint("shuffle_hash"), "uid", "left").withColumn(
        "short", F.when(F.col("edges").isNotNull(), once(pieces(F.col("row")[text]), shortened)))
    return short.select(*(F.when(F.col("short.removed") > 0, F.col("short.text")).otherwise(F.col("row")[c]).alias(c) if c == text
                          else F.col("row")[c].alias(c) for c in columns), F.coalesce("short.removed", F.lit(0)).alias("removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage only where it occurs first."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
