"""Cleans a corpus of documents for language-model training, stage by stage.

Each stage is stored before the next one reads it, so a lost executor costs at
most the stage that is running.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table

#: Documents with this toxicity score or more are rejected.
TOXIC = 0.3


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Hide all columns but doc_id and text from a stage, so that none of them meets a name the stage works with."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
        return stage(spark, docs.withColumnsRenamed(hidden), sf_dir).withColumnsRenamed({h: c for c, h in hidden.items()})

    return run


@keeping_columns
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents; the lexicon is learned from the folder's labelled documents."""
    lexicon = toxicity.corpus_lexicon(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    return toxicity.score_toxicity(docs, lexicon).filter(F.col("score") < TOXIC).select(*docs.columns)


@keeping_columns
def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages; a document of which nothing is left goes."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.filter((F.col("removed") == 0) | (F.trim("text") != "")).select(*docs.columns)


@keeping_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, also where rows share a doc_id or have none."""
    folder = fresh_dir(spark, "near-duplicates")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")  # stored, so that keys stay the same
    rows = spark.read.parquet(f"{folder}/rows")
    groups = near_dedup.near_duplicates(rows, folder, doc_id="__row")
    return rows.join(groups.filter(~F.col("kept")).select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(*docs.columns)


@keeping_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; every document stays."""
    return decontamination.drop_phrases(docs, read_table(spark, sf_dir, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text as ``ids``; an input column of that name gives way."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
