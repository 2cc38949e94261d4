"""A small page classifier that learns from the labels a language model gave.

A large model can label a part of a corpus; what it decided there teaches a
logistic regression on the words of the texts, which labels the rest at the
cost of reading it.
"""

from __future__ import annotations

from math import sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.prompts import LABELS, TEXT_LIMIT
from newsmill.functions.text import normalize_text, truncate_utf8
from newsmill.plans.labels import KEY, latest_replies, parse_labels
from newsmill.plans.text import non_empty_text
from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table
from newsmill.sources.wrc import read_wrc

#: Places that words are hashed to.
WORD_PLACES = 1 << 16
#: Parts of the texts; each is judged by a model that learned from the others.
FOLDS = 5
#: A word counts only if it goes with a label more than chance explains: three standard errors at even odds.
CHANCE = 1.5


def with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, the vector of the words it holds; a null text has none."""
    split = texts.withColumn("text", F.split(F.coalesce("text", F.lit("")), " "))
    return HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="text", outputCol="words").transform(split).drop("text")


def learn(labelled: DataFrame, count: int) -> LogisticRegressionModel:
    """A model of ``label`` from ``words``, for ``count`` labelled rows (at least one)."""
    numbered = labelled.select("words", (F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")) - 1).cast("double").alias("class"))
    return LogisticRegression(featuresCol="words", labelCol="class", family="multinomial", maxIter=20, tol=1e-3, elasticNetParam=1.0,
                              regParam=CHANCE / sqrt(count)).fit(numbered)


def guessed(words: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``guess``; 'unknown' where there is no model."""
    if model is None:
        return words.withColumn("guess", F.lit("unknown"))
    guess: Column = F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int"))
    return model.transform(words).withColumn("guess", guess).drop("rawPrediction", "probability", "prediction")


def distil(texts: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` by ``guess``, a label learned from the ``label`` of other texts.

    Rows with a null label teach nothing but get a guess as well.  Equal texts
    are in one fold, so none is judged by what its own copies taught.  The
    model of all labels is stored as ``folder``/model, for pages that come
    later; without any label there is none, and each guess is 'unknown'.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    made = with_words(texts.withColumn("fold", fold))
    made.write.partitionBy("fold").parquet(f"{folder}/words")
    words = texts.sparkSession.read.schema(made.schema).parquet(f"{folder}/words")  # without rows no file tells the columns
    labelled = words.filter("label is not null")
    counts = {r.fold: r["count"] for r in labelled.groupBy("fold").count().collect()}
    total = sum(counts.values())
    if total:
        learn(labelled, total).save(f"{folder}/model")
    guesses = None
    for part in range(FOLDS):
        others = total - counts.get(part, 0)
        model = learn(labelled.filter(F.col("fold") != part), others) if others else None
        judged = guessed(words.filter(F.col("fold") == part), model).drop("words", "fold")
        guesses = judged if guesses is None else guesses.unionByName(judged)
    return guesses


def guess_labels(texts: DataFrame, folder: str) -> DataFrame:
    """Replace the ``text`` of new pages by ``guess``, by the model that ``distil`` stored in ``folder``."""
    return guessed(with_words(texts), LogisticRegressionModel.load(f"{folder}/model")).drop("words")


def distil_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded label of each page with visible text, and what a small classifier makes of it."""
    pages = non_empty_text(read_wrc(read_table(spark, folder, "wrc_records")))
    texts = pages.select(*KEY, truncate_utf8(normalize_text(F.col("text")), TEXT_LIMIT).alias("text"))
    labels = parse_labels(latest_replies(read_table(spark, folder, "model_replies"))).select(*KEY, "label")
    return distil(texts.join(labels, KEY, "left"), fresh_dir(spark, "page-classifier")).select(*KEY, "label", "guess")
