"""The page classifier learned from recorded labels."""

import random

from pyspark.sql import functions as F
from newsmill.plans import page_classifier

TEXTS = "id long, text string, label string"


def made_up_texts(n, label):
    """Invented texts of 30 words; about half of them hold the word 'Harbour'."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    for i in range(n):
        text = pick.choices(words, k=30) + ["Harbour" if pick.random() < 0.5 else "harbour"]
        pick.shuffle(text)
        yield i, " ".join(text), label(text, pick)


def share_right(df):
    return df.filter("label is not null").agg(F.avg((F.col("label") == F.col("guess")).cast("int"))).first()[0]


def test_a_word_that_decides_the_label_is_found(spark, scratch_dir):
    texts = spark.createDataFrame(list(made_up_texts(2000, lambda t, _: "article" if "Harbour" in t else "error")), TEXTS)
    assert share_right(page_classifier.distil(texts, scratch_dir + "/a")) > 0.99
    later = page_classifier.guess_labels(spark.createDataFrame([(1, "Harbour w1"), (2, "w1 w2"), (3, None)], "id long, text string"), scratch_dir + "/a")
    assert {r.id: r.guess for r in later.collect()} == {1: "article", 2: "error", 3: "error"}


def test_chance_teaches_nothing(spark, scratch_dir):
    texts = spark.createDataFrame(list(made_up_texts(500, lambda _, pick: pick.choice(["article"] * 3 + ["error", "unknown"]))), TEXTS)
    commonest = texts.groupBy("label").count().agg(F.max("count")).first()[0] / 500
    assert share_right(page_classifier.distil(texts, scratch_dir + "/a")) >= 0.9 * commonest


def test_no_text_is_judged_by_its_own_label(spark, scratch_dir):
    """Copies of one text are the only ones with a label, so nothing may be known about them."""
    rows = [(1, "a b", "error"), (2, "a b", "error"), (3, "c d", None), (4, None, None), (5, "", None)] + [(i, f"e{i}", None) for i in range(6, 40)]
    found = {r.id: r.guess for r in page_classifier.distil(spark.createDataFrame(rows, TEXTS), scratch_dir + "/a").collect()}
    assert len(found) == len(rows) and found[1] == found[2] == "unknown" and "error" in found.values()


def test_one_label_no_label_and_no_rows(spark, scratch_dir):
    for number, label in enumerate(["article", "unknown", None]):
        texts = spark.createDataFrame([(i, f"w{i} x", label) for i in range(40)], TEXTS)
        found = page_classifier.distil(texts, f"{scratch_dir}/{number}")
        assert {r.guess for r in found.collect()} == {label or "unknown"}
    assert page_classifier.distil(texts.limit(0), scratch_dir + "/none").count() == 0
