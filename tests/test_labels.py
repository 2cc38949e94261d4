"""Prompts, batched model calls, label parsing and the reply log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from newsmill.functions.prompts import PROMPT_HEAD, PROMPT_TAIL, build_prompt, parse_label
from newsmill.plans.labels import guard_batches, head_records, latest_replies, parse_labels


def echo_model():
    # Test double: echoes each prompt and appends a fixed completion.
    def predict(prompts):
        return [p + "article" for p in prompts]
    return predict


def failing_model():
    # Test double: fails on any batch holding the word 'boom', and returns
    # one answer too few for batches holding 'short'.
    def predict(prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("boom")
        if any("short" in p for p in prompts):
            return [p for p in prompts][:-1]
        return [p + "error" for p in prompts]
    return predict


def test_prompt_bytes(spark):
    df = spark.createDataFrame([("한" * 700,), ("abc",)], "text string")
    got = [r.p for r in df.select(build_prompt(F.col("text")).alias("p")).collect()]
    assert got[1] == "[text]\nabc\n\n[Question]\nClassify the text above strictly into one of the following " \
                     "labels:\n- article\n- error\n- unknown\n\nLabel:\n"
    assert got[0] == PROMPT_HEAD + "한" * 666 + PROMPT_TAIL


@pytest.mark.parametrize("completion, label", [
    ("- Error\n", "error"), ("article\n\nLabel:", "article"), ("banana", "unknown"), ("", "unknown"),
    ("errors", "unknown"), ("news article", "article"), ("ERROR page", "error"), (" Article\n", "article"),
    ("unknown\n\nLabel:", "unknown"), ("x_article article", "article"),
])
def test_parse_label(spark, completion, label):
    answer = PROMPT_HEAD + "some text with error and article" + PROMPT_TAIL + completion
    df = spark.createDataFrame([(answer,), (None,)], "a string")
    got = [r.l for r in df.select(parse_label(F.col("a")).alias("l")).collect()]
    assert got == [label, None]


def test_latest_reply_and_guard(spark):
    t = dt.datetime(2025, 3, 1, 12)
    # Made-up reply log: a failed batch retried successfully, one failed twice, a tie on time.
    data = [
        (1, "f", 0, 0, t, None, "timeout"),
        (5, "f", 0, 3, t + dt.timedelta(hours=1), PROMPT_TAIL + "article", None),
        (2, "f", 1, 0, t, None, "timeout"),
        (6, "f", 1, 4, t + dt.timedelta(hours=1), None, "timeout again"),
        (3, "f", 2, 0, t, PROMPT_TAIL + "error", None),
        (4, "f", 2, 0, t, PROMPT_TAIL + "unknown", None),
    ]
    replies = spark.createDataFrame(
        data, "reply_id bigint, wrc_file string, record_no bigint, batch_no bigint, replied_at timestamp, "
              "answer string, error string")
    latest = {r.record_no: r for r in latest_replies(replies).collect()}
    assert latest[0].reply_id == 5 and latest[1].reply_id == 6 and latest[2].reply_id == 4
    labels = {r.record_no: (r.label, r.error) for r in parse_labels(latest_replies(replies)).collect()}
    assert labels == {0: ("article", None), 1: (None, "timeout again"), 2: ("unknown", None)}
    guarded = [(r.record_no, r.batch_no, r.error) for r in guard_batches(latest_replies(replies)).collect()]
    assert guarded == [(1, 4, "timeout again")]


def test_head_records_takes_smallest_record_numbers(spark):
    rows = [("hot", i, "u", 1, "x") for i in range(500)] + [("cold", i, "u", 1, "x") for i in (7, 3)]
    df = spark.createDataFrame(rows, "wrc_file string, record_no bigint, url string, size bigint, html string")
    got = head_records(df.repartition(4), 100).collect()
    assert sorted(r.record_no for r in got if r.wrc_file == "hot") == list(range(100))
    assert sorted(r.record_no for r in got if r.wrc_file == "cold") == [3, 7]


def test_validate_keeps_failed_batches_with_null_labels(spark):
    from conftest import data_dir
    from newsmill.plans.labels import validate_news

    def flaky():
        # Test double: a batch fails when one of its prompts has 3 mod 7 letters 'e'.
        def predict(prompts):
            if any(p.count("e") % 7 == 3 for p in prompts):
                raise RuntimeError("model down")
            return [p + "article" for p in prompts]
        return predict

    got = validate_news(spark, data_dir("sf0.01"), flaky).collect()
    failed = [r for r in got if r.error is not None]
    assert failed and all(r.label is None for r in failed)
    assert all(r.label == "article" for r in got if r.error is None)
    assert len({(r.wrc_file, r.record_no) for r in got}) == len(got)


def test_retries_are_not_sent_twice(spark, scratch_dir):
    from newsmill.plans.labels import retry_failed_labels

    log = os.path.join(scratch_dir, "log")
    answering = lambda: lambda prompts: [p + "article" for p in prompts]
    first = retry_failed_labels(spark, data_dir("sf0.01"), answering, log_dir=log).collect()
    again = retry_failed_labels(spark, data_dir("sf0.01"), answering, log_dir=log).collect()
    ids = [r.reply_id for r in spark.read.parquet(log).collect()]
    assert len(first) == len(ids) == len(set(ids)) > 0 and again == []
