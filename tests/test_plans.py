"""Physical plans: shuffles, broadcasts and Python evaluations where expected."""

from pyspark.sql import functions as F

from conftest import data_dir
from newsmill.operators.markup import clean_html, cleaned_text
from newsmill.operators.responses import response_pages
from newsmill.operators.rules import DEFAULT_RULES
from newsmill.plans import ingest, labels
from newsmill.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def spread_records(spark):
    records = read_table(spark, data_dir("sf0.01"), "warc_records")
    return records.repartition(spark.sparkContext.defaultParallelism * 2).cache()


def test_cleaning_is_one_stage_with_one_python_pass(spark):
    pages = response_pages(spread_records(spark))
    plan = plan_of(pages.select("record_id", clean_html(F.col("html"), DEFAULT_RULES).alias("html")))
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_text_filter_does_not_run_the_parser_twice(spark):
    pages = response_pages(spread_records(spark))
    text = pages.select("record_id", cleaned_text(F.col("html"), DEFAULT_RULES).alias("text"))
    plan = plan_of(text.filter(F.col("text") != ""))
    assert plan.count("ArrowEvalPython") == 1


def test_model_is_called_once_per_row(spark):
    from newsmill.plans.labels import label_pages

    def model():
        # Test double: labels everything as an article.
        return lambda prompts: [p + "article" for p in prompts]

    good = labels.read_wrc(spark, data_dir("sf0.01"))
    plan = plan_of(label_pages(good, model).filter(F.col("label").isNotNull()))
    assert plan.count("ArrowEvalPython") == 2  # text extraction and the model, once each


def test_ledger_anti_join_is_broadcast(spark):
    plan = plan_of(ingest.pending_archives(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_head_of_each_file_is_limited_before_the_shuffle(spark):
    plan = plan_of(labels.head_records_query(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_aggregate_before_the_shuffle(spark):
    from newsmill.plans import warc

    plan = plan_of(warc.host_stats(spark, data_dir("sf0.01")))
    assert "partial_count" in plan
