"""Monthly ingest: resumable writes, ledger appends and partition replacement."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from newsmill.operators.rules import load_rule_set
from newsmill.plans.ingest import corpus_partitions, ingest_month
from newsmill.sources.tables import read_table


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("manifest_lines", "ledger_lines", "archive_probes", "warc_records")]


def run(spark, folder, root):
    manifest, ledger, probes, records = tables(spark, folder)
    rules = load_rule_set(read_table(spark, folder, "cleaning_rules"), "default")
    return ingest_month(spark, manifest, ledger, probes, records, rules, "2025/03", root)


def test_rerun_repeats_only_pending_work(spark, scratch_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(scratch_dir, "corpus")
    first = run(spark, folder, root)
    states = {r.archive: r.state for r in first.outcomes.collect()}
    appended = {r.output_name for r in first.appended.collect()}
    assert set(states.values()) <= {"done", "ingested", "incomplete", "fetch_failed"}
    assert appended == {a.rsplit("/", 1)[-1].replace(".warc.gz", ".wrc.gz", 1)
                        for a, s in states.items() if s == "ingested"}
    pages_before = first.pages.count()
    keys_before = first.pages.select("archive", "record_no").distinct().count()
    assert pages_before == keys_before

    second = run(spark, folder, root)
    states2 = {r.archive: r.state for r in second.outcomes.collect()}
    for archive, state in states.items():
        assert states2[archive] == ("done" if state == "ingested" else state)
    assert second.appended.count() == 0
    corpus = spark.read.parquet(os.path.join(root, "records")).filter("kind = 'page'")
    assert corpus.count() == corpus.select("archive", "record_no").distinct().count()
    assert corpus.count() == pages_before
    ledger = spark.read.parquet(os.path.join(root, "ledger"))
    assert ledger.count() == len(appended)


def test_pages_match_cleaned_responses_and_sizes(spark, scratch_dir):
    folder = data_dir("odd")
    result = run(spark, folder, os.path.join(scratch_dir, "corpus"))
    pages = result.pages
    assert pages.filter(F.col("size") != F.octet_length("html")).count() == 0
    read = {r.archive for r in result.outcomes.collect() if r.state in ("ingested", "incomplete")}
    assert {r.archive for r in pages.select("archive").distinct().collect()} <= read
    parts = corpus_partitions(pages).collect()
    assert sum(p.pages for p in parts) == pages.count()
    assert all((p.year, p.month) == (2025, 3) for p in parts)


def test_rewriting_one_archive_keeps_the_others(spark, scratch_dir):
    root = os.path.join(scratch_dir, "corpus")
    df = spark.createDataFrame(
        [(2025, 3, "a", 1, "x"), (2025, 3, "b", 1, "y"), (2025, 3, "b", 2, "z")],
        "year int, month int, archive string, record_no bigint, html string")
    df.write.partitionBy("year", "month", "archive").parquet(root)
    again = spark.createDataFrame([(2025, 3, "b", 9, "new")], df.schema)
    (again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "archive").parquet(root))
    got = sorted((r.archive, r.record_no) for r in spark.read.parquet(root).collect())
    assert got == [("a", 1), ("b", 9)]
