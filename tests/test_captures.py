"""The capture index, page histories, the impact of rules and the stream of archive files."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows
from newsmill.operators import html5
from newsmill.operators.responses import response_pages
from newsmill.operators.markup import strip_comments
from newsmill.plans import archive_files, captures
from newsmill.sinks import corpus
from newsmill.sources.members import stage_archives


@pytest.mark.parametrize("header, status, kind", [
    ("HTTP/1.1 200 OK\r\nContent-Type: Text/HTML; charset=x", 200, "text/html"),
    ("HTTP/2 404\nCONTENT-TYPE : a/b\ncontent-type:\tc/d \r\nX: y", 404, "c/d"),
    ("HTTP/1.1 20 OK\r\nX-Content-Type: a/b", None, None),
    ("HTTP/1.1 2000", None, None),
    ("\r\nHTTP/1.1 200 OK\r\nContent-Type: ;a", None, None),
    ("HTTP/1.1 301", 301, None),
])
def test_http_headers(spark, header, status, kind):
    found = spark.createDataFrame([(header,)], "h string").select(
        captures.http_status(F.col("h")), captures.http_content_type(F.col("h"))).first()
    assert tuple(found) == (status, kind)


def test_a_lookup_by_url_reads_few_files(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so little data becomes one file
    try:
        check_lookup(spark, scratch_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check_lookup(spark, scratch_dir):
    made = spark.range(20_000).select(F.col("id").alias("record_id"), F.format_string("http://%05d.example/", F.col("id") % 5000).alias("url"),
                                      F.timestamp_seconds("id").alias("captured_at"))
    found = captures.store_captures(made.repartition(4), scratch_dir).filter("url = 'http://00042.example/'")
    assert "EqualTo(url,http://00042.example/)" in found._jdf.queryExecution().toString()
    assert found.select(F.input_file_name()).distinct().count() == 1 < len([f for f in os.listdir(os.path.join(scratch_dir, "captures")) if f.endswith("parquet")])
    assert sorted(r.record_id for r in found.collect()) == [42, 5042, 10042, 15042]


def test_versions_begin_where_the_text_changes(spark, scratch_dir):
    # Made-up captures: (record_id, url, second, text).
    seen = [(1, "a", 5, "x"), (2, "a", 1, "x"), (3, "a", 9, "y"), (4, "a", 9, "x"), (5, "a", 12, "x"), (6, "b", 1, "y"), (7, "", 1, "y"), (8, "b", None, "z")]
    df = spark.createDataFrame(seen, "record_id long, url string, second long, text string").select(
        "record_id", "url", F.timestamp_seconds("second").alias("captured_at"), "text")
    found = captures.page_versions(df, scratch_dir).select(
        "url", "version", "text", F.unix_timestamp("first_seen"), F.unix_timestamp("last_seen"), "captures")
    assert rows(found) == [("a", 1, "x", 1, 5, 2), ("a", 2, "y", 9, 9, 1), ("a", 3, "x", 9, 12, 2), ("b", 1, "y", 1, 1, 1)]


def elements(page):
    waiting = list(html5.parse(page).children)
    while waiting:
        node = waiting.pop()
        if isinstance(node, html5.Element):
            waiting += node.children
            yield node


def touches(kind, pattern, page):
    for e in elements(page):
        names = [name.lower() for name, _ in e.attrs]
        tokens = [] if e.name == "body" else next((v for n, v in e.attrs if n.lower() == "class"), "").lower().split()
        if kind == "tags" and e.name == pattern.lower() or kind == "attributes" and pattern.lower() in names \
                or kind == "classes" and pattern.lower() in tokens or kind == "attribute_prefixes" and any(n.startswith(pattern) for n in names):
            return True
        if kind == "class_keywords" and any(
                t.startswith(pattern[1:]) if pattern[0] == "^" else t.endswith(pattern[:-1]) if pattern[-1] == "$" else pattern in t for t in tokens):
            return True
    return False


def test_archives_that_arrive_are_ingested_once(spark, scratch_dir):
    # Made-up deliveries of the given archives: one, then the others, then nothing.
    archives = spark.read.parquet(os.path.join(data_dir("sf0.001"), "archive_files.parquet")).select("archive", "content")
    first = archives.agg(F.min("archive")).first()[0]
    arrivals, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "root")
    for number, part in enumerate((archives.filter(F.col("archive") == first), archives.filter(F.col("archive") != first), None)):
        if part is not None:
            stage_archives(part, os.path.join(arrivals, str(number)), F.substring_index("archive", "/", -1))
        archive_files.ingest_arrivals(spark, arrivals, root, files_per_trigger=1)
    pages, rejects = archive_files.corpus_pages(spark, root), archive_files.corpus_rejects(spark, root)
    archive_files.ingest_staged(archives, os.path.join(scratch_dir, "whole"))
    whole = archive_files.corpus_pages(spark, os.path.join(scratch_dir, "whole"))
    assert rows(pages.select("record_no", "url", "html")) == rows(whole.select("record_no", "url", "html"))
    counted = spark.read.parquet(os.path.join(root, "progress")).agg(F.sum("pages"), F.sum("rejects"), F.sum("page_bytes")).first()
    assert tuple(counted) == (pages.count(), rejects.count(), pages.agg(F.sum(F.octet_length("html"))).first()[0])
    ledger = [r.line for r in corpus.read_ledger(spark, root).collect()]
    assert len(ledger) == len(set(ledger)) == archives.count() - rejects.filter("reason = 'damaged'").select("archive").distinct().count()
