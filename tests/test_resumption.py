"""Interrupted and repeated work: models, ingests and readers."""

import gzip
import os
import time

from pyspark.sql import functions as F
from newsmill.operators.markup import clean_page, strip_comments
from newsmill.operators.rules import DEFAULT_RULES
from newsmill.plans.ingest import ingest_month
from newsmill.plans.warc import duplicate_responses
from newsmill.sources.wrc import read_wrc_files
from newsmill.sources.warc import read_warc_files
from conftest import data_dir


def answering(name):
    def make():
        return lambda prompts: [name] * len(prompts)
    return make


def archive_record(archive, no, length):
    page = b"HTTP/1.1 200 OK\r\n\r\n<p>text</p>"
    lines = ["WARC/1.0", "WARC-Type: response", f"WARC-Target-URI: http://a.example/{no}", f"Content-Length: {length or len(page)}"]
    return archive, no, no, lines, bytearray(page)


def test_a_repaired_archive_completes(spark, scratch_dir):
    listing, archive = "2025/03", "crawl-data/CC-NEWS/2025/03/CC-NEWS-20250301000000-00001.warc.gz"
    manifest = spark.createDataFrame([(1, listing, 0, archive)], "line_id long, listing string, line_no long, line string")
    ledger = spark.createDataFrame([], "listing string, line string")
    probes = spark.createDataFrame([(1, archive, None, 200, 10, 10)],
                                   "probe_id long, path string, probed_at timestamp, http_status int, content_length long, staged_length long")
    schema = "archive string, record_no long, record_id long, header_lines array<string>, payload binary"
    run = lambda last, lines=ledger: ingest_month(
        spark, manifest, lines, probes, spark.createDataFrame([archive_record(archive, i, last if i == 2 else None) for i in range(3)], schema),
        DEFAULT_RULES, listing, os.path.join(scratch_dir, "root"))
    cut = run(9999)
    assert (cut.pages.count(), cut.rejects.count(), cut.appended.count()) == (2, 1, 0)
    whole = run(None)
    assert (whole.pages.count(), whole.rejects.count(), whole.appended.count()) == (3, 0, 1)
    done = run(None)
    assert (done.pages.count(), done.appended.count()) == (0, 0)


def test_cleaning_takes_linear_time(spark):
    began = time.time()
    html = "<!--" * 250_000
    assert spark.createDataFrame([(html,)], "h string").select(strip_comments(F.col("h"))).first()[0] == html
    assert clean_page("<body>" + "<img>" * 50_000 + "<p>x</p>", DEFAULT_RULES).endswith("<p>x</p></body></html>")
    assert time.time() - began < 30


def test_plain_and_large_files_read_back(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "wrc")
    os.makedirs(folder)
    large = b"x" * (65 << 20)
    with open(os.path.join(folder, "a.wrc"), "wb") as out:
        out.write(b"http://a.example/\n%d\n%s\n\nhttp://b.example/\n2\nhi\n\n" % (len(large), large))
    got = read_wrc_files(spark, folder).select("url", F.length("html"), "error").collect()
    assert sorted(map(tuple, got)) == [("http://a.example/", len(large), None), ("http://b.example/", 2, None)]


def test_a_corrupt_archive_leaves_the_others_readable(spark, scratch_dir):
    member = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n")
    broken = member[:12] + b"\xff" * 20 + member[32:]
    for name, content in (("good.warc.gz", member), ("bad.warc.gz", member + broken)):
        with open(os.path.join(scratch_dir, name), "wb") as out:
            out.write(content)
    got = {(r.archive, r.record_no): r.error for r in read_warc_files(spark, scratch_dir).collect()}
    assert got["good.warc.gz", 0] is None and got["bad.warc.gz", 1]


def test_repeated_responses_match_brute_force(spark):
    from newsmill.operators.responses import responses

    folder = data_dir("sf0.001")
    records = spark.read.parquet(os.path.join(folder, "warc_records.parquet"))
    seen, want = set(), {r.archive: [0, 0, 0] for r in records.select("archive").distinct().collect()}
    for r in sorted(responses(records).collect(), key=lambda r: (r.archive, r.record_no, r.record_id)):
        key, own = (r.url or "", bytes(r.payload)), want[r.archive]
        own[0] += 1
        if key in seen:
            own[1], own[2] = own[1] + 1, own[2] + len(r.payload)
        seen.add(key)
    assert {r.archive: list(r)[1:] for r in duplicate_responses(spark, folder).collect()} == want
