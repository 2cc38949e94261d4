"""Cleaned-page records: size checks, export and reading back by size line."""

import gzip
import os

from pyspark.sql import functions as F

from newsmill.plans.wrc import export_wrc_files
from newsmill.sources.wrc import read_wrc, read_wrc_files, wrc_rejects

SCHEMA = "wrc_record_id bigint, wrc_file string, record_no bigint, url string, size_line string, html string"


def records(spark):
    # Made-up cleaned-page records for the test, with every framing hazard.
    data = [
        (1, "f1.wrc.gz", 0, "https://a.example/1", "10", "<p>한</p>"),
        (2, "f1.wrc.gz", 1, "", "0", ""),
        (3, "f1.wrc.gz", 2, "https://a.example/3", "11", "<p>a\n\nb</p>"),
        (4, "f1.wrc.gz", 3, " https://a.example/4 ", " +3 ", "abc"),
        (5, "f1.wrc.gz", 4, "u", "123k", "x"),
        (6, "f1.wrc.gz", 5, "u", "-1", ""),
        (7, "f1.wrc.gz", 6, "u", "99", "short"),
        (8, "f2.wrc.gz", 0, "", "-0", ""),
        (9, "f2.wrc.gz", 1, "v", "99999999999999999999999", "x"),
        (10, "f2.wrc.gz", 2, "https://b.example/\n", "4", "\n\n\n\n"),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_size_checks(spark):
    df = records(spark)
    good = {(r.wrc_file, r.record_no): r for r in read_wrc(df).collect()}
    bad = {(r.wrc_file, r.record_no): r.reason for r in wrc_rejects(df).collect()}
    assert set(good) | set(bad) == {(r.wrc_file, r.record_no) for r in df.collect()}
    assert not set(good) & set(bad)
    assert bad == {("f1.wrc.gz", 4): "bad_size", ("f1.wrc.gz", 5): "bad_size",
                   ("f1.wrc.gz", 6): "size_mismatch", ("f2.wrc.gz", 1): "size_mismatch"}
    assert good[("f1.wrc.gz", 3)].url == "https://a.example/4" and good[("f1.wrc.gz", 3)].size == 3
    assert good[("f2.wrc.gz", 0)].size == 0


def test_export_and_read_back(spark, scratch_dir):
    good = read_wrc(records(spark))
    out = os.path.join(scratch_dir, "wrc")
    written = export_wrc_files(good, out).collect()
    assert len(written) == good.count()
    assert sorted(f for f in os.listdir(out) if not f.startswith("_")) == ["f1.wrc.gz", "f2.wrc.gz"]
    with gzip.open(os.path.join(out, "f1.wrc.gz"), "rb") as fh:
        raw = fh.read()
    assert raw.startswith("https://a.example/1\n10\n<p>한</p>\n\n\n0\n\n\n".encode("utf-8"))
    back = read_wrc_files(spark, out).filter(F.col("error").isNull())
    got = {(r.wrc_file, r.record_no): (r.url, int(r.size_line), r.html) for r in back.collect()}
    want = {}
    for f in ("f1.wrc.gz", "f2.wrc.gz"):
        rows = sorted((r for r in good.collect() if r.wrc_file == f), key=lambda r: r.record_no)
        for i, r in enumerate(rows):
            want[(f, i)] = (r.url, r.size, r.html)
    assert got == want


def test_truncated_and_bad_files_report_errors(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "cut.wrc.gz"), "wb") as fh:
        fh.write(b"u1\n3\nabc\n\nu2\n50\nonly a few bytes")
    with gzip.open(os.path.join(folder, "size.wrc.gz"), "wb") as fh:
        fh.write(b"u1\n12k\nabc\n\n")
    whole = gzip.compress(b"u1\n3\nabc\n\n" * 50)
    with open(os.path.join(folder, "torn.wrc.gz"), "wb") as fh:
        fh.write(whole[: len(whole) // 2])
    got = {(r.wrc_file, r.record_no): r.error for r in read_wrc_files(spark, folder).collect()}
    assert got[("cut.wrc.gz", 0)] is None and got[("cut.wrc.gz", 1)] == "size_mismatch"
    assert got[("size.wrc.gz", 0)] == "bad_size"
    assert any(k[0] == "torn.wrc.gz" and (v or "").startswith("truncated") for k, v in got.items())


def test_a_file_split_over_many_tasks_stays_in_order(spark, scratch_dir):
    # One hot file holding most rows is compressed by several tasks and joined in order.
    rows = [("hot.wrc.gz", i, f"https://h.example/{i}", 1, str(i % 10)) for i in range(3000)]
    rows += [("cold.wrc.gz", i, "u", 1, "c") for i in range(5)]
    df = spark.createDataFrame(rows, "wrc_file string, record_no bigint, url string, size bigint, html string")
    out = os.path.join(scratch_dir, "split")
    export_wrc_files(df.repartition(6), out)
    ranges = spark.read.parquet(os.path.join(out, "_done")).collect()
    assert sum(1 for r in ranges if r.file == "hot.wrc.gz") > 1
    with gzip.open(os.path.join(out, "hot.wrc.gz"), "rb") as fh:
        text = fh.read().decode("utf-8")
    assert text == "".join(f"https://h.example/{i}\n1\n{i % 10}\n\n" for i in range(3000))
    # Read back part by part, in parallel, positions continuing across parts.
    back = read_wrc_files(spark, out).collect()
    hot = sorted((r.record_no, r.url, r.html) for r in back if r.wrc_file == "hot.wrc.gz")
    assert hot == [(i, f"https://h.example/{i}", str(i % 10)) for i in range(3000)]
    assert all(r.error is None for r in back)


def test_pages_from_wrc_files_equal_read_wrc(spark, scratch_dir):
    from newsmill.plans.labels import wrc_pages_from_files

    good = read_wrc(records(spark))
    out = os.path.join(scratch_dir, "files")
    export_wrc_files(good, out)
    back = wrc_pages_from_files(spark, out)
    assert back.count() == good.count()
    assert sorted(r.html for r in back.collect()) == sorted(r.html for r in good.collect())


def test_unfinished_files_are_not_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.wrc.gz"), "wb") as fh:
        fh.write(b"u\n1\nx\n\n")
    # A partial file a writer left behind for the test.
    with open(os.path.join(folder, "b.wrc.gz.tmp-0123abcd"), "wb") as fh:
        fh.write(b"\x1f\x8b garbage")
    got = [(r.wrc_file, r.html, r.error) for r in read_wrc_files(spark, folder).collect()]
    assert got == [("a.wrc.gz", "x", None)]


def test_export_folder_with_other_files(spark, scratch_dir):
    good = read_wrc(records(spark))
    out = os.path.join(scratch_dir, "mixed")
    export_wrc_files(good, out)
    with gzip.open(os.path.join(out, "other.wrc.gz"), "wb") as fh:
        fh.write(b"u\n1\nz\n\n")
    back = read_wrc_files(spark, out).collect()
    assert sorted({r.wrc_file for r in back}) == ["f1.wrc.gz", "f2.wrc.gz", "other.wrc.gz"]
    assert len(back) == good.count() + 1 and all(r.error is None for r in back)
