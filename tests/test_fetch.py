"""Fetching planned archives from a file:// mirror into staging storage."""

import os

from pyspark.sql import functions as F

from newsmill.operators.archives import fetch_archives, fetch_status


def test_fetch_reuse_and_failure(spark, scratch_dir):
    mirror = os.path.join(scratch_dir, "mirror")
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(mirror, "a"))
    os.makedirs(os.path.join(stage, "a"))
    # Made-up archive bytes for the test.
    for name, size in (("one.warc.gz", 100), ("two.warc.gz", 50), ("three.warc.gz", 10)):
        with open(os.path.join(mirror, "a", name), "wb") as fh:
            fh.write(b"x" * size)
    with open(os.path.join(stage, "a", "three.warc.gz"), "wb") as fh:
        fh.write(b"y" * 10)
    plan = spark.createDataFrame(
        [("a/one.warc.gz", 100, None, "fetch"),
         ("a/two.warc.gz", 60, None, "fetch"),          # mirror holds fewer bytes than expected
         ("a/three.warc.gz", 10, 10, "reuse"),
         ("a/four.warc.gz", None, None, "failed"),
         ("a/five.warc.gz", 5, None, "fetch")],         # absent from the mirror
        "path string, expected_bytes bigint, staged_bytes bigint, action string")
    got = {r.path: (r.status, r.bytes) for r in fetch_archives(plan, "file://" + mirror, stage, 4).collect()}
    assert got == {
        "a/one.warc.gz": ("downloaded", 100),
        "a/two.warc.gz": ("failed", None),
        "a/three.warc.gz": ("cached", 10),
        "a/four.warc.gz": ("failed", None),
        "a/five.warc.gz": ("failed", None),
    }
    assert os.path.getsize(os.path.join(stage, "a", "one.warc.gz")) == 100
    assert not os.path.exists(os.path.join(stage, "a", "two.warc.gz"))
    assert not [f for f in os.listdir(os.path.join(stage, "a")) if ".part-" in f]
    status = {r.path: r.status for r in fetch_status(plan).collect()}
    assert status["a/three.warc.gz"] == "cached" and status["a/four.warc.gz"] == "failed"


def test_plan_against_the_staging_folder(spark, scratch_dir):
    from newsmill.operators.archives import plan_downloads, staged_files

    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(stage, "m"))
    # Made-up staged files for the test: one whole, one short, one unfinished download.
    for name, size in (("m/whole.warc.gz", 10), ("m/short.warc.gz", 4), ("m/new.warc.gz.part-abc", 3)):
        with open(os.path.join(stage, name), "wb") as fh:
            fh.write(b"z" * size)
    pending = spark.createDataFrame(
        [("m/whole.warc.gz", "whole"), ("m/short.warc.gz", "short"), ("m/new.warc.gz", "new"), ("m/gone.warc.gz", "g")],
        "path string, output_name string")
    probes = spark.createDataFrame(
        [(1, "m/whole.warc.gz", 200, 10, None), (2, "m/short.warc.gz", 200, 10, 10),
         (3, "m/new.warc.gz", 200, 3, None), (4, "m/gone.warc.gz", 404, None, None)],
        "probe_id bigint, path string, http_status int, content_length bigint, staged_length bigint",
    ).withColumn("probed_at", F.current_timestamp())
    plan = {r.path: (r.staged_bytes, r.action)
            for r in plan_downloads(pending, probes, staged_files(spark, stage)).collect()}
    assert plan == {"m/whole.warc.gz": (10, "reuse"), "m/short.warc.gz": (4, "refetch"),
                    "m/new.warc.gz": (None, "fetch"), "m/gone.warc.gz": (None, "failed")}
