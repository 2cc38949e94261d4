"""The monthly ingest from a listing file, a mirror and a staging folder."""

import gzip
import os

from pyspark.sql import functions as F

from newsmill.plans.ingest import ingest_month_from_files

BASE = "crawl-data/CC-NEWS/2025/03/"


def member(kind, payload, uri=None, length=None):
    lines = ["WARC/1.0", f"WARC-Type: {kind}"] + ([f"WARC-Target-URI: {uri}"] if uri else [])
    lines.append(f"Content-Length: {len(payload) if length is None else length}")
    return gzip.compress(("\r\n".join(lines) + "\r\n\r\n").encode() + payload + b"\r\n\r\n")


def page(n):
    return f"HTTP/1.1 200 OK\r\n\r\n<html><body><nav>menu</nav><p>story {n}</p></body></html>".encode()


def build_mirror(folder):
    # Made-up archives for the test: two whole, one cut inside its last record.
    os.makedirs(os.path.join(folder, BASE))
    names = []
    for serial, pages, cut in ((1, 3, False), (2, 2, False), (3, 2, True)):
        name = f"{BASE}CC-NEWS-2025030100000{serial}-0000{serial}.warc.gz"
        blob = member("warcinfo", b"x: y\r\n")
        for i in range(pages):
            blob += member("request", b"GET / HTTP/1.1\r\n\r\n", f"https://n.example/{serial}/{i}")
            blob += member("response", page(i), f"https://n.example/{serial}/{i}")
        if cut:
            blob += gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\nshort")
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(blob)
        names.append(name)
    return names


def test_ingest_from_files_and_resume(spark, scratch_dir):
    mirror, stage, root = (os.path.join(scratch_dir, d) for d in ("mirror", "stage", "root"))
    names = build_mirror(mirror)
    listing = os.path.join(scratch_dir, "warc.paths.gz")
    with gzip.open(listing, "wt") as fh:
        fh.write("\n".join(names + [BASE + "CC-NEWS-20250301000009-00009.warc.gz"]) + "\n")

    first = ingest_month_from_files(spark, listing, "2025/03", "file://" + mirror, stage, root)
    states = {r.archive.rsplit("-", 1)[-1]: r.state for r in first.outcomes.collect()}
    assert states == {"00001.warc.gz": "ingested", "00002.warc.gz": "ingested",
                      "00003.warc.gz": "incomplete", "00009.warc.gz": "fetch_failed"}
    pages = first.pages.collect()
    assert len(pages) == 7
    assert all("menu" not in r.html and "story" in r.html for r in pages)
    assert sorted(os.listdir(os.path.join(stage, BASE))) == sorted(n.rsplit("/", 1)[-1] for n in names)

    second = ingest_month_from_files(spark, listing, "2025/03", "file://" + mirror, stage, root)
    states2 = {r.archive.rsplit("-", 1)[-1]: r.state for r in second.outcomes.collect()}
    assert states2 == {"00001.warc.gz": "done", "00002.warc.gz": "done",
                       "00003.warc.gz": "incomplete", "00009.warc.gz": "fetch_failed"}
    corpus = spark.read.parquet(os.path.join(root, "records")).filter("kind = 'page'")
    assert corpus.count() == 7
    fetched = spark.read.parquet(os.path.join(root, "fetch_log", "*", "fetched")).filter(F.col("status") == "cached")
    assert fetched.count() == 1  # the incomplete archive is reused from staging on the rerun
