"""Records of gzip archives by their members, on archives made up and damaged for these tests."""

import gzip
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from newsmill.plans import archive_files
from newsmill.sinks import corpus
from newsmill.sources.members import archives_below, fetch_payloads, index_archives, read_archives


def content(kind, payload, uri=None, length=None, newline="\r\n"):
    lines = ["WARC/1.0", f"WARC-Type: {kind}"] + ([f"WARC-Target-URI: {uri}"] if uri else [])
    lines.append(f"Content-Length: {len(payload) if length is None else length}")
    return (newline.join(lines) + 2 * newline).encode() + payload + b"\r\n\r\n"


def page(n):
    return f"HTTP/1.1 200 OK\r\n\r\n<html><body><p>story {n}</p></body></html>".encode()


def sound_archive(pages=12):
    quoted = page(0) + content("response", b"quoted")
    inner = gzip.compress(os.urandom(3000))  # packed again as it is, so a whole member stands inside another
    parts = [content("warcinfo", b"x: y"), content("resource", inner + inner), content("response", quoted, "http://a.example/q", length=7),
             content("response", b"", "http://a.example/e"), content("metadata", b"\r\n\r\n", newline="\n")]
    return [gzip.compress(p) for p in parts + [content("response", page(i), f"http://a.example/{i}") for i in range(pages)]]


def walked(blob):
    """(start, bytes, content) of each member and damaged stretch, by trying every place in turn."""
    out, at, lost = [], 0, 0
    while at < len(blob):
        unzip, text = zlib.decompressobj(wbits=31), None
        try:
            text = unzip.decompress(blob[at:])
        except zlib.error:
            pass
        if text is None or not unzip.eof:
            at += 1
            continue
        if lost < at:
            out.append((lost, at - lost, None))
        end = len(blob) - len(unzip.unused_data)
        out.append((at, end - at, text))
        at = lost = end
    return out + ([(lost, len(blob) - lost, None)] if lost < len(blob) else [])


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    """A folder of archives with random damage, and their contents by name."""
    pick, blobs = random.Random(7), {"sound.warc.gz": b"".join(sound_archive()), "empty.warc.gz": b"", "junk.warc.gz": b"\x1f\x8b\x08" * 40}
    for i in range(6):
        blob = bytearray(b"".join(sound_archive()))
        for _ in range(pick.randint(1, 4)):
            at, n = pick.randrange(len(blob)), pick.randint(1, 60)
            blob[at:at + n] = pick.choice([b"", os.urandom(n), bytes(n)])
        blobs[f"2025/{i}.warc.gz"] = bytes(blob)
    folder = tmp_path_factory.mktemp("archives")
    (folder / "2025").mkdir()
    for name, blob in blobs.items():
        (folder / name).write_bytes(blob)
    return str(folder), blobs


@pytest.mark.parametrize("part_bytes", [900, 64 << 20])
def test_places_equal_trying_every_byte(spark, damaged, scratch_dir, part_bytes):
    folder, blobs = damaged
    rows = index_archives(archives_below(spark, folder), scratch_dir, part_bytes).orderBy("archive", "record_no").collect()
    found = {name: [(r.start, r.bytes, r.header_lines is None) for r in rows if r.archive == name] for name in blobs}
    assert found == {name: [(start, size, text is None) for start, size, text in walked(blob)] for name, blob in blobs.items()}
    assert all(r.record_no == i for name in blobs for i, r in enumerate(r for r in rows if r.archive == name))


def test_payloads_end_where_their_members_end(spark, damaged, scratch_dir):
    folder, blobs = damaged
    rows = read_archives(archives_below(spark, folder), scratch_dir, ("response", "metadata"), 2000).collect()
    found = {(r.archive, r.record_no): r for r in rows}
    for name, blob in blobs.items():
        for no, (_, _, text) in enumerate(walked(blob)):
            row = found.pop((name, no))
            if text is None:
                assert (row.header_lines, row.payload, row.error) == (None, None, "damaged")
                continue
            end = min(i for i in (text.find(b"\r\n\r\n") + 4, text.find(b"\n\n") + 2) if i > 3)
            kind = row.header_lines[1].split()[1]
            assert row.payload == (text[end:-4] if kind in ("response", "metadata") else None)
            assert row.error == ("bad_length" if b"Content-Length: 7\r" in text[:end] else None)
    assert not found


def tables(spark):
    names = [f"crawl-data/CC-NEWS/2025/03/CC-NEWS-2025030100000{i}-0000{i}.warc.gz" for i in range(3)]
    blobs = [b"".join(sound_archive(4)), b"".join(sound_archive(3)), gzip.compress(content("warcinfo", b"no pages"))]
    blobs[1] = blobs[1][:-60] + b"?" * 60
    return spark.createDataFrame([(n, bytearray(b)) for n, b in zip(names, blobs)], "archive string, content binary")


def state(spark, root):
    pages = sorted((r.archive[-13:], r.record_no, r.url) for r in archive_files.corpus_pages(spark, root).collect())
    rejects = sorted((r.archive[-13:], r.reason) for r in archive_files.corpus_rejects(spark, root).collect())
    ledger = sorted({r.line for r in corpus.read_ledger(spark, root).collect()})
    return pages, rejects, ledger


def test_an_ingest_survives_a_stop_at_any_step(spark, scratch_dir, monkeypatch):
    root = lambda name: os.path.join(scratch_dir, name)
    counts = archive_files.ingest_staged(tables(spark), root("whole"))
    want = state(spark, root("whole"))
    pages, rejects, ledger = want
    assert (len(pages), len(rejects), len(ledger)) == (6, 5, 2) == (counts["pages"], counts["rejects"], 2)
    assert counts["page_bytes"] == archive_files.corpus_pages(spark, root("whole")).agg(F.sum(F.octet_length("html"))).first()[0]
    left = lambda name: [f for _, _, names in os.walk(root(name)) for f in names if f.endswith(".warc.gz")]
    assert not left("whole")
    assert not os.path.exists(os.path.join(root("whole"), "records", "kind=page", "archive=" + tables(spark).collect()[2].archive.replace("/", "%2F")))

    for module, step in ((corpus, "store_outcomes"), (corpus, "commit"), (corpus, "append_ledger"), (archive_files, "remove_staged")):
        def stopped(*args):
            raise KeyboardInterrupt
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, step, stopped)
            archive_files.ingest_staged(tables(spark), root(step))
        archive_files.ingest_staged(tables(spark), root(step))
        assert state(spark, root(step)) == want, step


def test_a_repaired_archive_replaces_all_its_rows(spark, scratch_dir):
    whole = tables(spark).withColumn("content", F.when(F.col("archive").endswith("1.warc.gz"), F.lit(bytearray(b"".join(sound_archive(3))))).otherwise(F.col("content")))
    archive_files.ingest_staged(tables(spark), scratch_dir)
    archive_files.ingest_staged(whole, scratch_dir)
    pages, rejects, ledger = state(spark, scratch_dir)
    assert len(pages) == len(set(pages)) == 7 and len(ledger) == 3
    assert [r for r in rejects if r[1] == "damaged"] == []


def test_sites_are_found_alone_and_together(spark, damaged, scratch_dir):
    folder, _ = damaged
    index = index_archives(archives_below(spark, folder), scratch_dir)
    index = index.withColumn("url", F.when(F.col("record_no") % 2 == 0, "https://me@B.example:80/x").otherwise(F.col("url")))
    got = lambda *sites: {(r.archive, r.record_no) for r in archive_files.pages_of_sites(index, list(sites)).collect()}
    assert got("a.example") and got("b.example") and not got("example")
    assert got("A.example", "b.example") == got("a.example") | got("b.example")


def test_payloads_of_one_archive_are_fetched_by_many_tasks(spark):
    index = spark.createDataFrame([("a", "a", n, n << 20, 1 << 20, ["WARC/1.0"], 9) for n in range(64)],
                                  "archive string, path string, record_no long, start long, bytes long, header_lines array<string>, payload_bytes long")
    assert fetch_payloads(index, F.lit(True)).rdd.getNumPartitions() >= 8


def test_a_backlog_is_ingested_by_as_many_archives_as_cores(spark, scratch_dir, monkeypatch):
    archives = [(n, f"2025/03/{n}.warc.gz", b"".join(sound_archive(n + 1))) for n in range(4)]
    spark.createDataFrame(archives, "file_id long, archive string, content binary").write.parquet(f"{scratch_dir}/in/archive_files.parquet")
    spark.createDataFrame([(1, "default", "tags", 0, "nav")], "rule_id long, rule_set string, rule_kind string, position int, pattern string") \
        .write.parquet(f"{scratch_dir}/in/cleaning_rules.parquet")
    monkeypatch.setattr(archive_files, "fresh_dir", lambda *_: f"{scratch_dir}/root")
    found = archive_files.stream_archive_files(spark, f"{scratch_dir}/in")
    assert found.groupBy("archive").count().count() == 4
    assert len([f for f in os.listdir(f"{scratch_dir}/root/progress") if f.startswith("batch=")]) == 1
