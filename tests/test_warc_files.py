"""Framing gzip WARC archives read from files."""

import gzip
import io
import os

from newsmill.sources.warc import archive_records, read_warc_files


def member(lines, payload, newline=b"\r\n", length=None, tail=b"\r\n\r\n"):
    n = len(payload) if length is None else length
    head = newline.join(x.encode() for x in lines + [f"Content-Length: {n}"]) + newline + newline
    return gzip.compress(head + payload + tail)


def test_framing_by_length(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "warc", "2025")
    os.makedirs(folder)
    # Made-up archives for the test.
    good = [
        member(["WARC/1.0", "WARC-Type: warcinfo"], b"x: y\r\n"),
        member(["WARC/1.0", "WARC-Type: response"], b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\nWARC-Type: fake\r\n\r\n"),
        member(["WARC/1.0", "WARC-Type: response"], b"HTTP/1.1 200 OK\n\n<p>lf</p>", newline=b"\n"),
        member(["WARC/1.0", "WARC-Type: metadata"], b""),
    ]
    with open(os.path.join(folder, "good.warc.gz"), "wb") as fh:
        fh.write(b"".join(good))
    with open(os.path.join(folder, "badlen.warc.gz"), "wb") as fh:
        fh.write(good[0] + member(["WARC/1.0", "WARC-Type: response"], b"abc", length="12x") + good[1])
    with open(os.path.join(folder, "cut.warc.gz"), "wb") as fh:
        fh.write(good[0] + member(["WARC/1.0", "WARC-Type: response"], b"short", length=50, tail=b""))
    with open(os.path.join(folder, "torn.warc.gz"), "wb") as fh:
        blob = b"".join(good * 20)
        fh.write(good[0] + blob[: len(blob) // 2 + 7])
    rows = read_warc_files(spark, os.path.join(scratch_dir, "warc")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.archive, []).append(r)
    g = sorted(by_file["2025/good.warc.gz"], key=lambda r: r.record_no)
    assert [r.record_no for r in g] == [0, 1, 2, 3]
    assert all(r.error is None for r in g)
    assert bytes(g[1].payload).endswith(b"WARC-Type: fake\r\n\r\n")
    assert g[2].header_lines == ["WARC/1.0", "WARC-Type: response", f"Content-Length: {len(b'HTTP/1.1 200 OK' + chr(10).encode() * 2 + b'<p>lf</p>')}"]
    b = sorted(by_file["2025/badlen.warc.gz"], key=lambda r: r.record_no)
    assert [r.error for r in b] == [None, "bad_length", None]
    c = sorted(by_file["2025/cut.warc.gz"], key=lambda r: r.record_no)
    assert [r.error for r in c] == [None, "short_payload"] and bytes(c[1].payload) == b"short"
    t = by_file["2025/torn.warc.gz"]
    assert t[0].error is None and t[-1].error is not None


def test_reading_goes_on_behind_a_damaged_member():
    # Made-up archive for the test: one member's checksum is wrong, another's content is overwritten.
    good = [member(["WARC/1.0", f"Name: {i}"], bytes(range(256)) * 40) for i in range(5)]
    good[1] = good[1][:-8] + b"\0\0\0\0" + good[1][-4:]
    good[3] = good[3][:20] + b"\xff" * 30 + good[3][50:]
    rows = list(archive_records(io.BytesIO(b"".join(good))))
    assert [r[0] for r in rows] == [0, 1, 2, 3, 4]
    assert [r[3] is None for r in rows] == [True, False, True, False, True]
    assert [r[1][1] for r in rows if r[3] is None] == ["Name: 0", "Name: 2", "Name: 4"]


def test_records_of_one_member_and_false_lengths():
    # Made-up archives for the test.
    plain = b"".join(gzip.decompress(member(["WARC/1.0"], b"x" * n)) for n in (0, 5, 3_000_000))
    assert [len(r[2]) for r in archive_records(io.BytesIO(gzip.compress(plain)))] == [0, 5, 3_000_000]
    long = member(["WARC/1.0"], b"abc", length=10 ** 30) + member(["WARC/1.0"], b"next")
    assert [(r[2][:4], r[3]) for r in archive_records(io.BytesIO(long))] == [(b"abc\r", "short_payload"), (b"next", None)]


def test_records_behind_a_bad_length_in_one_member():
    # Made-up archive for the test: one member holds all records, two of them without a usable length.
    parts = [member(["WARC/1.0", f"Name: {i}"], b"a\r\nb%d" % i, length="x" if i in (1, 2) else None) for i in range(5)]
    found = list(archive_records(io.BytesIO(gzip.compress(b"".join(map(gzip.decompress, parts))))))
    assert [(no, lines[1], error) for no, lines, _, error in found] == [
        (i, f"Name: {i}", "bad_length" if i in (1, 2) else None) for i in range(5)]
    assert [payload for _, _, payload, _ in found] == [b"a\r\nb0", b"", b"", b"a\r\nb3", b"a\r\nb4"]
