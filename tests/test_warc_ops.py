"""Records to pages on hand-built archive records, odd ones included."""

from newsmill.operators import responses as R

SCHEMA = "record_id bigint, archive string, record_no bigint, header_lines array<string>, payload binary"
A = "crawl-data/CC-NEWS/2025/03/CC-NEWS-20250301000000-00001.warc.gz"
B = "crawl-data/CC-NEWS/2025/03/CC-NEWS-20250301000000-00002.warc.gz"


def rec(rid, archive, no, headers, payload, length=None):
    n = len(payload) if length is None else length
    lines = ["WARC/1.0"] + headers + ([f"Content-Length: {n}"] if n != "" else [])
    return (rid, archive, no, lines, payload)


def records(spark):
    # Made-up archive records for the test: every header and body oddity at once.
    data = [
        rec(1, A, 0, ["WARC-Type: warcinfo"], b"software: x\r\n"),
        rec(2, A, 1, ["WARC-Type: response", "WARC-Target-URI: https://example.com:8080/a"],
            b"HTTP/1.1 200 OK\r\n\r\n<p>Hi</p>"),
        rec(3, A, 2, ["WARC-Type: Response", "WARC-Target-URI: https://x.example/b"], b"HTTP/1.1 200 OK\r\n\r\nb"),
        rec(4, A, 3, ["  WARC-Type :  response ", "WARC-Target-URI: https://x.example/c",
                      "WARC-Target-URI: https://x.example/c2", "no colon here"],
            b"HTTP/1.1 200 OK\n\n<p>c</p>"),
        rec(5, A, 4, ["WARC-Type: response"], b"HTTP/1.1 404 Not Found\n\nx\r\n\r\ny"),
        rec(6, A, 5, ["WARC-Type: response", "WARC-Target-URI: u"], b"no header end at all"),
        rec(7, A, 6, ["WARC-Type: response", "WARC-Target-URI: u"], b"HTTP/1.1 200 OK\r\n\r\nabc", length="123x"),
        rec(8, A, 7, ["WARC-Type: response", "WARC-Target-URI: u"], b"HTTP/1.1 200 OK\r\n\r\nabc", length=-1),
        rec(9, A, 8, ["WARC-Type: response", "WARC-Target-URI: u"], b"HTTP/1.1 200 OK\r\n\r\na\xffb"),
        rec(10, A, 9, ["WARC-Type: response", "WARC-Type: request"], b"HTTP/1.1 200 OK\r\n\r\nz"),
        rec(11, B, 0, ["WARC-Type: response", "WARC-Target-URI: v"], b"HTTP/1.1 200 OK\r\n\r\n"),
        rec(12, B, 1, ["WARC-Type: response", "WARC-Target-URI: v"], b"HTTP/1.1 200 OK\r\n\r\nshort", length=999),
        rec(13, B, 2, ["WARC-Type: response", "WARC-Target-URI: w", ": empty key"],
            b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n"),
        rec(14, B, 3, ["WARC-Type: response"], b"HTTP/1.1 200 OK\r\n\r\nabc", length="00022"),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_header_map(spark):
    got = {r.record_id: r.headers for r in R.warc_headers(records(spark)).collect()}
    assert got[2]["WARC-Target-URI"] == "https://example.com:8080/a"
    assert got[4]["WARC-Type"] == "response"
    assert got[4]["WARC-Target-URI"] == "https://x.example/c2"
    assert "no colon here" not in got[4]
    assert got[10]["WARC-Type"] == "request"
    assert got[13][""] == "empty key"


def test_length_verdicts(spark):
    got = {r.record_no + (100 if r.archive == B else 0): r.error for r in R.read_warc(records(spark)).collect()}
    assert got[1] is None
    assert got[6] == "bad_length" and got[7] == "bad_length"
    assert got[101] == "short_payload"
    assert got[103] is None  # zero-padded length equal to the payload


def test_pages_and_rejects_split_the_responses(spark):
    df = records(spark)
    pages = {r.record_id: r for r in R.response_pages(df).collect()}
    rejects = {r.record_id: r.reason for r in R.split_rejects(df).collect()}
    responses = {r.record_id for r in R.responses(df).collect()}
    assert responses == {2, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14}
    assert set(pages) | set(rejects) == responses and not set(pages) & set(rejects)
    assert rejects == {6: "no_header_end", 7: "bad_length", 8: "bad_length", 12: "short_payload"}
    assert pages[2].html == "<p>Hi</p>" and pages[2].url == "https://example.com:8080/a"
    assert pages[4].html == "<p>c</p>"
    assert pages[5].html == "x\r\n\r\ny" and pages[5].url == ""
    assert pages[9].html == "a�b"
    assert pages[11].html == ""
    assert pages[13].html.startswith("WARC/1.0")


def test_http_body_and_repair(spark):
    df = records(spark)
    body = {r.record_id: (r.body, r.error) for r in R.http_body(df).collect()}
    assert body[6] == (None, "no_header_end")
    assert body[4] == (b"<p>c</p>", None)
    repaired = {r.record_id: r.repaired for r in R.repair_utf8_bodies(df).collect()}
    assert repaired[9] is True and repaired[2] is False and 6 not in repaired


def test_archive_stats(spark):
    got = {r.archive: r for r in R.archive_stats(records(spark)).collect()}
    a, b = got[A], got[B]
    assert (a.records, a.responses, a.pages, a.rejected, a.complete) == (10, 7, 4, 3, True)
    assert (b.records, b.responses, b.pages, b.rejected, b.complete) == (4, 4, 3, 1, False)
    for r in got.values():
        assert r.pages + r.rejected == r.responses


def test_no_shuffle_from_records_to_pages(spark):
    plan = R.response_pages(records(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
