"""Queries without reference SQL against plain-Python recomputation."""

import re

import pytest

from conftest import data_dir
from newsmill.functions.text import UNICODE_WS_CHARS
from newsmill.plans import markup, warc


def header(lines, key):
    value = None
    for line in lines:
        if ":" in line:
            k, _, v = line.partition(":")
            if k.strip(UNICODE_WS_CHARS) == key:
                value = v.strip(UNICODE_WS_CHARS)
    return value


def python_pages(spark, folder):
    """record_id -> (url, html, repaired) for every good response, by hand."""
    out = {}
    for r in spark.read.parquet(f"{folder}/warc_records.parquet").collect():
        lines, payload = r.header_lines, bytes(r.payload)
        if header(lines, "WARC-Type") != "response":
            continue
        cl = header(lines, "Content-Length")
        if cl is None or not re.fullmatch(r"[0-9]+", cl) or int(cl) != len(payload):
            continue
        crlf, lf = payload.find(b"\r\n\r\n"), payload.find(b"\n\n")
        if crlf < 0 and lf < 0:
            continue
        start = crlf + 4 if crlf >= 0 and (lf < 0 or crlf < lf) else lf + 2
        body = payload[start:]
        html = body.decode("utf-8", "replace")
        out[r.record_id] = (header(lines, "WARC-Target-URI") or "", html, html.encode("utf-8") != body)
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_pages_and_repair(spark, dataset):
    folder = data_dir(dataset)
    want = python_pages(spark, folder)
    got = {r.record_id: (r.url, r.html) for r in warc.response_pages(spark, folder).collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    repaired = {r.record_id: r.repaired for r in warc.repair_utf8(spark, folder).collect()}
    assert {k: repaired[k] for k in want} == {k: v[2] for k, v in want.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_comments_and_white_space(spark, dataset):
    folder = data_dir(dataset)
    pages = python_pages(spark, folder)
    stripped = {r.record_id: r.html for r in markup.strip_comments(spark, folder).collect()}
    assert stripped == {k: re.sub(r"(?s)<!--.*?-->", "", v[1]) for k, v in pages.items()}
    squeezed = {r.record_id: r.html for r in markup.collapse_whitespace(spark, folder).collect()}
    assert squeezed == {k: re.sub(r"[\t\n\f\r ]+", " ", v[1]).strip(UNICODE_WS_CHARS) for k, v in pages.items()}
