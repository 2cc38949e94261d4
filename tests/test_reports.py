"""Per-host and lateness reports against plain-Python recomputation."""

import collections
import datetime as dt
import re

from conftest import data_dir
from newsmill.plans import warc


def header(lines, key):
    value = None
    for line in lines:
        if ":" in line:
            k, _, v = line.partition(":")
            if k.strip() == key:
                value = v.strip()
    return value


def test_host_stats_by_brute_force(spark):
    folder = data_dir("odd")
    pages = {r.record_id: r.html for r in warc.response_pages(spark, folder).collect()}
    rejects = {r.record_id for r in warc.split_rejects(spark, folder).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in warc.responses(spark, folder).collect():
        m = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", r.url)
        host = m.group(1).lower() if m else ""
        acc = want[host]
        acc[0] += 1
        if r.record_id in pages:
            acc[1] += 1
            acc[3] += len(pages[r.record_id].encode("utf-8"))
        if r.record_id in rejects:
            acc[2] += 1
    got = {r.host: [r.responses, r.pages, r.rejected, r.page_bytes] for r in warc.host_stats(spark, folder).collect()}
    assert got == dict(want)


def test_late_records_by_brute_force(spark):
    folder = data_dir("sf0.01")
    records = spark.read.parquet(f"{folder}/warc_records.parquet").collect()
    want = collections.defaultdict(lambda: [0, 0, None])
    for r in records:
        if header(r.header_lines, "WARC-Type") != "response":
            continue
        opened = dt.datetime.strptime(re.search(r"CC-NEWS-([0-9]{14})-", r.archive).group(1), "%Y%m%d%H%M%S")
        acc = want[r.archive]
        acc[0] += 1
        date = header(r.header_lines, "WARC-Date")
        if date:
            lag = (opened - dt.datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ")).total_seconds() / 3600
            if lag > 0:
                acc[1] += 1
                acc[2] = lag if acc[2] is None else max(acc[2], lag)
    got = {r.archive: [r.responses, r.late, r.max_lag_hours] for r in warc.late_records(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None) == (want[k][2] is None)
        if got[k][2] is not None:
            assert abs(got[k][2] - want[k][2]) < 1e-9
