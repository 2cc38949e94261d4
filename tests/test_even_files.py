"""Files of a given size: running totals, even WRC exports and shuffled token files, on rows made up for these tests."""

import gzip
import os
import random

import numpy as np
import pytest
from newsmill.sinks.even import export_even_files


@pytest.mark.parametrize("partitions", [1, 7])
def test_even_files_hold_every_record_in_order(spark, scratch_dir, partitions):
    pick = random.Random(1)
    rows = [(f"f{i % 3}", i, f"http://a.example/{i}" if i % 9 else "", "é\n\n" * pick.choice([0, 1, 40, 900])) for i in range(400)]
    pages = spark.createDataFrame(rows, "wrc_file string, record_no long, url string, html string").repartition(partitions)
    placed = export_even_files(pages, ["wrc_file", "record_no"], scratch_dir, 5000).collect()
    records = [f"{url}\n{len(html.encode())}\n{html}\n\n".encode() for _, _, url, html in sorted(rows)]
    names = sorted(f for f in os.listdir(f"{scratch_dir}/files") if f.endswith(".gz"))
    held = {int(n.split(".")[0]): gzip.open(f"{scratch_dir}/files/{n}").read() for n in names}
    assert b"".join(held.values()) == b"".join(records)
    at = 0
    for row, record in zip(sorted(placed), records):
        assert row.file_no == at // 5000 and held[row.file_no][row.start:row.start + row.bytes] == record
        at += len(record)
