"""Reading raw listing and ledger files into the table shapes."""

import gzip
import os

from newsmill.operators.archives import pending_archives
from newsmill.sources.manifest import read_ledger_file, read_listing_file, read_manifest, validate_paths


def test_listing_and_ledger_files(spark, scratch_dir):
    listing = os.path.join(scratch_dir, "warc.paths.gz")
    # Made-up listing lines for the test, with padding, a CR, a blank line and a non-archive.
    lines = [
        "crawl-data/CC-NEWS/2025/03/CC-NEWS-20250301004532-00945.warc.gz",
        "  crawl-data/CC-NEWS/2025/03/CC-NEWS-20250302004532-00946.warc.gz\r",
        "",
        "crawl-data/CC-NEWS/2025/03/other.warc.gz",
    ]
    with gzip.open(listing, "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    ledger = os.path.join(scratch_dir, "completed")
    with open(ledger, "w") as fh:
        fh.write(" CC-NEWS-20250301004532-00945.wrc.gz\t\n\n")
    manifest = read_listing_file(spark, listing, "2025/03")
    got = [(r.line_no, r.path) for r in read_manifest(manifest, "2025/03").orderBy("line_no").collect()]
    assert [n for n, _ in got] == [0, 1, 3]
    assert validate_paths(manifest).count() == 2
    done = read_ledger_file(spark, ledger, "2025/03")
    pending = [r.output_name for r in pending_archives(manifest, done).collect()]
    assert pending == ["CC-NEWS-20250302004532-00946.wrc.gz"]
    missing = read_ledger_file(spark, os.path.join(scratch_dir, "absent"), "2025/03")
    assert missing.count() == 0
    assert pending_archives(manifest, missing).count() == 2
