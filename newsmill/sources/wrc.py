"""Cleaned-page (WRC) records: size-line checks and reading WRC files.

A WRC record is url, LF, byte size, LF, html, LF, LF.  Framing by blank
lines breaks on empty fields and on html that holds blank lines, so records
are framed by their size line: read the url line and the size line, then
exactly that many bytes.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.functions.text import trim_unicode
from newsmill.session import local_path
from newsmill.sources import files

SIGNED_INT = r"^[+-]?[0-9]+$"


def with_size_check(wrc_records: DataFrame) -> DataFrame:
    """Add url (trimmed), size (parsed size line) and reason.

    reason is 'bad_size' when the trimmed size line is not an optionally
    signed base-10 integer or is negative, 'size_mismatch' when it is a
    non-negative integer other than the html's UTF-8 byte length, else null.
    """
    size_text = trim_unicode(F.col("size_line"))
    digits = F.regexp_replace(size_text, r"^\+", "")
    size = F.when(size_text.rlike(SIGNED_INT), digits.try_cast("bigint"))
    is_int = size_text.rlike(SIGNED_INT)
    negative = size_text.startswith("-") & (F.regexp_replace(size_text, "^-0*", "") != "")
    huge = is_int & size.isNull()
    reason = (
        F.when(~is_int | negative, F.lit("bad_size"))
        .when(huge | (size != F.octet_length("html")), F.lit("size_mismatch"))
    )
    return wrc_records.withColumn("url", trim_unicode(F.col("url"))).withColumn("size", size).withColumn(
        "reason", reason
    )


def read_wrc(wrc_records: DataFrame) -> DataFrame:
    """Good records: wrc_file, record_no, url, size, html."""
    return (
        with_size_check(wrc_records)
        .filter(F.col("reason").isNull())
        .select("wrc_file", "record_no", "url", "size", "html")
    )


def wrc_rejects(wrc_records: DataFrame) -> DataFrame:
    """Records with a bad or disagreeing size line: wrc_file, record_no,
    url, size_line, reason."""
    return (
        with_size_check(wrc_records)
        .filter(F.col("reason").isNotNull())
        .select("wrc_file", "record_no", "url", "size_line", "reason")
    )


FRAMED_SCHEMA = T.StructType([
    T.StructField("wrc_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("size_line", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])


_SIZE = re.compile(r"^[+-]?[0-9]+$")


def _frame(stream):
    """Yield (record_no, url, size_line, html, error) from one WRC stream.

    A size line that is not a non-negative integer, a record shorter than
    its size and a stream that ends early stop the file with an error row,
    since the next record's start cannot be known.
    """
    no = 0
    try:
        while True:
            url_line = stream.readline()
            if not url_line:
                return
            url = url_line.rstrip(b"\n").decode("utf-8", "replace")
            size_line = stream.readline()
            if not size_line:
                yield no, url, None, None, "truncated"
                return
            size_text = size_line.rstrip(b"\n").decode("utf-8", "replace")
            stripped = size_text.strip()
            if not _SIZE.match(stripped) or int(stripped) < 0:
                yield no, url, size_text, None, "bad_size"
                return
            size = int(stripped)
            body = stream.read(size)
            if len(body) < size:
                yield no, url, size_text, body.decode("utf-8", "replace"), "size_mismatch"
                return
            stream.read(2)
            yield no, url, size_text, body.decode("utf-8", "replace"), None
            no += 1
    except (EOFError, OSError, zlib.error) as exc:
        yield no, None, None, None, f"truncated: {exc}"


RANGE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("first_position", T.LongType()),
])


def _export_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Byte ranges of the parts of files this library exported into
    ``folder`` (from its _done and _report tables), with the position of
    each part's first record."""
    from pyspark.sql import Window

    done = spark.read.parquet(files.join(folder, "_done"))
    counts = spark.read.parquet(files.join(folder, "_report")).groupBy("file", "part").agg(
        F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.withColumn("first_position", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
    return done.join(first, ["file", "part"]).select("file", "offset", "length", "first_position")


def read_wrc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read gzip (or plain) WRC files of a folder, framing records by their
    size lines.

    Returns wrc_file (file name), record_no (position in the file), url,
    size_line, html and error ('bad_size', 'size_mismatch', 'truncated'
    or null).  A framing error ends that file (or part); others go on.

    Files exported by this library come with the byte range of every gzip
    part; those parts are read as separate tasks, so one large file is
    decoded on many cores.  Other files are read one task per file.
    """
    exported = None
    if files.is_dir(files.join(folder, "_done")) and files.is_dir(files.join(folder, "_report")):
        exported = _read_export_parts(spark, folder)
    listing = spark.read.format("binaryFile").load(folder).select("path")
    if exported is not None:
        # Files of the export are read by parts above; any others whole.
        names = spark.read.parquet(files.join(folder, "_done")).select(F.col("file").alias("__name")).distinct()
        listing = listing.join(names, F.substring_index("path", "/", -1) == F.col("__name"), "left_anti")
    # Files still being written (or left by a task that died) carry a
    # temporary suffix and are not records yet.
    listing = listing.filter(~F.col("path").rlike(r"\.(tmp|part)-[0-9a-f]+$"))
    listing = listing.repartition(max(1, spark.sparkContext.defaultParallelism), "path")

    def run(batches):
        for pdf in batches:
            for uri in pdf["path"]:
                name = local_path(uri).rsplit("/", 1)[-1]
                rows = []
                with files.open_random(uri) as raw:
                    magic = raw.read(2)
                    raw.seek(0)
                    stream = gzip.GzipFile(fileobj=raw, mode="rb") if magic == b"\x1f\x8b" else io.BufferedReader(raw)
                    for rec in _frame(stream):
                        rows.append((name,) + rec)
                        if len(rows) >= 1000:
                            yield pd.DataFrame(rows, columns=[f.name for f in FRAMED_SCHEMA])
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=[f.name for f in FRAMED_SCHEMA])

    whole = listing.mapInPandas(run, FRAMED_SCHEMA)
    return whole if exported is None else exported.unionByName(whole)


def _read_export_parts(spark: SparkSession, folder: str) -> DataFrame:
    ranges = _export_ranges(spark, folder)
    ranges = ranges.repartition(max(1, spark.sparkContext.defaultParallelism), "file", "offset")
    cols = [f.name for f in FRAMED_SCHEMA]

    def run(batches):
        for pdf in batches:
            for name, offset, length, first in zip(pdf["file"], pdf["offset"], pdf["length"],
                                                   pdf["first_position"]):
                with files.open_random(files.join(folder, name)) as raw:
                    raw.seek(int(offset))
                    data = raw.read(int(length))
                rows = [(name, int(first) + no, url, size_line, html, error)
                        for no, url, size_line, html, error in
                        _frame(gzip.GzipFile(fileobj=io.BytesIO(data), mode="rb"))]
                if rows:
                    yield pd.DataFrame(rows, columns=cols)

    return ranges.mapInPandas(run, FRAMED_SCHEMA)
