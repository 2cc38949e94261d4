"""Records of gzip archives by the gzip members that hold them.

Each record of an archive is a gzip member of its own.  A member is intact if
it unpacks to its end with the right checksum, so the archive itself says where
a record starts and ends: wrong declared lengths, and records quoted inside a
page, change nothing.  Whatever lies between intact members is a damaged
stretch.

Archives are read twice.  The first pass unpacks them in byte ranges, any
number of which may be read at once, and keeps where each record lies together
with its header lines.  The second one fetches payloads by these places, and
only those that are wanted.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from newsmill.functions.warc import header_value
from newsmill.operators.responses import length_error
from newsmill.sources import files

#: Bytes of an archive that one task searches for records, or fetches payloads from.
PART_BYTES = 8 << 20
#: Bytes read or unpacked at once, and bytes of payloads handed on together.
STEP, BATCH_BYTES = 1 << 16, 8 << 20

GZIP_START = b"\x1f\x8b\x08"
EMPTY_LINE = re.compile(rb"(?:\A|\n)\r?\n")
END = b"\r\n\r\n"

PLACE = [T.StructField("archive", T.StringType()), T.StructField("path", T.StringType()), T.StructField("start", T.LongType()),
         T.StructField("bytes", T.LongType()), T.StructField("header_lines", T.ArrayType(T.StringType())),
         T.StructField("payload_bytes", T.LongType())]


def unpacked(raw, start: int) -> Iterator[bytes | int]:
    """The content of the member at ``start`` piece by piece, and last the place where it ends.

    Without an intact member there, it ends with None.
    """
    raw.seek(start)
    unzip, read, packed = zlib.decompressobj(wbits=31), 0, b""
    try:
        while not unzip.eof:
            if not packed:
                packed = raw.read(STEP)
                read += len(packed)
            ended = not packed
            part = unzip.decompress(packed, 4 * STEP)
            packed = unzip.unconsumed_tail
            if part:
                yield part
            elif ended and not unzip.eof:
                yield None
                return
    except zlib.error:
        yield None
        return
    yield start + read - len(unzip.unused_data)


def measured(raw, start: int) -> tuple[int, list[str], int] | None:
    """(end, header lines, bytes of the payload) of the member at ``start``; None if it is not intact."""
    head, found, size, tail = b"", None, 0, b""
    for part in unpacked(raw, start):
        if part is None:
            return None
        if isinstance(part, int):
            lines = [line.removesuffix(b"\r").decode("utf-8", "replace") for line in head[:found and found.start()].split(b"\n")] if head else []
            payload = size - (found.end() if found else size)
            return part, lines, payload - (len(END) if payload >= len(END) and tail == END else 0)
        size, tail = size + len(part), (tail + part)[-len(END):]
        if found is None:
            head += part
            found = EMPTY_LINE.search(head)


def next_start(raw, at: int, end: int) -> int:
    """The next place from ``at`` on where a member may start; ``end`` if there is none before it."""
    raw.seek(at)
    held = b""
    while at < end and (more := raw.read(STEP)):
        held += more
        found = held.find(GZIP_START)
        if found >= 0:
            return min(at + found, end)
        at, held = at + len(held) - len(GZIP_START) + 1, held[-len(GZIP_START) + 1:]
    return end


def members(raw, begin: int, end: int) -> Iterator[tuple[int, int, list[str], int]]:
    """(start, bytes, header lines, bytes of the payload) of the intact members that start in a byte range."""
    at = next_start(raw, begin, end)
    while at < end:
        found = measured(raw, at)
        if found is None:
            at = next_start(raw, at + 1, end)
        else:
            yield at, found[0] - at, *found[1:]
            at = next_start(raw, found[0], end)


def payload_of(raw, start: int, size: int) -> bytes:
    """The payload of an intact member."""
    raw.seek(start)
    content = zlib.decompress(raw.read(size), wbits=31)
    found = EMPTY_LINE.search(content)
    return content[found.end() if found else len(content):].removesuffix(END)


def archives_below(spark: SparkSession, folder: str, glob: str = "*.warc.gz") -> DataFrame:
    """(archive, path, size) of every archive below ``folder``; ``archive`` is its path from there."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    name = F.udf(lambda path: files.relative_to(folder, path))
    return listed.select(name("path").alias("archive"), "path", F.col("length").alias("size"))


def stage_archives(archives: DataFrame, folder: str, name: Column | None = None) -> DataFrame:
    """Store archives kept in a table (archive, content) as files: (archive, path, size).

    Files lie in ``folder``/archives, under ``name`` (default: a digest of the
    archive's name).  They appear there only when they are whole, so a repeated
    task does no harm.
    """
    def write(batches):
        for rows in batches:
            done = []
            for name, stored in zip(rows.column("name").to_pylist(), rows.column("content")):
                path, content = files.join(folder, "archives", name), stored.as_buffer()
                passing = f"{path}.{uuid.uuid4().hex}.part"
                with files.open_output(passing) as out:
                    out.write(content)
                files.move(passing, path)
                done.append((path, content.size))
            yield pa.RecordBatch.from_arrays([rows.column("archive"), pa.array([path for path, _ in done], pa.string()),
                                              pa.array([size for _, size in done], pa.int64())], ["archive", "path", "size"])

    name = F.concat(F.sha2("archive", 256), F.lit(".warc.gz")) if name is None else name
    archives.select("archive", name.alias("name"), "content") \
        .mapInArrow(write, "archive string, path string, size long").write.parquet(f"{folder}/staged")
    return archives.sparkSession.read.parquet(f"{folder}/staged")


def remove_staged(staged: DataFrame) -> int:
    """Delete the files that stage_archives made, and count them."""
    def delete(batches):
        for rows in batches:
            for path in rows["path"]:
                files.delete(path)
            yield pd.DataFrame({"deleted": [len(rows)]})

    return staged.select("path").mapInPandas(delete, "deleted long").agg(F.sum("deleted")).first()[0] or 0


def index_archives(archives: DataFrame, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Where each record lies: archive, path, record_no, start, bytes, header_lines, payload_bytes, record_type, url.

    ``archives`` has archive, path and size.  A damaged stretch is a row as
    well, with nulls from header_lines on; an empty file has none.  The index
    is the same however many parts an archive is read in, and is stored below
    ``folder``.
    """
    size = F.col("size").cast("long")
    parts = archives.filter(size > 0).select(
        "archive", "path", size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(part_bytes).cast("long"))).alias("begin"))

    def search(batches):
        for rows in batches:
            for archive, path, whole, begin in zip(*(rows[c] for c in ("archive", "path", "size", "begin"))):
                with io.BufferedReader(files.open_random(path), 4 * STEP) as raw:
                    found = [(archive, path, *m) for m in members(raw, begin, min(begin + part_bytes, whole))]
                yield pd.DataFrame(found, columns=[f.name for f in PLACE])

    found = parts.repartition(max(1, parts.count())).mapInPandas(search, T.StructType(PLACE))
    ends = archives.select("archive", "path", size.alias("start"), F.lit(0).cast("long").alias("bytes"),
                           *(F.lit(None).cast(f.dataType).alias(f.name) for f in PLACE[4:]))
    # A part may begin inside a member that holds another archive as it is; what lies inside a member is no record.
    ordered = Window.partitionBy("archive", "path").orderBy("start")
    reached = F.coalesce(F.max(F.col("start") + F.col("bytes")).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = found.union(ends).withColumn("reached", reached).filter("start >= reached")
    place = lambda start, size, *rest: F.struct(start.alias("start"), size.alias("bytes"), *(
        c.alias(f.name) for c, f in zip(rest, PLACE[4:])))
    nothing = [F.lit(None).cast(f.dataType) for f in PLACE[4:]]
    stretch = F.when(F.col("start") > F.col("reached"), place(F.col("reached"), F.col("start") - F.col("reached"), *nothing))
    member = F.when(F.col("bytes") > 0, place(F.col("start"), F.col("bytes"), F.col("header_lines"), F.col("payload_bytes")))
    rows = whole.select("archive", "path", F.inline(F.array_compact(F.array(stretch, member))))
    intact = F.col("header_lines").isNotNull()
    rows.select("archive", "path", (F.row_number().over(ordered) - 1).cast("long").alias("record_no"), *(f.name for f in PLACE[2:]),
                F.when(intact, header_value("WARC-Type")).alias("record_type"), F.when(intact, header_value("WARC-Target-URI")).alias("url")) \
        .write.parquet(f"{folder}/offsets")
    return archives.sparkSession.read.parquet(f"{folder}/offsets")


def fetch_payloads(index: DataFrame, wanted: Column) -> DataFrame:
    """Rows of an index with ``payload``, null where it is not wanted, and ``error``.

    ``error`` is 'damaged' for a damaged stretch, and otherwise says whether the
    declared length fits the payload.  Each task reads neighbouring records.
    """
    error = F.when(F.col("header_lines").isNull(), "damaged").otherwise(length_error(F.col("payload_bytes")))
    rows = index.withColumn("error", error).withColumn("wanted", F.coalesce(wanted, F.lit(False)) & F.col("header_lines").isNotNull())
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("payload", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    size = index.select(F.sum("bytes")).first()[0] or 0

    def fetch(batches):
        path, raw = None, None
        try:
            for batch in batches:
                held, size, first = [], 0, 0
                for i, (own, start, length, want) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "start", "bytes", "wanted")))):
                    if want and own != path:
                        if raw is not None:
                            raw.close()
                        path, raw = own, files.open_random(own)
                    held.append(payload_of(raw, start, length) if want else None)
                    size += len(held[-1] or b"")
                    if size >= BATCH_BYTES or i == len(batch) - 1:
                        columns = [batch.column(f.name).slice(first, len(held)).cast(f.type) for f in list(arrow)[:-1]]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(held, pa.binary())], schema=arrow)
                        held, size, first = [], 0, i + 1
        finally:
            if raw is not None:
                raw.close()

    return rows.repartitionByRange(size // PART_BYTES + 1, "archive", "start").mapInArrow(fetch, schema)


def read_archives(archives: DataFrame, folder: str, record_types: tuple[str, ...] = ("response",),
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """Every record of gzip archives (archive, path, size): archive, record_no, header_lines, payload, error.

    Only records whose WARC-Type is exactly one of ``record_types`` have their
    payload; of the others not even the bytes are read again.
    """
    index = index_archives(archives, folder, part_bytes)
    return fetch_payloads(index, F.col("record_type").isin(*record_types)).select(
        "archive", "record_no", "header_lines", "payload", "error")
