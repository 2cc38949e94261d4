"""Reading gzip WARC archives into framed records.

An archive is a gzip stream (usually one gzip member per record) of
records: header lines up to a blank line (CRLF or LF line ends), then
exactly Content-Length payload bytes, then a blank separator.  Records
are framed by length only, since a payload may itself contain 'WARC/1.0'.

gzip is not splittable, so each archive is read by one task that streams
it and yields batches bounded by bytes; a cluster reads as many archives
at once as it has cores.  A record lies within one gzip member.  A record
whose length cannot be read becomes an error row, and reading goes on with the
next record header behind a blank line; a header that stands so in that
record's own payload is taken for a record too.  A damaged member becomes an
error row, and reading goes on with the next member.
"""

from __future__ import annotations

import io
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.session import local_path
from newsmill.sources import files

RECORD_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("header_lines", T.ArrayType(T.StringType())),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

#: Bytes read at once.
CHUNK = 1 << 20
#: How a gzip member starts.
GZIP_START = b"\x1f\x8b\x08"

_DIGITS = re.compile(r"^[0-9]+$")
_VERSION = re.compile(rb"WARC/[0-9.]+\s*$")
_WS = " \t\n\x0b\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _content_length(lines):
    value = None
    for line in lines:
        if ":" in line:
            key, _, rest = line.partition(":")
            if key.strip(_WS) == "Content-Length":
                value = rest.strip(_WS)
    return value


def _first_line(stream):
    """The next line that is not blank; empty at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    return line


def _next_header(stream):
    """The next line that starts a record; empty if there is none."""
    blank, whole = False, True
    while line := stream.readline(CHUNK):
        if blank and _VERSION.match(line):
            return line
        blank, whole = whole and line in (b"\r\n", b"\n"), line.endswith(b"\n")
    return b""


def _payload(stream, size):
    """Up to ``size`` bytes, without reserving room for a length that may be false."""
    parts = []
    while size and (part := stream.read(min(size, CHUNK))):
        parts.append(part)
        size -= len(part)
    return b"".join(parts)


def frame_records(stream):
    """Yield (header_lines, payload, error), up to a record that is cut short.

    The line behind a record is read first: where each record has a gzip
    member of its own, this checks the record's checksum.
    """
    line = _first_line(stream)
    while line:
        lines = []
        while line and line not in (b"\r\n", b"\n"):
            lines.append(line.rstrip(b"\r\n").decode("utf-8", "replace"))
            line = stream.readline()
        value = _content_length(lines)
        if value is None or not _DIGITS.match(value):
            yield lines, b"", "bad_length"
            line = _next_header(stream)
            continue
        payload = _payload(stream, int(value))
        if len(payload) < int(value):
            yield lines, payload, "short_payload"
            return
        line = _first_line(stream)
        yield lines, payload, None


class Member(io.RawIOBase):
    """The content of one gzip member; ``packed`` holds the bytes read from the file but not yet used."""

    def __init__(self, raw, packed):
        self.raw, self.packed, self.unzip = raw, packed, zlib.decompressobj(wbits=31)

    def readable(self):
        return True

    def readinto(self, out):
        while not self.unzip.eof:
            self.packed = self.packed or self.raw.read(CHUNK)
            ended = not self.packed
            part = self.unzip.decompress(self.packed, len(out))
            self.packed = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
            if part:
                out[:len(part)] = part
                return len(part)
            if ended and not self.unzip.eof:
                raise EOFError("the file ends inside a gzip member")
        return 0


def _from_next_member(raw, packed):
    """The bytes from the next start of a gzip member on; empty if there is none."""
    packed = packed[1:]
    while (at := packed.find(GZIP_START)) < 0:
        more = raw.read(CHUNK)
        if not more:
            return b""
        packed = packed[-len(GZIP_START) + 1:] + more
    return packed[at:]


def archive_records(raw):
    """Yield (record_no, header_lines, payload, error) of a gzip archive.

    Behind a record that cannot be framed, and behind a damaged member,
    reading goes on with the next member.
    """
    no, packed = 0, b""
    while packed := packed.lstrip(b"\0") or raw.read(CHUNK):
        member = Member(raw, packed)
        stream = io.BufferedReader(member, CHUNK)
        try:
            for lines, payload, error in frame_records(stream):
                yield no, lines, payload, error
                no += 1
            while stream.read(CHUNK):
                pass
            packed = member.packed
        except zlib.error as exc:
            yield no, [], b"", f"damaged: {exc}"
            no += 1
            packed = _from_next_member(raw, member.packed)


def read_warc_files(spark: SparkSession, folder: str, glob: str = "*.warc.gz",
                    batch_bytes: int = 64 << 20, only: DataFrame | None = None) -> DataFrame:
    """Framed records of every archive under ``folder`` (recursively).

    ``archive`` is the file's path relative to ``folder``.  ``only`` (a
    DataFrame with an ``archive`` column of such relative paths) limits the
    read to those archives before any is opened.  Only the file listing
    passes through Spark's file source (content is not read there); each
    task opens and streams its archives from shared storage.
    """
    root = local_path(folder).rstrip("/")
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    listing = listing.filter(~F.col("path").rlike(r"\.(tmp|part)-[0-9a-f]+$"))
    if only is not None:
        relative = F.regexp_replace("path", f"^.*?{re.escape(root)}/", "")
        listing = listing.withColumn("archive", relative).join(only.select("archive").distinct(), "archive",
                                                               "left_semi").select("path")
    listing = listing.repartition(max(1, spark.sparkContext.defaultParallelism), "path")

    def run(batches):
        cols = [f.name for f in RECORD_SCHEMA]
        for pdf in batches:
            for uri in pdf["path"]:
                name = files.relative_to(folder, uri)
                rows, held, next_no = [], 0, 0
                try:
                    with files.open_input(uri) as raw:
                        for no, lines, payload, error in archive_records(raw):
                            rows.append((name, no, lines, payload, error))
                            next_no = no + 1
                            held += len(payload)
                            if held >= batch_bytes:
                                yield pd.DataFrame(rows, columns=cols)
                                rows, held = [], 0
                except (EOFError, OSError) as exc:
                    rows.append((name, next_no, [], b"", f"truncated: {exc}"))
                if rows:
                    yield pd.DataFrame(rows, columns=cols)

    return listing.mapInPandas(run, RECORD_SCHEMA)
