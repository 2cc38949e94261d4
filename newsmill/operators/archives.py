"""Which archives to fetch and read, and what became of each.

The archive lists are small (one row per archive); the joins below leave
the join strategy to the optimizer, and adaptive execution turns them into
broadcast joins at run time when the measured side is under the broadcast
threshold, so nothing is broadcast on faith.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.operators.responses import cut_short
from newsmill.session import local_path
from newsmill.sources import files
from newsmill.sources.manifest import ledger_entries, output_name, validate_paths


def listed_archives(manifest_lines: DataFrame) -> DataFrame:
    """Distinct valid archive paths per listing: listing, path, output_name."""
    return (
        validate_paths(manifest_lines)
        .select("listing", "path")
        .distinct()
        .withColumn("output_name", output_name(F.col("path")))
    )


def pending_archives(manifest_lines: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Listed archives whose output name is not in the same listing's ledger:
    listing, path, output_name."""
    done = ledger_entries(ledger_lines).distinct()
    return listed_archives(manifest_lines).join(done, ["listing", "output_name"], "left_anti").select(
        "listing", "path", "output_name"
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """The latest probe per path (greatest probed_at, then probe_id).

    A max over a struct is an ordinary aggregate with map-side partial
    aggregation, and repeated identical log lines cannot change a max.
    """
    latest = F.max(F.struct("probed_at", "probe_id", "http_status", "content_length", "staged_length"))
    return probes.groupBy("path").agg(latest.alias("p")).select(
        "path", "p.probed_at", "p.probe_id", "p.http_status", "p.content_length", "p.staged_length"
    )


def staged_files(spark, stage_root: str) -> DataFrame:
    """path (relative to ``stage_root``) and staged_length of every archive
    already staged there.  Only file metadata is listed: the binaryFile
    source reads no content when the content column is not selected.
    Unfinished downloads (temporary '.part-' names) are left out."""
    root = re.escape(local_path(stage_root).rstrip("/"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_root)
             .select("path", "length"))
    return files.filter(~F.col("path").contains(".part-")).select(
        F.regexp_replace("path", f"^.*?{root}/", "").alias("path"), F.col("length").alias("staged_length")
    )


def plan_downloads(pending: DataFrame, probes: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """For each pending archive: expected_bytes, staged_bytes and action
    ('reuse', 'refetch', 'fetch' or 'failed').

    The expected size comes from the latest probe.  The staged size comes
    from ``staged`` (see staged_files) when given, else from the staged
    length the latest probe recorded.
    """
    latest = latest_probes(probes)
    expected = F.when((F.col("http_status") == 200) & (F.col("content_length") > 0), F.col("content_length"))
    if staged is not None:
        latest = latest.drop("staged_length").join(staged, "path", "full")
    joined = pending.join(latest, "path", "left").select(
        *[c for c in pending.columns],
        expected.alias("expected_bytes"),
        F.col("staged_length").alias("staged_bytes"),
    )
    action = (
        F.when(F.col("expected_bytes").isNull(), "failed")
        .when(F.col("staged_bytes") == F.col("expected_bytes"), "reuse")
        .when(F.col("staged_bytes").isNotNull(), "refetch")
        .otherwise("fetch")
    )
    return joined.withColumn("action", action)


def fetch_status(plan: DataFrame) -> DataFrame:
    """The status each planned archive ends in: 'cached', 'downloaded' or
    'failed', with its size in bytes (null when failed)."""
    status = (
        F.when(F.col("action") == "reuse", "cached")
        .when(F.col("action").isin("fetch", "refetch"), "downloaded")
        .otherwise("failed")
    )
    return plan.select("path", status.alias("status"),
                       F.when(status != "failed", F.col("expected_bytes")).alias("bytes"))


FETCH_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _open_source(url: str):
    if url.startswith(("http://", "https://")):
        return urllib.request.urlopen(url, timeout=600)
    return files.open_input(url)


def _copy(source_url: str, dest: str, expected: int | None) -> int:
    """Copy one archive to ``dest`` under a temporary name; rename it only
    when it has the expected size."""
    tmp = f"{dest}.part-{uuid.uuid4().hex}"
    try:
        with _open_source(source_url) as src, files.open_output(tmp) as out:
            files.copy_stream(src, out)
        size = files.size(tmp)
        if expected is not None and size != expected:
            raise IOError(f"got {size} bytes, expected {expected}")
        files.move(tmp, dest)
        return size
    finally:
        files.delete(tmp)


def fetch_archives(plan: DataFrame, source_root: str, stage_root: str, max_parallel: int = 64) -> DataFrame:
    """Fetch or reuse each planned archive into ``stage_root``.

    ``source_root`` is a URL prefix (http, https or file) the archive paths
    are appended to; ``stage_root`` is a folder on storage every executor
    mounts.  An archive is written under a temporary name and renamed to its
    final name only once it has the expected size, so a partial download
    never looks finished.  Each archive succeeds or fails alone; the result
    has one row per archive: path, status ('cached', 'downloaded', 'failed'),
    bytes and error.  ``max_parallel`` bounds concurrent downloads.
    """
    source_root = source_root.rstrip("/") + "/"
    stage_root = stage_root.rstrip("/")

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                expected = None if pd.isna(row.expected_bytes) else int(row.expected_bytes)
                dest = files.join(stage_root, row.path)
                if row.action == "failed":
                    out.append((row.path, "failed", None, "no usable size"))
                    continue
                if row.action == "reuse" and files.size(dest) == expected:
                    out.append((row.path, "cached", expected, None))
                    continue
                try:
                    size = _copy(source_root + row.path, dest, expected)
                    out.append((row.path, "downloaded", size, None))
                except Exception as exc:  # one archive's failure stays its own
                    out.append((row.path, "failed", None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "status", "bytes", "error"]).astype({"bytes": "Int64"})

    spread = plan.select("path", "expected_bytes", "action").repartition(max_parallel, "path")
    return spread.mapInPandas(run, FETCH_SCHEMA)


PROBE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("probed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("staged_length", T.LongType()),
])


def _head(url: str):
    """(status, size) of one archive at its source; (None, None) without a reply."""
    if not url.startswith(("http://", "https://")):
        try:
            size = files.size(url)
        except OSError:
            return None, None
        return (200, size) if size is not None else (404, None)
    request = urllib.request.Request(url, method="HEAD")
    try:
        with urllib.request.urlopen(request, timeout=60) as reply:
            size = reply.headers.get("Content-Length")
            return reply.status, (int(size) if size and size.isdigit() else None)
    except urllib.error.HTTPError as exc:
        return exc.code, None
    except (urllib.error.URLError, OSError):
        return None, None


def probe_archives(pending: DataFrame, source_root: str, stage_root: str, max_parallel: int = 64) -> DataFrame:
    """Ask the source for the size of every pending archive (an HTTP HEAD, or
    the file size for file: URLs) and note the size of any staged copy:
    path, probed_at, http_status, content_length, staged_length, with a
    probe_id.  Evaluate it once and store it: it is the fetch log."""
    import datetime as dt

    source_root = source_root.rstrip("/") + "/"

    def run(batches):
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                status, size = _head(source_root + path)
                out.append((path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, size,
                            files.size(files.join(stage_root, path))))
            yield pd.DataFrame(out, columns=[f.name for f in PROBE_SCHEMA]).astype(
                {"http_status": "Int32", "content_length": "Int64", "staged_length": "Int64"})

    probed = pending.select("path").distinct().repartition(max_parallel, "path").mapInPandas(run, PROBE_SCHEMA)
    return probed.withColumn("probe_id", F.monotonically_increasing_id())


def archive_completeness(records: DataFrame) -> DataFrame:
    """archive, complete: false when any record declares more payload bytes
    than it holds (the archive was cut short)."""
    return records.select("archive", "header_lines", "payload").groupBy("archive").agg(
        (~F.bool_or(cut_short())).alias("complete")
    )


def plan_archives(manifest_lines: DataFrame, ledger_lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Every distinct valid listed archive with what to do about it:
    listing, archive, output_name, step.

    step is 'done' when the listing's ledger names it, 'fetch_failed' when
    its latest probe gives no usable size, else 'read'.  Decided from the
    small tables alone, before any archive is fetched or read.
    """
    listed = listed_archives(manifest_lines)
    done = ledger_entries(ledger_lines).distinct().withColumn("is_done", F.lit(True))
    plan = plan_downloads(listed.join(done, ["listing", "output_name"], "left"), probes)
    step = (
        F.when(F.col("is_done"), "done")
        .when(F.col("action") == "failed", "fetch_failed")
        .otherwise("read")
    )
    return plan.select("listing", F.col("path").alias("archive"), "output_name", step.alias("step"))


def final_states(plan: DataFrame, complete: DataFrame) -> DataFrame:
    """listing, archive, output_name, state from plan_archives rows and the
    (archive, complete) flags of the archives that were read.

    'incomplete': read but cut short (its pages are written, it stays
    pending); 'ingested': read completely (an archive with no records at
    all counts as complete).
    """
    state = (
        F.when(F.col("step") != "read", F.col("step"))
        .when(~F.coalesce(F.col("complete"), F.lit(True)), "incomplete")
        .otherwise("ingested")
    )
    return plan.join(complete, "archive", "left").select("listing", "archive", "output_name", state.alias("state"))


def archive_states(manifest_lines: DataFrame, ledger_lines: DataFrame, probes: DataFrame,
                   records: DataFrame) -> DataFrame:
    """Outcome of every distinct valid listed archive: listing, archive,
    output_name, state ('done', 'fetch_failed', 'incomplete' or
    'ingested').  Only archives to be read are looked up in the record
    table."""
    plan = plan_archives(manifest_lines, ledger_lines, probes)
    to_read = plan.filter(F.col("step") == "read").select("archive").distinct()
    complete = archive_completeness(records.join(to_read, "archive", "left_semi"))
    return final_states(plan, complete)
