"""Monthly ingest: from a listing to a cleaned, partitioned page corpus.

The job, per listing:

1. read the listing and the completion ledger; valid archive paths the
   ledger does not name are pending (anti join, small tables);
2. plan downloads from the latest size probe of each archive; archives
   without a usable size fail alone and are neither read nor marked;
3. select the records of the remaining archives (semi join on the archive
   key, so only their row groups are read), cut HTTP bodies and route
   rejects with a reason to their own table;
4. clean the pages in one Arrow pass and write the corpus partitioned by
   year, month and archive, replacing only the partitions being rewritten
   (dynamic partition overwrite on the write itself);
5. only after that commit, append the output names of fully read archives
   to the ledger.  A crash between 4 and 5 only repeats work: the rerun
   overwrites the same partitions.

Archive outcomes are materialised before the ledger append, because the
append changes the very input they are computed from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill import sql_parts as _sql
from newsmill.operators import archives as A
from newsmill.operators.markup import clean_html, clean_html_and_text
from newsmill.operators.responses import record_outcomes, stats_from_outcomes
from newsmill.operators.rules import DEFAULT_RULES, RuleSet, load_rule_set
from newsmill.session import fresh_dir
from newsmill.sinks.corpus import commit, store_outcomes
from newsmill.sinks.wrc import export_files, wrc_record
from newsmill.sources import manifest as Mf
from newsmill.sources.members import archives_below, read_archives
from newsmill.sources.tables import read_table

DEFAULT_LISTING = "2025/03"

LEDGER_SCHEMA = T.StructType([
    T.StructField("listing", T.StringType()),
    T.StructField("line", T.StringType()),
])


@dataclass
class IngestRun:
    """What one ingest run produced, each as a DataFrame over its stored output."""

    pages: DataFrame       # year, month, archive, record_no, url, size, html
    texts: DataFrame       # archive, record_no, url, size, html, text (visible text, not normalised)
    outcomes: DataFrame    # listing, archive, output_name, state
    appended: DataFrame    # listing, output_name appended to the ledger
    rejects: DataFrame     # archive, record_no, record_id, url, reason
    stats: DataFrame       # archive_stats of the archives read
    root: str


def _run_id() -> str:
    """A unique name for one run's plan, outcome and fetch-log folders."""
    return f"run-{uuid.uuid4().hex[:12]}"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing written yet at this location


def ledger_with_appends(spark: SparkSession, ledger_lines: DataFrame, root: str) -> DataFrame:
    """The given ledger lines plus every line earlier runs appended under ``root``."""
    appended = _read_or_empty(spark, f"{root}/ledger", LEDGER_SCHEMA)
    return ledger_lines.select("listing", "line").unionByName(appended)


def ingest_month(spark: SparkSession, manifest_lines: DataFrame, ledger_lines: DataFrame,
                 probes: DataFrame, records: DataFrame, rules: RuleSet, listing: str,
                 root: str) -> IngestRun:
    """Build one listing's cleaned corpus below ``root``, resumably.

    The record table is read once: one write stores every record of the
    archives read, in a table for each kind that is partitioned by year, month
    and archive.  Rows of kind 'page' are the corpus, 'reject' the quarantine,
    'other' the rest; an archive read again replaces its rows, and what it no
    longer has is left out by ``newsmill.sinks.corpus.committed``.  Counts, completeness and
    archive states come from the small columns of what was written; the
    ledger (``root``/ledger) is appended only after that write commits.
    Rerunning with the same root continues where the last run stopped and
    never duplicates rows.
    """
    run_id = _run_id()
    ledger = ledger_with_appends(spark, ledger_lines, root).filter(F.col("listing") == listing)
    plan_path = f"{root}/plans/{run_id}"
    A.plan_archives(manifest_lines.filter(F.col("listing") == listing), ledger, probes).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    to_read = plan.filter(F.col("step") == "read").select("archive").distinct()

    # The range lets the scan skip row groups of archives read long ago.
    low, high = to_read.agg(F.min("archive"), F.max("archive")).first()
    recs = records.filter(F.col("archive").between(low or "", high or "")).join(to_read, "archive", "left_semi")
    outcomes = record_outcomes(recs)
    year, month = Mf.listing_year(F.lit(listing)), Mf.listing_month(F.lit(listing))
    # One parse per page gives both the cleaned markup and its visible text,
    # stored side by side so labelling later needs no second parse.
    cleaned = outcomes.withColumn("__clean", clean_html_and_text(F.col("html"), rules))
    stored = cleaned.select(
        "record_no", "record_id", "url", "reason", "cut_short",
        F.octet_length("__clean.html").cast("long").alias("size"), F.col("__clean.html").alias("html"),
        F.col("__clean.text").alias("text"),
        "kind", year.alias("year"), month.alias("month"), "archive",
    )
    store_outcomes(stored, root, run_id, ("year", "month"))
    commit(to_read, root, run_id)

    written = _read_or_empty(spark, f"{root}/records", stored.withColumn("run", F.lit(run_id)).schema).filter(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("run") == run_id))
    stats = stats_from_outcomes(written.select("archive", "kind", "cut_short"))
    states_path = f"{root}/outcomes/{run_id}"
    A.final_states(plan, stats.select("archive", "complete")).write.parquet(states_path)
    states = spark.read.parquet(states_path)

    # The archives' partitions are committed; only now record finished archives.
    appended = states.filter(F.col("state") == "ingested").select("listing", "output_name")
    appended.select("listing", F.col("output_name").alias("line")).write.mode("append").parquet(f"{root}/ledger")

    pages = written.filter(F.col("kind") == "page").select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "archive", "record_no", "url", "size", "html")
    texts = written.filter(F.col("kind") == "page").select("archive", "record_no", "url", "size", "html", "text")
    rejects = written.filter(F.col("kind") == "reject").select("archive", "record_no", "record_id", "url", "reason")
    return IngestRun(pages=pages, texts=texts, outcomes=states, appended=appended, rejects=rejects,
                     stats=stats, root=root)


def ingest_month_from_files(spark: SparkSession, listing_uri: str, listing: str, source_root: str,
                            stage_root: str, root: str, rules: RuleSet = DEFAULT_RULES,
                            ledger_uri: str | None = None, max_parallel: int = 64) -> IngestRun:
    """The whole monthly ingest from files.

    Reads the month's listing file (``warc.paths.gz``) and the plain-text
    ledger, probes every pending archive at ``source_root`` for its size,
    plans against the staged copies, fetches or reuses the archives into
    ``stage_root`` (shared storage), frames the staged archives, and then
    runs ingest_month.  The probe and fetch results are stored under
    ``root``/fetch_log so they are computed once; an archive whose transfer
    failed is logged as a later probe without a usable size, so it is
    neither read nor marked complete.
    """
    run_id = _run_id()
    manifest = Mf.read_listing_file(spark, listing_uri, listing)
    if ledger_uri is not None:
        ledger = Mf.read_ledger_file(spark, ledger_uri, listing)
    else:
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    known = ledger_with_appends(spark, ledger, root)
    pending = A.pending_archives(manifest, known).filter(F.col("listing") == listing)

    log = f"{root}/fetch_log/{run_id}"
    A.probe_archives(pending, source_root, stage_root, max_parallel).write.parquet(f"{log}/probes")
    probes = spark.read.parquet(f"{log}/probes")
    plan = A.plan_downloads(pending, probes)
    A.fetch_archives(plan, source_root, stage_root, max_parallel).write.parquet(f"{log}/fetched")
    fetched = spark.read.parquet(f"{log}/fetched")
    failed = fetched.filter(F.col("status") == "failed").select(
        "path", F.current_timestamp().alias("probed_at"), F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("long").alias("content_length"), F.lit(None).cast("long").alias("staged_length"),
        F.lit(None).cast("long").alias("probe_id"),
    )
    fetch_log = probes.unionByName(failed)
    present = fetched.filter(F.col("status") != "failed").select(F.col("path").alias("archive"))
    framed = read_archives(archives_below(spark, stage_root).join(present, "archive", "left_semi"), log)
    records = framed.withColumn("record_id", F.xxhash64("archive", "record_no"))
    return ingest_month(spark, manifest, ledger, fetch_log, records, rules, listing, root)


def corpus_partitions(corpus: DataFrame) -> DataFrame:
    """One row per (year, month, archive) partition with its page count."""
    return corpus.groupBy("year", "month", "archive").agg(F.count(F.lit(1)).alias("pages"))


def export_wrc(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write one gzip WRC file per archive, named by its output name, pages
    in record_no order; returns output_name, record_no per written record."""
    named = pages.withColumn("output_name", Mf.output_name(F.col("archive")))
    written = export_files(named, "archive", F.col("output_name"), wrc_record(F.col("url"), F.col("html")),
                           out_dir)
    return written.select(F.col("file").alias("output_name"), "record_no")


# ------------------------------------------------------------------ queries

def _tables(spark, folder):
    return (read_table(spark, folder, "manifest_lines"), read_table(spark, folder, "ledger_lines"),
            read_table(spark, folder, "archive_probes"), read_table(spark, folder, "warc_records"))


def read_manifest(spark: SparkSession, folder: str, listing: str = DEFAULT_LISTING) -> DataFrame:
    """One month's listing, trimmed, blank lines dropped."""
    return Mf.read_manifest(read_table(spark, folder, "manifest_lines"), listing)


def validate_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Listing lines that name a news archive, with the archive's year and month."""
    return Mf.validate_paths(read_table(spark, folder, "manifest_lines"))


def output_names(spark: SparkSession, folder: str) -> DataFrame:
    """Output file name (ledger key) of every valid archive line."""
    return Mf.output_names(read_table(spark, folder, "manifest_lines"))


def read_ledger(spark: SparkSession, folder: str, listing: str = DEFAULT_LISTING) -> DataFrame:
    """Output names already completed for a month."""
    return Mf.read_ledger(read_table(spark, folder, "ledger_lines"), listing)


def pending_archives(spark: SparkSession, folder: str, listing: str = DEFAULT_LISTING) -> DataFrame:
    """Valid archives of a month the ledger does not mark complete."""
    manifest, ledger, _, _ = _tables(spark, folder)
    return A.pending_archives(manifest, ledger).filter(F.col("listing") == listing).select("path", "output_name")


def _plan(spark, folder, listing):
    manifest, ledger, probes, _ = _tables(spark, folder)
    pending = A.pending_archives(manifest, ledger).filter(F.col("listing") == listing)
    return A.plan_downloads(pending, probes)


def plan_downloads(spark: SparkSession, folder: str, listing: str = DEFAULT_LISTING) -> DataFrame:
    """Reuse, refetch, fetch or failed for each pending archive."""
    return _plan(spark, folder, listing).select("path", "expected_bytes", "staged_bytes", "action")


def fetch_archives(spark: SparkSession, folder: str, listing: str = DEFAULT_LISTING) -> DataFrame:
    """Status each pending archive ends in, from its plan and fetch log.

    The transfer itself is operators.archives.fetch_archives, which needs a
    source URL and shared staging storage.
    """
    return A.fetch_status(_plan(spark, folder, listing))


def _run(spark, folder, listing=DEFAULT_LISTING, rule_set="default"):
    manifest, ledger, probes, records = _tables(spark, folder)
    rules = load_rule_set(read_table(spark, folder, "cleaning_rules"), rule_set)
    return ingest_month(spark, manifest, ledger, probes, records, rules, listing, fresh_dir(spark, "ingest"))


def ingest_month_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run a month's ingest and return the corpus rows it wrote."""
    return _run(spark, folder).pages


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a month's ingest and return every listed archive's outcome."""
    return _run(spark, folder).outcomes.select("archive", "output_name", "state")


def mark_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Run a month's ingest and return the ledger lines it appended."""
    return _run(spark, folder).appended


def write_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Run a month's ingest and count the stored corpus per partition."""
    return corpus_partitions(_run(spark, folder).pages)


def export_month_wrc(spark: SparkSession, folder: str) -> DataFrame:
    """Run a month's ingest, export it as gzip WRC files named by output
    name, and list the written records."""
    run = _run(spark, folder)
    written = export_wrc(run.pages, f"{run.root}/wrc")
    pages = run.pages.withColumn("output_name", Mf.output_name(F.col("archive")))
    return written.join(pages.select("output_name", "record_no", "url", "size"), ["output_name", "record_no"])


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: lines, invalid lines, archives and archives per state."""
    manifest, ledger, probes, records = _tables(spark, folder)
    entries = Mf.manifest_entries(manifest)
    lines = entries.groupBy("listing").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~Mf.is_archive_path(F.col("path"))).alias("invalid"),
    )
    states = A.archive_states(manifest, ledger, probes, records)
    per_state = states.groupBy("listing").agg(
        F.count(F.lit(1)).alias("archives"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("done", "ingested", "incomplete", "fetch_failed")],
    )
    listings = manifest.select("listing").distinct()
    zero = F.lit(0).cast("long")
    return listings.join(lines, "listing", "left").join(per_state, "listing", "left").select(
        "listing",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("lines", "invalid", "archives", "done", "ingested", "incomplete", "fetch_failed")],
    )


def sample_archive(spark: SparkSession, folder: str, archive: str | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned pages of one archive (rejects do not count),
    also written as one plain WRC text file in record_no order for reading
    by eye.  Without ``archive``, the first archive in name order is used."""
    from newsmill.operators.responses import response_pages

    records = read_table(spark, folder, "warc_records")
    if archive is None:
        archive = records.agg(F.min("archive")).first()[0]
    rules = load_rule_set(read_table(spark, folder, "cleaning_rules"), "default")
    first = response_pages(records.filter(F.col("archive") == archive)).orderBy("record_no").limit(n)
    out = fresh_dir(spark, "sample")
    (first.select("archive", "record_no", "url", clean_html(F.col("html"), rules).alias("html"))
     .write.parquet(f"{out}/pages"))
    pages = spark.read.parquet(f"{out}/pages")
    name = F.regexp_replace(Mf.output_name(F.col("archive")), r"\.gz$", "")
    export_files(pages, "archive", name, wrc_record(F.col("url"), F.col("html")), f"{out}/wrc", compress=False)
    return pages.select("record_no", "url", F.octet_length("html").cast("long").alias("size"), "html")


def label_month(spark: SparkSession, folder: str, make_predict_fn, batch_size: int = 4,
                listing: str = DEFAULT_LISTING) -> DataFrame:
    """Ingest a month, then label its fresh pages with the model; the result
    is stored partitioned by label and returned: archive, record_no, url,
    label, size, error."""
    from newsmill.plans.labels import label_pages

    run = _run(spark, folder, listing)
    labelled = label_pages(run.texts, make_predict_fn, batch_size).select(
        "archive", "record_no", "url", "label", F.octet_length("html").cast("long").alias("size"), "error"
    )
    out = f"{run.root}/labelled"
    # Rows of failed batches have no label; Spark keeps them in its default
    # partition and reads them back with a null label.
    labelled.write.partitionBy("label").parquet(out)
    return spark.read.parquet(out).select("archive", "record_no", "url", "label", "size", "error")


# ------------------------------------------------- reference SQL (DuckDB)


READ_MANIFEST_SQL = f"""
SELECT line_no, path,
       CAST(split_part(listing, '/', 1) AS INTEGER) AS year,
       CAST(split_part(listing, '/', 2) AS INTEGER) AS month
FROM (SELECT line_no, listing, trim(line, {_sql.LINE_SPACE}) AS path
      FROM manifest_lines WHERE listing = '{DEFAULT_LISTING}')
WHERE path <> ''"""

VALIDATE_PATHS_SQL = f"""
WITH {_sql.valid_paths_cte()}
SELECT line_id, listing, path, year, month FROM valid"""

OUTPUT_NAMES_SQL = f"""
WITH {_sql.valid_paths_cte()}
SELECT line_id, path, output_name FROM valid"""

READ_LEDGER_SQL = f"""
WITH {_sql.ledger_cte()}
SELECT output_name FROM ledger WHERE listing = '{DEFAULT_LISTING}'"""

PENDING_ARCHIVES_SQL = f"""
WITH {_sql.valid_paths_cte()}, {_sql.ledger_cte()}
SELECT DISTINCT path, output_name FROM valid v
WHERE listing = '{DEFAULT_LISTING}'
  AND NOT EXISTS (SELECT 1 FROM ledger d WHERE d.listing = v.listing AND d.output_name = v.output_name)"""

PLAN_DOWNLOADS_SQL = f"""
WITH {_sql.latest_probe_cte()},
pending AS ({PENDING_ARCHIVES_SQL}),
planned AS (
  SELECT pending.path,
         CASE WHEN p.http_status = 200 AND p.content_length > 0 THEN p.content_length END AS expected_bytes,
         p.staged_length AS staged_bytes
  FROM pending LEFT JOIN latest ON latest.path = pending.path)
SELECT path, expected_bytes, staged_bytes,
       CASE WHEN expected_bytes IS NULL THEN 'failed'
            WHEN staged_bytes = expected_bytes THEN 'reuse'
            WHEN staged_bytes IS NOT NULL THEN 'refetch'
            ELSE 'fetch' END AS action
FROM planned"""

FETCH_ARCHIVES_SQL = f"""
SELECT path,
       CASE action WHEN 'reuse' THEN 'cached' WHEN 'failed' THEN 'failed' ELSE 'downloaded' END AS status,
       CASE WHEN action <> 'failed' THEN expected_bytes END AS bytes
FROM ({PLAN_DOWNLOADS_SQL})"""

RESUME_INGEST_SQL = f"""
WITH {_sql.states_cte()}
SELECT archive, output_name, state FROM states WHERE listing = '{DEFAULT_LISTING}'"""

MARK_COMPLETED_SQL = f"""
WITH {_sql.states_cte()}
SELECT listing, output_name FROM states WHERE listing = '{DEFAULT_LISTING}' AND state = 'ingested'"""

INGEST_REPORT_SQL = f"""
WITH {_sql.states_cte()},
lines AS (
  SELECT listing, count(*) AS lines,
         count(*) FILTER (WHERE NOT regexp_matches(path, '{_sql.ARCHIVE_NAME}')) AS invalid
  FROM (SELECT listing, trim(line, {_sql.LINE_SPACE}) AS path FROM manifest_lines) WHERE path <> ''
  GROUP BY listing),
per_state AS (
  SELECT listing, count(*) AS archives,
         count(*) FILTER (WHERE state = 'done') AS done,
         count(*) FILTER (WHERE state = 'ingested') AS ingested,
         count(*) FILTER (WHERE state = 'incomplete') AS incomplete,
         count(*) FILTER (WHERE state = 'fetch_failed') AS fetch_failed
  FROM states GROUP BY listing)
SELECT m.listing, coalesce(lines, 0) AS lines, coalesce(invalid, 0) AS invalid,
       coalesce(archives, 0) AS archives, coalesce(done, 0) AS done, coalesce(ingested, 0) AS ingested,
       coalesce(incomplete, 0) AS incomplete, coalesce(fetch_failed, 0) AS fetch_failed
FROM (SELECT DISTINCT listing FROM manifest_lines) m
LEFT JOIN lines USING (listing) LEFT JOIN per_state USING (listing)"""


def _write_corpus_sql() -> str:
    from newsmill.plans.warc import _CLASSIFIED

    return f"""
WITH {_sql.states_cte()}
SELECT 2025 AS year, 3 AS month, c.archive, count(*) AS pages
FROM (SELECT archive, reason, is_response FROM ({_CLASSIFIED})) c
JOIN states s ON s.archive = c.archive AND s.listing = '{DEFAULT_LISTING}' AND s.state IN ('ingested', 'incomplete')
WHERE c.is_response AND c.reason IS NULL
GROUP BY c.archive"""


WRITE_CORPUS_SQL = _write_corpus_sql()
