"""Jobs on whole gzip archive files: where records lie, their pages, and the corpus made from them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.text import repair_utf8
from newsmill.functions.warc import captured_at, header_value
from newsmill.operators.markup import clean_html
from newsmill.operators.responses import with_http_body
from newsmill.operators.rules import DEFAULT_RULES, RuleSet, load_rule_set
from newsmill.session import fresh_dir
from newsmill.sinks import corpus
from newsmill.sources import files
from newsmill.sources.manifest import ledger_entries, output_name
from newsmill.sources.members import fetch_payloads, index_archives, read_archives, remove_staged, stage_archives
from newsmill.sources.tables import read_table

PAGE = "record_no bigint, url string, html string"
REJECT = "record_no bigint, url string, reason string"

#: A host stands between '://' and the next '/', '?' or '#', without user name and port.
HOST = r"(?s)\A.*?://(?:[^/?#]*@)?([^/?#:@]*)"


def page_outcomes(records: DataFrame) -> DataFrame:
    """Response records and damaged stretches with kind ('page' or 'reject'), url, reason and html, the decoded body."""
    of_interest = records.filter((F.col("error") == "damaged").eqNullSafe(True) | (header_value("WARC-Type") == "response"))
    reason = F.coalesce("error", "body_error")
    return with_http_body(of_interest).withColumn("reason", reason).withColumns({
        "kind": F.when(reason.isNull(), "page").otherwise("reject"),
        "url": F.coalesce(header_value("WARC-Target-URI"), F.lit("")),
        "html": F.when(reason.isNull(), repair_utf8(F.col("body")))})


def listing_of(archive: Column) -> Column:
    """The 'YYYY/MM' before the file name in an archive's path."""
    return F.regexp_extract(archive, r"([0-9]{4}/[0-9]{2})/[^/]*\z", 1)


def ingest_files(archives: DataFrame, root: str, rules: RuleSet = DEFAULT_RULES) -> dict[str, int]:
    """Turn archive files (archive, path, size) into cleaned pages below ``root``; archives in its ledger are skipped.

    A stop at any moment loses nothing and leaves nothing twice: rows count
    only once the run's commit is written, the ledger lines follow it, and an
    archive without one is read again by the next run.  A damaged archive gives
    its sound pages but no ledger line.  Returns the counts of pages, rejects
    and page bytes taken while they were written.
    """
    spark, run = archives.sparkSession, uuid.uuid4().hex
    done = ledger_entries(corpus.read_ledger(spark, root)).select("output_name").distinct()
    archives.withColumn("output_name", output_name(F.col("archive"))).join(done, "output_name", "left_anti") \
        .select("archive", "path", "size").write.parquet(f"{root}/runs/{run}/archives")
    pending = spark.read.parquet(f"{root}/runs/{run}/archives")
    outcomes = page_outcomes(read_archives(pending, f"{root}/runs/{run}"))
    counts = corpus.store_outcomes(outcomes.select(
        "record_no", "url", "reason", clean_html(F.col("html"), rules).alias("html"), "kind", "archive"), root, run)
    corpus.commit(pending, root, run)
    index = spark.read.parquet(f"{root}/runs/{run}/offsets")
    damaged = index.filter(F.col("header_lines").isNull()).select("archive").distinct()
    corpus.append_ledger(pending.join(damaged, "archive", "left_anti").select(
        listing_of(F.col("archive")).alias("listing"), output_name(F.col("archive")).alias("line")), root)
    return counts


def ingest_staged(archives: DataFrame, root: str, rules: RuleSet = DEFAULT_RULES) -> dict[str, int]:
    """Ingest archives kept in a table (archive, content): they are staged as files, read, and the files deleted."""
    staged = stage_archives(archives, f"{root}/stage-{uuid.uuid4().hex}")
    counts = ingest_files(staged, root, rules)
    remove_staged(staged)
    return counts


def ingest_arrivals(spark: SparkSession, arrivals: str, root: str, rules: RuleSet = DEFAULT_RULES, files_per_trigger: int = 64) -> None:
    """Ingest the archive files that have arrived below the folder ``arrivals`` since the last call, then stop.

    Progress is kept in ``root``/checkpoint.  A group of files that was stopped
    halfway is ingested again as a whole: its finished archives are in the
    ledger and the rows of the others are replaced.  An archive is named by its
    path below ``arrivals``.  After each group its counts of pages, rejects and
    page bytes are in ``root``/progress.
    """
    arrived = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary") \
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc.gz").option("maxFilesPerTrigger", files_per_trigger) \
        .load(arrivals).select("path", F.col("length").alias("size"))
    name = F.udf(lambda path: files.relative_to(arrivals, path))

    def ingest(batch: DataFrame, number: int) -> None:
        counts = ingest_files(batch.withColumn("archive", name("path")), root, rules)
        batch.sparkSession.createDataFrame([counts], "pages long, rejects long, page_bytes long") \
            .write.mode("overwrite").parquet(f"{root}/progress/batch={number}")

    run = arrived.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    run.awaitTermination()


def corpus_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages of an ingested corpus: archive, record_no, url, html."""
    return corpus.committed(spark, root, "page", PAGE).select("archive", "record_no", "url", "html")


def corpus_rejects(spark: SparkSession, root: str) -> DataFrame:
    """What could not become a page: archive, record_no, url, reason."""
    return corpus.committed(spark, root, "reject", REJECT).select("archive", "record_no", "url", "reason")


def pages_of_sites(index: DataFrame, sites: list[str]) -> DataFrame:
    """The pages of some hosts by an index of their archives; no other record is read.

    Subdomains are hosts of their own; upper and lower case are the same.
    Returns archive, record_no, url, captured_at and html, which is not cleaned.
    """
    host = F.lower(F.regexp_extract("url", HOST, 1))
    chosen = index.filter((F.col("record_type") == "response") & (host != "") & host.isin([s.lower() for s in sites]))
    return page_outcomes(fetch_payloads(chosen, F.lit(True))).filter("kind = 'page'").select(
        "archive", "record_no", "url", captured_at().alias("captured_at"), "html")


# ------------------------------------------------------------------ queries

def _staged(spark: SparkSession, folder: str, work: str, months: list[str] | None = None) -> DataFrame:
    archives = read_table(spark, folder, "archive_files").select("archive", "content")
    return stage_archives(archives if months is None else archives.filter(listing_of(F.col("archive")).isin(months)), work)


def read_archive_files(spark: SparkSession, folder: str, record_types: tuple[str, ...] = ("response",)) -> DataFrame:
    """Every record of the archive files, with the payload of those of the given types."""
    work = fresh_dir(spark, "archive-files")
    return read_archives(_staged(spark, folder, work), work, record_types)


def record_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies in its archive file."""
    work = fresh_dir(spark, "record-offsets")
    return index_archives(_staged(spark, folder, work), work).select("archive", "record_no", "start", "bytes", "record_type", "url")


def ingest_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archive files and return the pages of the corpus."""
    root = fresh_dir(spark, "archive-corpus")
    ingest_staged(read_table(spark, folder, "archive_files").select("archive", "content"), root,
                  load_rule_set(read_table(spark, folder, "cleaning_rules"), "default"))
    return corpus_pages(spark, root)


def site_pages(spark: SparkSession, folder: str, sites: tuple[str, ...] = ("www.harborline-daily.example",),
               months: list[str] | None = None) -> DataFrame:
    """The pages of chosen sites and months; archives of other months are never opened."""
    work = fresh_dir(spark, "site-pages")
    return pages_of_sites(index_archives(_staged(spark, folder, work, months), work), list(sites))


def stream_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archive files as a stream, as many at a time as there are cores, and return the pages of the corpus."""
    root = fresh_dir(spark, "archive-stream")
    stage_archives(read_table(spark, folder, "archive_files").select("archive", "content"), f"{root}/arrived", F.col("archive"))
    ingest_arrivals(spark, f"{root}/arrived/archives", root, load_rule_set(read_table(spark, folder, "cleaning_rules"), "default"),
                    spark.sparkContext.defaultParallelism)
    return corpus_pages(spark, root)
