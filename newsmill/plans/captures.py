"""What was captured when: an index of all captures, and the history of each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.functions.warc import captured_at
from newsmill.operators.markup import raw_cleaned_text
from newsmill.operators.responses import classified_responses, responses, with_http_body
from newsmill.operators.rules import load_rule_set
from newsmill.plans.markup import non_blank_text
from newsmill.session import fresh_dir
from newsmill.sources.tables import read_table


def http_status(header: Column) -> Column:
    """The status in the first line of an HTTP header, or null."""
    return F.nullif(F.regexp_extract(header, r"\AHTTP/\S+ ([0-9]{3})(?: |\r?\n|\z)", 1), F.lit("")).cast("int")


def http_content_type(header: Column) -> Column:
    """The media type of the last Content-Type field, in lower case and without parameters, or null."""
    found = F.regexp_extract(F.concat(F.lit("\n"), header), r"(?i)\A(?s:.*)\n[ \t]*content-type[ \t]*:([^;\n]*)", 1)
    return F.nullif(F.lower(F.btrim(found, F.lit(" \t\r\x0b\f"))), F.lit(""))


def index_captures(records: DataFrame) -> DataFrame:
    """One row for each response record, without its payload."""
    bodies = with_http_body(responses(records))
    size = F.octet_length("payload") - F.coalesce(F.octet_length("body"), F.lit(0))
    header = F.decode(F.substring(F.col("payload"), F.lit(1), size), "ISO-8859-1")
    return bodies.withColumn("header", header).select(
        "record_id", "archive", "record_no", "url", captured_at().alias("captured_at"), http_status(F.col("header")).alias("status"),
        http_content_type(F.col("header")).alias("content_type"), F.octet_length("body").cast("long").alias("body_bytes"))


def store_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Store an index of captures in order of their URLs.

    Each file then holds a narrow range of URLs, so a lookup by URL opens only
    the files and row groups whose statistics admit it.  The ranges are cut by
    time and record as well, which spreads a URL that was captured very often.
    """
    captures.write.parquet(f"{folder}/unsorted")  # payloads are read once, not again to find the ranges
    captures.sparkSession.read.parquet(f"{folder}/unsorted").repartitionByRange("url", "captured_at", "record_id") \
        .sortWithinPartitions("url", "captured_at", "record_id").write.parquet(f"{folder}/captures")
    return captures.sparkSession.read.parquet(f"{folder}/captures")


def page_versions(captures: DataFrame, folder: str) -> DataFrame:
    """The versions of each page's text from captures (record_id, url, captured_at, text).

    A capture whose text differs from the one just before begins a version.
    Only digests are put in order; a version's text is fetched at the end.
    """
    captures.filter("url <> '' and captured_at is not null").withColumn("digest", F.unhex(F.sha2("text", 256))).write.parquet(f"{folder}/texts")
    texts = captures.sparkSession.read.parquet(f"{folder}/texts")
    ordered = Window.partitionBy("url").orderBy("captured_at", "record_id")
    new = F.coalesce(F.col("digest") != F.lag("digest").over(ordered), F.lit(True))
    versions = texts.select("url", "captured_at", "record_id", new.alias("new")) \
        .withColumn("version", F.sum(F.col("new").cast("long")).over(ordered)).groupBy("url", "version").agg(
            F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"), F.count("*").alias("captures"),
            F.min(F.struct("captured_at", "record_id"))["record_id"].alias("record_id"))
    return versions.join(texts.select("record_id", "text"), "record_id").select(
        "url", "version", "text", "first_seen", "last_seen", "captures")


# ------------------------------------------------------------------ queries

def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture by URL, time, HTTP status and content type."""
    return store_captures(index_captures(read_table(spark, folder, "warc_records")), fresh_dir(spark, "captures"))


def page_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each page's visible text changed from its first capture to its latest."""
    rules = load_rule_set(read_table(spark, folder, "cleaning_rules"), "default")
    pages = classified_responses(read_table(spark, folder, "warc_records")).filter("reason is null").select(
        "record_id", "url", captured_at().alias("captured_at"), raw_cleaned_text(F.col("html"), rules).alias("text"))
    return page_versions(non_blank_text(pages), fresh_dir(spark, "page-history"))
