"""WRC export and its round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.session import fresh_dir
from newsmill.sinks.even import export_even_files as even_files
from newsmill.sinks.wrc import export_files, record_positions, wrc_record
from newsmill.sources.tables import read_table
from newsmill.sources.wrc import read_wrc, read_wrc_files, with_size_check


def export_wrc_files(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write good WRC rows back as one gzip WRC file per wrc_file, records in
    record_no order; returns wrc_file, record_no of every written record."""
    record = wrc_record(F.col("url"), F.col("html"))
    written = export_files(pages.withColumn("__record", record), "wrc_file", F.col("wrc_file"),
                           F.col("__record"), out_dir)
    return written.select(F.col("file").alias("wrc_file"), "record_no")


def write_wrc(spark: SparkSession, folder: str) -> DataFrame:
    """Export the good WRC records as gzip WRC files and list each written
    record's text (without its closing blank line)."""
    good = read_wrc(read_table(spark, folder, "wrc_records"))
    out = fresh_dir(spark, "wrc-export")
    written = export_wrc_files(good, f"{out}/files")
    return written.join(
        good.select("wrc_file", "record_no", wrc_record(F.col("url"), F.col("html")).alias("record")),
        ["wrc_file", "record_no"],
    )


def export_even_files(spark: SparkSession, folder: str, file_bytes: int = 1_000_000) -> DataFrame:
    """Export the good WRC records as files of about equal size, and say where each record lies."""
    good = with_size_check(read_table(spark, folder, "wrc_records")).filter("reason is null")
    return even_files(good, ["wrc_file", "record_no", "wrc_record_id"], fresh_dir(spark, "even-export"), file_bytes) \
        .select("wrc_record_id", "file_no", "start", "bytes")


def wrc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the good WRC records as gzip WRC files, then read the files back
    framing each record by its size line.

    Each record read back is keyed by its file and its position there; the
    export report maps that position to the record's record_no, so the
    result lines up with the good records row for row.
    """
    good = read_wrc(read_table(spark, folder, "wrc_records"))
    out = fresh_dir(spark, "wrc-round-trip")
    report = export_files(good.withColumn("__record", wrc_record(F.col("url"), F.col("html"))),
                          "wrc_file", F.col("wrc_file"), F.col("__record"), f"{out}/files")
    positions = record_positions(report).withColumnRenamed("file", "wrc_file")
    back = read_wrc_files(spark, f"{out}/files").withColumnRenamed("record_no", "position")
    return back.join(positions, ["wrc_file", "position"], "left").select(
        "wrc_file", "record_no", "url", F.trim(F.col("size_line")).try_cast("long").alias("size"), "html"
    )
