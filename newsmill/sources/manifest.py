"""Archive listings and the completion ledger.

A month's listing names its archives one per line; the ledger names the
output files of archives already finished.  Both are small next to the
archives themselves (one row per archive), and every function here keeps
them as DataFrames so they join with the record table on the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A news archive file name: 'CC-NEWS-' + 4-digit year + 2-digit month +
# 8 more digits + '-' + 5-digit serial + '.warc.gz', anywhere in the path.
ARCHIVE_NAME = r"CC-NEWS-([0-9]{4})([0-9]{2})[0-9]{8}-[0-9]{5}\.warc\.gz"
LINE_SPACE = r"\A[ \t\r\n]+|[ \t\r\n]+\z"


def trim_line(c: Column) -> Column:
    """Trim space, tab, CR and LF at both ends of a raw line."""
    return F.regexp_replace(c, LINE_SPACE, "")


def listing_year(listing: Column) -> Column:
    return F.split_part(listing, F.lit("/"), F.lit(1)).try_cast("int")


def listing_month(listing: Column) -> Column:
    return F.split_part(listing, F.lit("/"), F.lit(2)).try_cast("int")


def manifest_entries(manifest_lines: DataFrame) -> DataFrame:
    """Non-blank trimmed lines of every listing: line_id, listing, line_no, path."""
    return (
        manifest_lines.select("line_id", "listing", "line_no", trim_line(F.col("line")).alias("path"))
        .filter(F.col("path") != "")
    )


def read_manifest(manifest_lines: DataFrame, listing: str) -> DataFrame:
    """One month's listing: line_no, path, year, month (year and month from
    the listing).  Paths are not validated here."""
    return (
        manifest_entries(manifest_lines.filter(F.col("listing") == listing))
        .select("line_no", "path", listing_year(F.col("listing")).alias("year"),
                listing_month(F.col("listing")).alias("month"))
    )


def is_archive_path(path: Column) -> Column:
    return path.rlike(ARCHIVE_NAME)


def validate_paths(manifest_lines: DataFrame) -> DataFrame:
    """Lines naming a news archive, over all listings: line_id, listing,
    path, year, month (year and month from the archive name)."""
    return (
        manifest_entries(manifest_lines)
        .filter(is_archive_path(F.col("path")))
        .select(
            "line_id", "listing", "path",
            F.regexp_extract("path", ARCHIVE_NAME, 1).cast("int").alias("year"),
            F.regexp_extract("path", ARCHIVE_NAME, 2).cast("int").alias("month"),
        )
    )


def output_name(path: Column) -> Column:
    """Base name with its first '.warc.gz' turned into '.wrc.gz'; the output
    file name and the ledger key of an archive."""
    base = F.substring_index(path, "/", -1)
    return F.regexp_replace(base, r"^(.*?)\.warc\.gz", "$1.wrc.gz")


def output_names(manifest_lines: DataFrame) -> DataFrame:
    """line_id, path, output_name of every valid listed archive."""
    return validate_paths(manifest_lines).select("line_id", "path", output_name(F.col("path")).alias("output_name"))


def ledger_entries(ledger_lines: DataFrame) -> DataFrame:
    """listing, output_name of every non-blank ledger line."""
    return (
        ledger_lines.select("listing", trim_line(F.col("line")).alias("output_name"))
        .filter(F.col("output_name") != "")
    )


def read_ledger(ledger_lines: DataFrame, listing: str) -> DataFrame:
    """Output names completed for one listing; repeated lines repeat."""
    return ledger_entries(ledger_lines.filter(F.col("listing") == listing)).select("output_name")


def read_listing_file(spark, uri: str, listing: str) -> DataFrame:
    """Raw lines of one month's listing file (gzip text such as
    ``.../CC-NEWS/2025/03/warc.paths.gz``, decompressed by Spark) in the
    shape of the manifest_lines table: line_id, listing, line_no, line.

    A gzip file is read by one task, so line_no is the line's position.
    """
    lines = spark.read.text(uri).withColumnRenamed("value", "line")
    ids = F.monotonically_increasing_id()
    return lines.select(ids.alias("line_id"), F.lit(listing).alias("listing"), ids.alias("line_no"), "line")


def read_ledger_file(spark, uri: str, listing: str) -> DataFrame:
    """A plain-text completion ledger (one output name per line) in the shape
    of the ledger_lines table: listing, line.  A missing file means nothing
    is complete yet and gives no rows."""
    from pyspark.sql import types as T
    from pyspark.sql.utils import AnalysisException

    try:
        lines = spark.read.text(uri)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([T.StructField("listing", T.StringType()),
                                                       T.StructField("line", T.StringType())]))
    return lines.select(F.lit(listing).alias("listing"), F.col("value").alias("line"))
