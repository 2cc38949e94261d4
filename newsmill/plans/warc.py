"""Record-level jobs over the archive record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import sql_parts as _sql
from newsmill.operators import responses as R
from newsmill.session import fresh_dir
from newsmill.sinks.corpus import write_with_rejects
from newsmill.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warc_records")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with header lines, payload and its length verdict."""
    return R.read_warc(_records(spark, folder))


def warc_headers(spark: SparkSession, folder: str) -> DataFrame:
    """record_id and the header map of every record."""
    return R.warc_headers(_records(spark, folder).select("record_id", "header_lines")).select(
        "record_id", "headers"
    )


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response records with target URL and payload."""
    return R.responses(_records(spark, folder)).select("record_id", "archive", "record_no", "url", "payload")


def duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive, the responses that repeat the URL and payload of an earlier
    one, and their bytes, to size re-crawls.

    Only a hash of each payload is shuffled.  The first of equal responses is
    found by a minimum, so a response repeated very often stays one row a task.
    """
    records = _records(spark, folder)
    seen = R.responses(records).select(
        "archive", "record_no", "record_id", F.coalesce("url", F.lit("")).alias("url"),
        F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("bytes"))
    first = seen.groupBy("url", "digest", "bytes").agg(F.min(F.struct("archive", "record_no", "record_id")).alias("first"))
    rows = (records.select("archive", *(F.lit(0).cast("long").alias(c) for c in ("n", "new", "total", "new_bytes"))).distinct()
            .union(seen.select("archive", F.lit(1), F.lit(0), "bytes", F.lit(0)))
            .union(first.select("first.archive", F.lit(0), F.lit(1), F.lit(0), "bytes")))
    return rows.groupBy("archive").agg(
        F.sum("n").alias("responses"), (F.sum("n") - F.sum("new")).alias("repeats"),
        (F.sum("total") - F.sum("new_bytes")).alias("repeat_bytes"))


def http_body(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP bodies of responses, flagging payloads without a header end."""
    return R.http_body(_records(spark, folder))


def repair_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies decoded as UTF-8 with ill-formed bytes replaced."""
    return R.repair_utf8_bodies(_records(spark, folder))


def response_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every good response as a page with its decoded HTML."""
    return R.response_pages(_records(spark, folder))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot become pages, with the reason, stored beside the pages."""
    columns = ["record_id", "archive", "record_no", "url", "reason"]
    outcomes = R.classified_responses(_records(spark, folder)).select(*columns, "html")
    return write_with_rejects(outcomes, fresh_dir(spark, "responses")).select(*columns)


def archive_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Record, response, page and reject counts per archive, and whether
    the archive was read completely."""
    return R.archive_stats(_records(spark, folder))


# Scheme, optional user info, then the host of an absolute URL.
URL_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
# The archive's own time is in its file name: CC-NEWS-<yyyyMMddHHmmss>-<serial>.
ARCHIVE_TIME = r"CC-NEWS-([0-9]{14})-"


def host_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per target host: responses, pages, rejects and page bytes.

    A monthly crawl is dominated by a few hosts; this shows how much.  The
    counts are one aggregation with map-side partial aggregation, so a host
    holding a large share of all records costs one partial row per input
    partition in the shuffle, not a third of the data in one task.
    """
    outcomes = R.record_outcomes(_records(spark, folder)).filter(F.col("kind") != "other")
    host = F.lower(F.regexp_extract("url", URL_HOST, 1))
    return outcomes.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("kind") == "page").alias("pages"),
        F.count_if(F.col("kind") == "reject").alias("rejected"),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("page_bytes"),
    )


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: responses, how many carry a WARC-Date before the
    archive's own time (fetched earlier than the archive was opened), and
    the largest such lag in hours."""
    from newsmill.functions.warc import header_value

    records = _records(spark, folder).filter(R.is_response())
    opened = F.try_to_timestamp(F.regexp_extract("archive", ARCHIVE_TIME, 1), F.lit("yyyyMMddHHmmss"))
    dated = F.try_to_timestamp(header_value("WARC-Date"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    lag = (F.unix_timestamp(opened) - F.unix_timestamp(dated)) / 3600.0
    flagged = records.select("archive", lag.alias("lag"))
    return flagged.groupBy("archive").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("lag") > 0).alias("late"),
        F.max(F.when(F.col("lag") > 0, F.col("lag"))).alias("max_lag_hours"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

_CL = _sql.header_value("Content-Length")

READ_WARC_SQL = f"""
SELECT archive, record_no, header_lines, payload,
  CASE WHEN regexp_matches(cl, '^[0-9]+$') AND length(ltrim(cl, '0')) <= 18
            AND TRY_CAST(cl AS BIGINT) = octet_length(payload) THEN NULL
       WHEN regexp_matches(cl, '^[0-9]+$')
            AND (length(ltrim(cl, '0')) > 18 OR TRY_CAST(cl AS BIGINT) > octet_length(payload)) THEN 'short_payload'
       ELSE 'bad_length' END AS error
FROM (SELECT *, {_CL} AS cl FROM warc_records)"""

RESPONSES_SQL = f"""
SELECT record_id, archive, record_no, coalesce({_sql.header_value("WARC-Target-URI")}, '') AS url, payload
FROM warc_records
WHERE {_sql.header_value("WARC-Type")} = 'response'"""

# Byte offsets of the first CRLFCRLF and LFLF: the payload's hex form is
# searched at even positions only, so each match starts on a byte.
_RESPONSE_SIDE = f"""
  SELECT *,
    CASE WHEN crlf IS NOT NULL AND (lf IS NULL OR crlf < lf) THEN crlf + 4
         WHEN lf IS NOT NULL THEN lf + 2 END AS body_start
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(hx, '^(?:..)*?0D0A0D0A')
           THEN length(regexp_extract(hx, '^((?:..)*?)0D0A0D0A', 1)) // 2 END AS crlf,
      CASE WHEN regexp_matches(hx, '^(?:..)*?0A0A')
           THEN length(regexp_extract(hx, '^((?:..)*?)0A0A', 1)) // 2 END AS lf
    FROM (SELECT *, hex(payload) AS hx, {_CL} AS cl,
                 coalesce({_sql.header_value("WARC-Target-URI")}, '') AS url,
                 {_sql.header_value("WARC-Type")} = 'response' AS is_response
          FROM warc_records))"""

_CLASSIFIED = f"""
  SELECT *,
    CASE WHEN NOT is_response THEN NULL
         WHEN regexp_matches(cl, '^[0-9]+$') AND length(ltrim(cl, '0')) <= 18
              AND TRY_CAST(cl AS BIGINT) = octet_length(payload) THEN
           CASE WHEN body_start IS NULL THEN 'no_header_end' END
         WHEN regexp_matches(cl, '^[0-9]+$')
              AND (length(ltrim(cl, '0')) > 18 OR TRY_CAST(cl AS BIGINT) > octet_length(payload)) THEN 'short_payload'
         ELSE 'bad_length' END AS reason,
    coalesce(regexp_matches(cl, '^[0-9]+$')
             AND (length(ltrim(cl, '0')) > 18 OR TRY_CAST(cl AS BIGINT) > octet_length(payload)), false) AS cut
  FROM ({_RESPONSE_SIDE})"""

HTTP_BODY_SQL = f"""
SELECT record_id,
       CASE WHEN body_start IS NOT NULL THEN unhex(substr(hx, 2 * body_start + 1)) END AS body,
       CASE WHEN body_start IS NULL THEN 'no_header_end' END AS error
FROM ({_RESPONSE_SIDE}) WHERE is_response"""

SPLIT_REJECTS_SQL = f"""
SELECT record_id, archive, record_no, url, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL"""

ARCHIVE_STATS_SQL = f"""
SELECT archive, count(*) AS records,
       count(*) FILTER (WHERE is_response) AS responses,
       count(*) FILTER (WHERE is_response AND reason IS NULL) AS pages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       NOT bool_or(cut) AS complete
FROM ({_CLASSIFIED}) GROUP BY archive"""

WARC_HEADERS_SQL = f"""
SELECT record_id, map_from_entries(list_transform(
         list_filter(entries, lambda e, i: list_position(list_transform(entries, lambda x: x.k), e.k) = i),
         lambda e: {{'key': e.k, 'value': list_filter(entries, lambda x: x.k = e.k)[-1].v}})) AS headers
FROM (SELECT record_id, list_transform(list_filter(header_lines, lambda l: strpos(l, ':') > 0),
        lambda l: {{'k': trim(split_part(l, ':', 1), {_sql.UNICODE_SPACE}),
                    'v': trim(substr(l, strpos(l, ':') + 1), {_sql.UNICODE_SPACE})}}) AS entries
      FROM warc_records)"""

LATE_RECORDS_SQL = f"""
SELECT archive, count(*) AS responses, count(*) FILTER (WHERE lag > 0) AS late,
       max(lag) FILTER (WHERE lag > 0) AS max_lag_hours
FROM (SELECT archive,
        (epoch(try_strptime(regexp_extract(archive, '{ARCHIVE_TIME}', 1), '%Y%m%d%H%M%S'))
         - epoch(try_strptime({_sql.header_value("WARC-Date")}, '%Y-%m-%dT%H:%M:%SZ'))) / 3600.0 AS lag
      FROM warc_records WHERE {_sql.header_value("WARC-Type")} = 'response')
GROUP BY archive"""
