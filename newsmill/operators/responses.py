"""From framed archive records to pages: headers, length checks, HTTP bodies.

Every step is a narrow projection or filter over the record table, so the
whole chain from records to decoded pages is one stage with no shuffle;
payload bytes never cross the network.  Reject routing uses a single
``error`` column: the good rows and the rejects are two filters of the
same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.text import needs_utf8_repair, repair_utf8
from newsmill.functions.warc import (
    declared_equals,
    declared_exceeds,
    declared_length_is_digits,
    header_value,
    with_headers,
)

CRLFCRLF = "\r\n\r\n"
LFLF = "\n\n"


def warc_headers(records: DataFrame) -> DataFrame:
    """Add the header map ``headers`` built from ``header_lines``."""
    return with_headers(records)


def length_error(size: Column | None = None):
    """'short_payload' when the all-digit Content-Length exceeds the payload
    (the archive was cut inside this record), 'bad_length' when it is
    missing, not all digits or smaller, else null.  ``size`` gives the
    payload's bytes where the payload itself is not at hand."""
    cl = header_value("Content-Length")
    size = F.octet_length("payload") if size is None else size
    digits = declared_length_is_digits(cl)
    return (
        F.when(digits & declared_equals(cl, size), F.lit(None).cast("string"))
        .when(digits & declared_exceeds(cl, size), F.lit("short_payload"))
        .otherwise(F.lit("bad_length"))
    )


def cut_short():
    """True when the record declares more payload bytes than it holds."""
    cl = header_value("Content-Length")
    return declared_length_is_digits(cl) & declared_exceeds(cl, F.octet_length("payload"))


def read_warc(records: DataFrame) -> DataFrame:
    """Framed records with a length verdict: archive, record_no,
    header_lines, payload, error.  All record types are kept."""
    return records.select(
        "archive", "record_no", "header_lines", "payload", length_error().alias("error")
    )


def is_response():
    """WARC-Type (last such line, trimmed) is exactly 'response'."""
    return header_value("WARC-Type") == "response"


def responses(records: DataFrame) -> DataFrame:
    """Response records (WARC-Type exactly 'response') with their target URL
    ('' when absent) and payload."""
    return records.filter(is_response()).withColumn("url", header_value("WARC-Target-URI"))


def with_http_body(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``body`` (bytes after the HTTP header) and ``body_error``.

    The header ends at whichever of CRLFCRLF or LFLF starts first; the body
    starts right after that separator's own length.  Without either, body
    is null and body_error is 'no_header_end'.  Byte offsets are found on
    the Latin-1 reading of the payload, where one byte is one character.
    """
    crlf, lf = F.col("__crlf"), F.col("__lf")
    use_crlf = (crlf > 0) & ((lf == 0) | (crlf < lf))
    start = F.when(use_crlf, crlf + 4).when(lf > 0, lf + 2)
    return (
        df.withColumn("__latin", F.decode(F.col(payload), "ISO-8859-1"))
        .withColumn("__crlf", F.locate(CRLFCRLF, F.col("__latin")))
        .withColumn("__lf", F.locate(LFLF, F.col("__latin")))
        .withColumn("__start", start)
        .withColumn(
            "body",
            F.when(F.col("__start").isNotNull(), F.expr(f"substr({payload}, __start)")),
        )
        .withColumn("body_error", F.when(F.col("__start").isNull(), F.lit("no_header_end")))
        .drop("__latin", "__crlf", "__lf", "__start")
    )


def http_body(records: DataFrame) -> DataFrame:
    """record_id, body, error for every response record."""
    return with_http_body(responses(records)).select(
        "record_id", "body", F.col("body_error").alias("error")
    )


def with_decoded_html(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``html`` (body as UTF-8, ill-formed parts replaced by U+FFFD) and
    ``repaired`` (a replacement happened).  Declared charsets are ignored."""
    return df.withColumn("html", repair_utf8(F.col(body))).withColumn(
        "repaired", needs_utf8_repair(F.col(body))
    )


def repair_utf8_bodies(records: DataFrame) -> DataFrame:
    """record_id, html, repaired for every response with a body."""
    bodies = with_http_body(responses(records)).filter(F.col("body").isNotNull())
    return with_decoded_html(bodies).select("record_id", "html", "repaired")


def classified_responses(records: DataFrame) -> DataFrame:
    """Every response with its reject ``reason`` (null for a good page) and,
    for good pages, the decoded ``html``.

    Checks in order: 'bad_length', 'short_payload', 'no_header_end'.
    """
    resp = with_http_body(responses(records)).withColumn("__len_error", length_error())
    reason = F.coalesce(F.col("__len_error"), F.col("body_error"))
    return (
        resp.withColumn("reason", reason)
        .withColumn("html", F.when(F.col("reason").isNull(), repair_utf8(F.col("body"))))
        .drop("__len_error", "body_error")
    )


def response_pages(records: DataFrame) -> DataFrame:
    """Good responses as pages: record_id, archive, record_no, url, html."""
    return (
        classified_responses(records)
        .filter(F.col("reason").isNull())
        .select("record_id", "archive", "record_no", "url", "html")
    )


def split_rejects(records: DataFrame) -> DataFrame:
    """Responses that cannot become pages: record_id, archive, record_no,
    url, reason."""
    return (
        classified_responses(records)
        .filter(F.col("reason").isNotNull())
        .select("record_id", "archive", "record_no", "url", "reason")
    )


def record_outcomes(records: DataFrame) -> DataFrame:
    """Every record once, with what became of it: archive, record_no,
    record_id, kind ('page', 'reject' or 'other' for non-responses), url,
    reason (rejects only), html (decoded body, pages only) and cut_short
    (the record declares more payload bytes than it holds, or is a damaged
    stretch of its file, which is a reject).

    One pass over the payloads yields pages, rejects and the per-record
    flags that archive counts and completeness are computed from.
    """
    flagged = with_http_body(records)
    response, error = is_response(), length_error()
    cut = F.coalesce(cut_short(), F.lit(False))
    if "error" in records.columns:
        # Records framed from files carry the reader's verdict.  A length that
        # is no number spoils its own record only; other errors lose content.
        cut = cut | (F.coalesce("error", F.lit("bad_length")) != "bad_length")
        response, error = response | F.col("header_lines").isNull(), F.coalesce("error", error)
    reason = F.when(response, F.coalesce(error, F.col("body_error")))
    kind = F.when(~response, F.lit("other")).when(reason.isNull(), F.lit("page")).otherwise(F.lit("reject"))
    return flagged.select(
        "archive", "record_no", "record_id",
        kind.alias("kind"),
        F.when(response, header_value("WARC-Target-URI")).alias("url"),
        reason.alias("reason"),
        F.when(kind == "page", repair_utf8(F.col("body"))).alias("html"),
        cut.alias("cut_short"),
    )


def stats_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per archive: records, responses, pages, rejected, complete, from
    record_outcomes rows (only their small columns are read)."""
    return outcomes.groupBy("archive").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") != "other").alias("responses"),
        F.count_if(F.col("kind") == "page").alias("pages"),
        F.count_if(F.col("kind") == "reject").alias("rejected"),
        (~F.bool_or(F.col("cut_short"))).alias("complete"),
    )


def archive_stats(records: DataFrame) -> DataFrame:
    """Per archive: records, responses, pages, rejected and complete.

    One hash aggregation with map-side partial aggregation, so a large
    archive costs one partial row per input partition in the shuffle.
    """
    return stats_from_outcomes(record_outcomes(records.select("archive", "record_no", "record_id",
                                                                 "header_lines", "payload")))
