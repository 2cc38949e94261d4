"""Labelling jobs: model replies, labels, labelled output and its counts.

Every job here is keyed by (wrc_file, record_no), which is unique per
record, so joins on it spread evenly however many records one file or host
holds.  "Latest reply per record" is a max over a struct, an aggregate with
map-side partial aggregation rather than a sort of every reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill import sql_parts as _sql
from newsmill.functions.prompts import parse_label
from newsmill.operators.classify import classify
from newsmill.operators.responses import split_rejects
from newsmill.plans.markup import non_blank_text
from newsmill.plans.text import non_empty_text, with_prompts
from newsmill.session import fresh_dir
from newsmill.sinks.corpus import read_or_empty, write_with_rejects
from newsmill.sinks.wrc import wrc_record
from newsmill.sources.tables import read_table
from newsmill.sources.wrc import read_wrc as _read_wrc, with_size_check, wrc_rejects as _wrc_rejects

KEY = ["wrc_file", "record_no"]
REPLY = "reply_id long, wrc_file string, record_no long, batch_no long, replied_at timestamp, answer string, error string"


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply that counts per record: greatest replied_at, ties to the
    greater reply_id.  wrc_file, record_no, reply_id, batch_no, answer, error."""
    latest = F.max(F.struct("replied_at", "reply_id", "batch_no", "answer", "error"))
    return replies.groupBy(*KEY).agg(latest.alias("r")).select(
        *KEY, "r.reply_id", "r.batch_no", "r.answer", "r.error"
    )


def parse_labels(latest: DataFrame) -> DataFrame:
    """wrc_file, record_no, label, error: the label of each latest answer,
    or a null label with the reply's error when the batch failed."""
    return latest.select(
        *KEY,
        parse_label(F.col("answer")).alias("label"),
        F.when(F.col("answer").isNull(), F.col("error")).alias("error"),
    )


def guard_batches(latest: DataFrame) -> DataFrame:
    """Records whose latest reply is a failure: wrc_file, record_no,
    batch_no, error.  They stay in labelled output with a null label."""
    return latest.filter(F.col("error").isNotNull()).select(*KEY, "batch_no", "error")


def labelled_records(good: DataFrame, labels: DataFrame) -> DataFrame:
    """Good WRC records with their label ('failed' for a failed latest reply)
    and the plain-text export record: url, label, byte size, html."""
    label = F.coalesce(F.col("label"), F.lit("failed"))
    return good.join(labels, KEY, "inner").select(
        *KEY, "url", "html", label.alias("label"),
        wrc_record(F.col("url"), F.col("html"), label).alias("record"),
    )


def write_labelled(labelled: DataFrame, out_dir: str) -> None:
    """Store labelled rows partitioned by label, and export the plain text
    records of the stored rows, each followed by a blank line, uncompressed."""
    labelled.write.partitionBy("label").parquet(f"{out_dir}/table")
    stored = labelled.sparkSession.read.schema(labelled.schema).parquet(f"{out_dir}/table")
    stored.select("record").write.option("lineSep", "\n\n").text(f"{out_dir}/text")


# ------------------------------------------------------------------ queries

def _replies(spark, folder):
    return read_table(spark, folder, "model_replies")


def _good(spark, folder):
    return _read_wrc(read_table(spark, folder, "wrc_records"))


def latest_replies_query(spark: SparkSession, folder: str) -> DataFrame:
    """The reply that counts for each record of the reply log."""
    return latest_replies(_replies(spark, folder))


def parse_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's label from its latest reply."""
    return parse_labels(latest_replies(_replies(spark, folder)))


def guard_batches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose batch failed and was not retried successfully."""
    return guard_batches(latest_replies(_replies(spark, folder)))


def article_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Good WRC records whose latest answer says article."""
    labels = parse_labels(latest_replies(_replies(spark, folder))).filter(F.col("label") == "article")
    return _good(spark, folder).join(labels.select(*KEY), KEY, "left_semi").select(*KEY, "url", "html")


def write_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Label good WRC records from the reply log, store them partitioned by
    label with a plain text export, and return the stored rows."""
    labels = parse_labels(latest_replies(_replies(spark, folder)))
    out = fresh_dir(spark, "labelled")
    write_labelled(labelled_records(_good(spark, folder), labels), out)
    return spark.read.parquet(f"{out}/table").select(*KEY, "label", "record")


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pages per WRC file and label, failures included."""
    labels = parse_labels(latest_replies(_replies(spark, folder)))
    return labelled_records(_good(spark, folder), labels).groupBy("wrc_file", "label").agg(
        F.count(F.lit(1)).alias("pages")
    )


def read_wrc(spark: SparkSession, folder: str) -> DataFrame:
    """Good WRC records with url trimmed and size parsed."""
    return _good(spark, folder)


def wrc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """WRC records whose size line is bad or disagrees with the html, stored beside the good ones."""
    checked = with_size_check(read_table(spark, folder, "wrc_records")).select(*KEY, "url", "size", "size_line", "html", "reason")
    return write_with_rejects(checked, fresh_dir(spark, "wrc-records")).select(*KEY, "url", "size_line", "reason")


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per source, file and reason."""
    warc = split_rejects(read_table(spark, folder, "warc_records")).select(
        F.lit("warc").alias("source"), F.col("archive").alias("file"), "reason"
    )
    wrc = _wrc_rejects(read_table(spark, folder, "wrc_records")).select(
        F.lit("wrc").alias("source"), F.col("wrc_file").alias("file"), "reason"
    )
    return warc.unionByName(wrc).groupBy("source", "file", "reason").agg(F.count(F.lit(1)).alias("records"))


def head_records(good: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` good records with the smallest record_no of each file.

    row_number over (wrc_file ORDER BY record_no) with a filter rn <= n lets
    the optimizer insert a per-partition group limit before the shuffle, so
    a file holding a third of all records sends only n rows per map task.
    """
    w = Window.partitionBy("wrc_file").orderBy("record_no")
    return good.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def head_records_query(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first records of each WRC file."""
    return head_records(_good(spark, folder), n).select(*KEY, "url", "size", "html")


# --------------------------------------------------- jobs that call a model

def classify_pages(spark: SparkSession, folder: str, make_predict_fn, batch_size: int = 4) -> DataFrame:
    """Answers of the model for every prompt: wrc_file, record_no, answer, error."""
    prompts = with_prompts(non_empty_text(_good(spark, folder)))
    return classify(prompts, make_predict_fn, batch_size).select(*KEY, "answer", "error")


def label_pages(pages: DataFrame, make_predict_fn, batch_size: int = 4) -> DataFrame:
    """Text, prompt, model answer and label for pages with an html column.

    When the pages already carry their visible ``text`` (as an ingest run
    stores it) the html is not parsed again.  Rows with empty visible text
    are dropped before the model is called; rows of failed batches keep a
    null label and their error.
    """
    texts = non_blank_text(pages) if "text" in pages.columns else non_empty_text(pages)
    asked = classify(with_prompts(texts), make_predict_fn, batch_size)
    return asked.withColumn("label", parse_label(F.col("answer")))


def validate_news(spark: SparkSession, folder: str, make_predict_fn, batch_size: int = 4,
                  pages: DataFrame | None = None) -> DataFrame:
    """Label good WRC records with the model; store the result partitioned
    by label with a plain-text export, and return the stored rows:
    wrc_file, record_no, url, label, size, html, error."""
    good = pages if pages is not None else _good(spark, folder)
    labelled = label_pages(good, make_predict_fn, batch_size).select(
        *KEY, "url", "label", F.octet_length("html").cast("long").alias("size"), "html", "error"
    )
    out = fresh_dir(spark, "validated")
    # Rows of failed batches have no label; Spark keeps them in its default
    # partition and reads them back with a null label.
    labelled.write.partitionBy("label").parquet(f"{out}/table")
    stored = spark.read.schema(labelled.schema).parquet(f"{out}/table")
    label = F.coalesce(F.col("label"), F.lit("failed"))
    stored.select(wrc_record(F.col("url"), F.col("html"), label)).write.option(
        "lineSep", "\n\n").text(f"{out}/text")
    return stored.select(*KEY, "url", "label", "size", "html", "error")


def wrc_pages_from_files(spark: SparkSession, wrc_folder: str) -> DataFrame:
    """Good records of the WRC files in a folder, framed by their size
    lines and checked as read_wrc checks table rows."""
    from newsmill.sources.wrc import read_wrc_files

    framed = read_wrc_files(spark, wrc_folder).filter(F.col("error").isNull())
    return _read_wrc(framed)


def validate_sample(spark: SparkSession, folder: str, make_predict_fn, n: int = 100,
                    batch_size: int = 4) -> DataFrame:
    """validate_news on the first ``n`` good records of each WRC file."""
    return validate_news(spark, folder, make_predict_fn, batch_size, pages=head_records(_good(spark, folder), n))


def retry_failed_labels(spark: SparkSession, folder: str, make_predict_fn, batch_size: int = 4,
                        log_dir: str | None = None) -> DataFrame:
    """Send the records of failed batches to the model again.

    New replies are appended to a reply log (``log_dir``, a fresh folder by
    default) with a later replied_at and new reply ids, so the latest reply
    per record is the retry.  What an earlier call wrote to the log counts as
    well, so only records that are still failed are sent.  Returns wrc_file,
    record_no, label, error of the records sent.
    """
    log_dir = log_dir or fresh_dir(spark, "replies")
    given = _replies(spark, folder).select(*REPLY.split(" ")[::2])
    replies = given.unionByName(read_or_empty(spark, log_dir, REPLY))
    failed = guard_batches(latest_replies(replies)).select(*KEY)
    todo = non_empty_text(_good(spark, folder).join(failed, KEY, "left_semi"))
    asked = classify(with_prompts(todo), make_predict_fn, batch_size)
    base_id = replies.agg(F.max("reply_id")).first()[0] or 0
    (asked.select(
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("reply_id"), *KEY,
        F.col("batch").alias("batch_no"), F.current_timestamp().alias("replied_at"), "answer", "error",
    ).write.mode("append").parquet(log_dir))
    new = latest_replies(spark.read.parquet(log_dir).join(failed, KEY, "left_semi"))
    return parse_labels(new)


# ------------------------------------------------- reference SQL (DuckDB)

_WRC_CHECKED = f"""
  SELECT wrc_file, record_no, url0 AS url, size_line, s, html,
    CASE WHEN NOT regexp_matches(s, '^[+-]?[0-9]+$') OR (s LIKE '-%' AND ltrim(substr(s, 2), '0') <> '')
           THEN 'bad_size'
         WHEN length(ltrim(ltrim(s, '+-'), '0')) > 18 OR CAST(s AS BIGINT) <> strlen(html)
           THEN 'size_mismatch' END AS reason
  FROM (SELECT *, trim(url, {_sql.UNICODE_SPACE}) AS url0, trim(size_line, {_sql.UNICODE_SPACE}) AS s
        FROM wrc_records)"""

READ_WRC_SQL = f"""
SELECT wrc_file, record_no, url, CAST(s AS BIGINT) AS size, html FROM ({_WRC_CHECKED}) WHERE reason IS NULL"""

WRC_REJECTS_SQL = f"""
SELECT wrc_file, record_no, url, size_line, reason FROM ({_WRC_CHECKED}) WHERE reason IS NOT NULL"""

HEAD_RECORDS_SQL = f"""
SELECT wrc_file, record_no, url, size, html FROM (
  SELECT *, row_number() OVER (PARTITION BY wrc_file ORDER BY record_no) AS rn FROM ({READ_WRC_SQL}))
WHERE rn <= 100"""

LATEST_REPLIES_SQL = """
SELECT wrc_file, record_no, r.reply_id, r.batch_no, r.answer, r.error FROM (
  SELECT wrc_file, record_no,
         arg_max(struct_pack(reply_id := reply_id, batch_no := batch_no, answer := answer, error := error),
                 (replied_at, reply_id)) AS r
  FROM model_replies GROUP BY wrc_file, record_no)"""

PARSE_LABELS_SQL = f"""
SELECT wrc_file, record_no,
  CASE WHEN answer IS NOT NULL THEN coalesce(nullif(regexp_extract(
         lower(string_split(answer, '- unknown' || chr(10) || chr(10) || 'Label:')[-1]),
         '(^|[^\\p{{L}}\\p{{N}}_])(article|error|unknown)([^\\p{{L}}\\p{{N}}_]|$)', 2), ''), 'unknown') END AS label,
  CASE WHEN answer IS NULL THEN error END AS error
FROM ({LATEST_REPLIES_SQL})"""

GUARD_BATCHES_SQL = f"""
SELECT wrc_file, record_no, batch_no, error FROM ({LATEST_REPLIES_SQL}) WHERE error IS NOT NULL"""

ARTICLE_PAGES_SQL = f"""
SELECT w.wrc_file, w.record_no, w.url, w.html
FROM ({READ_WRC_SQL}) w JOIN ({PARSE_LABELS_SQL}) l USING (wrc_file, record_no)
WHERE l.label = 'article'"""

_LABELLED = f"""
SELECT w.wrc_file, w.record_no, coalesce(l.label, 'failed') AS label,
       w.url || chr(10) || coalesce(l.label, 'failed') || chr(10) || CAST(strlen(w.html) AS VARCHAR)
         || chr(10) || w.html AS record
FROM ({READ_WRC_SQL}) w JOIN ({PARSE_LABELS_SQL}) l USING (wrc_file, record_no)"""

WRITE_LABELED_SQL = _LABELLED

LABEL_COUNTS_SQL = f"""
SELECT wrc_file, label, count(*) AS pages FROM ({_LABELLED}) GROUP BY wrc_file, label"""


def _reject_counts_sql() -> str:
    from newsmill.plans.warc import SPLIT_REJECTS_SQL

    return f"""
SELECT 'warc' AS source, archive AS file, reason, count(*) AS records
FROM ({SPLIT_REJECTS_SQL}) GROUP BY archive, reason
UNION ALL
SELECT 'wrc' AS source, wrc_file AS file, reason, count(*) AS records
FROM ({WRC_REJECTS_SQL}) GROUP BY wrc_file, reason"""


REJECT_COUNTS_SQL = _reject_counts_sql()
