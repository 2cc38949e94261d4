"""Reference SQL of the queries whose result plain SQL can state.

Each statement is a constant beside its query's code, in DuckDB's dialect,
over the input tables registered as views under their names.  Queries that
need an HTML5 parser, byte-level searches in payloads or a model have none;
they are checked by hand-built cases, round trips and properties instead.
"""

from newsmill.plans import ingest, labels, markup, warc

ORACLE_SQL = {
    "read_manifest": ingest.READ_MANIFEST_SQL,
    "validate_paths": ingest.VALIDATE_PATHS_SQL,
    "output_names": ingest.OUTPUT_NAMES_SQL,
    "read_ledger": ingest.READ_LEDGER_SQL,
    "pending_archives": ingest.PENDING_ARCHIVES_SQL,
    "plan_downloads": ingest.PLAN_DOWNLOADS_SQL,
    "fetch_archives": ingest.FETCH_ARCHIVES_SQL,
    "resume_ingest": ingest.RESUME_INGEST_SQL,
    "mark_completed": ingest.MARK_COMPLETED_SQL,
    "ingest_report": ingest.INGEST_REPORT_SQL,
    "read_warc": warc.READ_WARC_SQL,
    "responses": warc.RESPONSES_SQL,
    "http_body": warc.HTTP_BODY_SQL,
    "warc_headers": warc.WARC_HEADERS_SQL,
    "late_records": warc.LATE_RECORDS_SQL,
    "write_corpus": ingest.WRITE_CORPUS_SQL,
    "split_rejects": warc.SPLIT_REJECTS_SQL,
    "archive_stats": warc.ARCHIVE_STATS_SQL,
    "reject_counts": labels.REJECT_COUNTS_SQL,
    "validate_rules": markup.VALIDATE_RULES_SQL,
    "pages_clean_text": markup.PAGES_CLEAN_TEXT_SQL,
    "read_wrc": labels.READ_WRC_SQL,
    "wrc_rejects": labels.WRC_REJECTS_SQL,
    "head_records": labels.HEAD_RECORDS_SQL,
    "latest_replies": labels.LATEST_REPLIES_SQL,
    "parse_labels": labels.PARSE_LABELS_SQL,
    "guard_batches": labels.GUARD_BATCHES_SQL,
    "article_pages": labels.ARTICLE_PAGES_SQL,
    "write_labeled": labels.WRITE_LABELED_SQL,
    "label_counts": labels.LABEL_COUNTS_SQL,
}
