"""Each query that has reference SQL returns what DuckDB computes from it."""

import duckdb
import pytest

from conftest import data_dir, plain
from newsmill.oracles import ORACLE_SQL
from newsmill.plans import ingest, labels, markup, warc

QUERIES = {
    "read_manifest": ingest.read_manifest,
    "validate_paths": ingest.validate_paths,
    "output_names": ingest.output_names,
    "read_ledger": ingest.read_ledger,
    "pending_archives": ingest.pending_archives,
    "plan_downloads": ingest.plan_downloads,
    "fetch_archives": ingest.fetch_archives,
    "resume_ingest": ingest.resume_ingest,
    "mark_completed": ingest.mark_completed,
    "ingest_report": ingest.ingest_report,
    "read_warc": warc.read_warc,
    "responses": warc.responses,
    "http_body": warc.http_body,
    "warc_headers": warc.warc_headers,
    "late_records": warc.late_records,
    "write_corpus": ingest.write_corpus,
    "split_rejects": warc.split_rejects,
    "archive_stats": warc.archive_stats,
    "reject_counts": labels.reject_counts,
    "validate_rules": markup.validate_rules,
    "pages_clean_text": markup.pages_clean_text,
    "read_wrc": labels.read_wrc,
    "wrc_rejects": labels.wrc_rejects,
    "head_records": labels.head_records_query,
    "latest_replies": labels.latest_replies_query,
    "parse_labels": labels.parse_labels_query,
    "guard_batches": labels.guard_batches_query,
    "article_pages": labels.article_pages,
    "write_labeled": labels.write_labeled,
    "label_counts": labels.label_counts,
}

TABLES = ["manifest_lines", "ledger_lines", "archive_probes", "warc_records", "wrc_records",
          "model_replies", "cleaning_rules", "documents", "pages"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_sql_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    df = QUERIES[name](spark, folder)
    got = sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)
    con = duck(folder)
    cur = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(plain(v) for v in r) for r in cur.fetchall()), key=repr)
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want
