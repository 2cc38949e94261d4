"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the queries."""

from newsmill.functions.text import UNICODE_WS_CHARS

# Characters to trim: space, tab, CR and LF, as a DuckDB expression.
LINE_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
# Unicode White_Space as a DuckDB expression.
UNICODE_SPACE = " || ".join(f"chr({ord(c)})" for c in UNICODE_WS_CHARS)
ARCHIVE_NAME = r"CC-NEWS-([0-9]{4})([0-9]{2})[0-9]{8}-[0-9]{5}\.warc\.gz"


def header_value(key: str, lines: str = "header_lines") -> str:
    """DuckDB expression: the trimmed value of the last header line whose
    trimmed key is ``key``."""
    return (
        f"(list_filter(list_transform(list_filter({lines}, lambda l: strpos(l, ':') > 0), "
        f"lambda l: {{'k': trim(split_part(l, ':', 1), {UNICODE_SPACE}), "
        f"'v': trim(substr(l, strpos(l, ':') + 1), {UNICODE_SPACE})}}), lambda e: e.k = '{key}')[-1]).v"
    )


def valid_paths_cte() -> str:
    return f"""valid AS (
  SELECT line_id, listing, path,
         CAST(regexp_extract(path, '{ARCHIVE_NAME}', 1) AS INTEGER) AS year,
         CAST(regexp_extract(path, '{ARCHIVE_NAME}', 2) AS INTEGER) AS month,
         regexp_replace(regexp_extract(path, '[^/]*$'), '^(.*?)\\.warc\\.gz', '\\1.wrc.gz') AS output_name
  FROM (SELECT line_id, listing, trim(line, {LINE_SPACE}) AS path FROM manifest_lines)
  WHERE regexp_matches(path, '{ARCHIVE_NAME}'))"""


def ledger_cte() -> str:
    return f"""ledger AS (
  SELECT listing, output_name
  FROM (SELECT listing, trim(line, {LINE_SPACE}) AS output_name FROM ledger_lines)
  WHERE output_name <> '')"""


def latest_probe_cte() -> str:
    return """latest AS (
  SELECT path, arg_max(struct_pack(http_status := http_status, content_length := content_length,
                                   staged_length := staged_length), (probed_at, probe_id)) AS p
  FROM archive_probes GROUP BY path)"""


def cut_short_cte() -> str:
    cl = header_value("Content-Length")
    return f"""cut AS (
  SELECT DISTINCT archive FROM (SELECT archive, {cl} AS cl, octet_length(payload) AS n FROM warc_records)
  WHERE regexp_matches(cl, '^[0-9]+$')
    AND (length(ltrim(cl, '0')) > 18 OR TRY_CAST(cl AS BIGINT) > n))"""


def states_cte() -> str:
    return f"""{valid_paths_cte()},
{ledger_cte()},
{latest_probe_cte()},
{cut_short_cte()},
listed AS (SELECT DISTINCT listing, path AS archive, output_name FROM valid),
states AS (
  SELECT l.listing, l.archive, l.output_name,
    CASE WHEN EXISTS (SELECT 1 FROM ledger d WHERE d.listing = l.listing AND d.output_name = l.output_name)
           THEN 'done'
         WHEN NOT coalesce(p.p.http_status = 200 AND p.p.content_length > 0, false) THEN 'fetch_failed'
         WHEN l.archive IN (SELECT archive FROM cut) THEN 'incomplete'
         ELSE 'ingested' END AS state
  FROM listed l LEFT JOIN latest p ON p.path = l.archive)"""
