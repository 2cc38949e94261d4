"""Column expressions over WARC records: header maps and declared lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsmill.functions.text import UNICODE_WS, trim_unicode

def header_entries(header_lines: str = "header_lines") -> Column:
    """Header lines to an array of (k, v) in line order.

    Lines without ':' are ignored (so is the 'WARC/1.0' line).  Other lines
    split at their first ':'; key and value are trimmed of Unicode
    White_Space and the value keeps later colons.  Keys are case-sensitive.
    """
    with_colon = F.filter(F.col(header_lines), lambda line: F.instr(line, ":") > 0)
    return F.transform(
        with_colon,
        lambda line: F.struct(
            trim_unicode(F.substring_index(line, ":", 1)).alias("k"),
            trim_unicode(F.substr(line, F.instr(line, ":") + 1)).alias("v"),
        ),
    )


def entries_to_map(entries: str) -> Column:
    """(k, v) entries to a map: a repeated key keeps its first position and
    the value of its last entry."""
    e = F.col(entries)
    firsts = F.filter(e, lambda x, i: F.size(F.filter(e, lambda y, j: (j < i) & (y["k"] == x["k"]))) == 0)
    return F.map_from_entries(
        F.transform(
            firsts,
            lambda x: F.struct(
                x["k"].alias("k"),
                F.element_at(F.filter(e, lambda y: y["k"] == x["k"]), -1)["v"].alias("v"),
            ),
        )
    )


def with_headers(df, header_lines: str = "header_lines", out: str = "headers"):
    """Add the header map of each record as column ``out``."""
    return df.withColumn("__entries", header_entries(header_lines)).withColumn(
        out, entries_to_map("__entries")
    ).drop("__entries")


_LINE_WS = UNICODE_WS.replace("\\n", "")


def header_value(key: str, header_lines: str = "header_lines") -> Column:
    """The trimmed value of the last header line whose trimmed key is
    ``key`` ('' when no line has it), without building the whole map.

    The lines are joined in reverse order, so the first regex match is the
    last such line; the key is everything before a line's first ':'.
    """
    block = F.concat_ws("\n", F.reverse(F.col(header_lines)))
    pattern = f"(?dm)^[{_LINE_WS}]*\\Q{key}\\E[{_LINE_WS}]*:([^\\n]*)$"
    return trim_unicode(F.regexp_extract(block, pattern, 1))


def header(headers: Column, key: str) -> Column:
    """One header value, null when absent."""
    return F.try_element_at(headers, F.lit(key))


def declared_length_is_digits(value: Column) -> Column:
    """A declared length is usable only if it is all ASCII digits."""
    return F.coalesce(value.rlike("^[0-9]+$"), F.lit(False))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "^0+(?=.)", "")


def declared_exceeds(value: Column, actual: Column) -> Column:
    """For an all-digit declared length: is it larger than ``actual``?
    Lengths too long for a bigint are larger than any payload."""
    digits = _digits(value)
    return F.when(F.length(digits) > 18, F.lit(True)).otherwise(digits.try_cast("bigint") > actual)


def declared_equals(value: Column, actual: Column) -> Column:
    """For an all-digit declared length: does it equal ``actual``?"""
    digits = _digits(value)
    return (F.length(digits) <= 18) & (digits.try_cast("bigint") == actual)


def captured_at(header_lines: str = "header_lines") -> Column:
    """The WARC-Date, such as 2025-03-09T20:26:56Z with or without a fraction;
    null when it is absent or malformed."""
    date = header_value("WARC-Date", header_lines)
    return F.when(date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"), F.try_to_timestamp(date))
