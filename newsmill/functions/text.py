"""Column expressions for white space, byte lengths and UTF-8 handling.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.  Spark's own ``trim`` strips
only spaces and Java's ``\\s`` lacks NBSP, so the character classes are
spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, LF, VT, FF, CR, space, NEL, NBSP, OGHAM SPACE MARK,
# U+2000..U+200A, LINE SEPARATOR, PARAGRAPH SEPARATOR, NNBSP, MMSP, IDEOGRAPHIC SPACE.
UNICODE_WS_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
UNICODE_WS = "\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
# The white space HTML markup collapses: tab, LF, FF, CR and space.
MARKUP_WS = "\\t\\n\\f\\r "


def byte_length(c: Column) -> Column:
    """Length in UTF-8 bytes (never characters)."""
    return F.octet_length(c)


def trim_unicode(c: Column) -> Column:
    """Trim Unicode White_Space at both ends."""
    return F.btrim(c, F.lit(UNICODE_WS_CHARS))


def normalize_text(c: Column) -> Column:
    """Split on Unicode White_Space, drop empty pieces, join with one space.

    U+001C..U+001F and zero-width characters are not white space and stay.
    Null stays null; applying it twice changes nothing.
    """
    spaced = F.translate(c, UNICODE_WS_CHARS, " " * len(UNICODE_WS_CHARS))
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def collapse_markup_whitespace(c: Column) -> Column:
    """Squeeze runs of tab/LF/FF/CR/space to one space (also inside pre and
    attribute values), then trim Unicode White_Space at both ends."""
    return trim_unicode(F.regexp_replace(c, f"[{MARKUP_WS}]+", " "))


def truncate_utf8(c: Column, limit: int = 2000) -> Column:
    """Longest prefix of at most ``limit`` UTF-8 bytes that ends on a code
    point boundary.

    The byte cut can split a character of up to four bytes, so the first of
    the cuts at limit, limit-1, limit-2 and limit-3 bytes that is valid UTF-8
    wins.  Short texts pass through without being re-encoded.
    """
    raw = F.encode(c, "UTF-8")

    def cut(n: int) -> Column:
        return F.try_validate_utf8(F.substring(raw, 1, max(n, 0)).cast("string"))

    return F.when(F.octet_length(c) <= limit, c).otherwise(
        F.coalesce(*[cut(limit - k) for k in range(4)])
    )


def repair_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart by
    one U+FFFD, as the Unicode standard recommends."""
    return F.make_valid_utf8(body.cast("string"))


def needs_utf8_repair(body: Column) -> Column:
    """True when the bytes are not valid UTF-8."""
    return ~F.is_valid_utf8(body.cast("string"))
