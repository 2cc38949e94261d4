"""White space, UTF-8 repair and byte-exact truncation as Spark columns."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsmill.functions.text import (
    UNICODE_WS_CHARS,
    collapse_markup_whitespace,
    needs_utf8_repair,
    normalize_text,
    repair_utf8,
    truncate_utf8,
)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).first().r


def test_normalize_collapses_all_unicode_white_space(spark):
    assert one(spark, normalize_text, " a　\tb") == "a b"
    assert one(spark, normalize_text, "a\x1cb​c") == "a\x1cb​c"
    assert one(spark, normalize_text, "   ") == ""
    assert one(spark, normalize_text, None) is None
    assert one(spark, normalize_text, "x" + UNICODE_WS_CHARS + "y") == "x y"


def test_markup_white_space_keeps_nbsp_inside(spark):
    assert one(spark, collapse_markup_whitespace, "<pre>a\n\t b</pre>") == "<pre>a b</pre>"
    assert one(spark, collapse_markup_whitespace, "  a \x0b b 　") == "a \x0b b"


def test_truncate_backs_off_to_a_character_boundary(spark):
    text = "한" * 667
    got = one(spark, lambda c: truncate_utf8(c, 2000), text)
    assert got == "한" * 666
    assert one(spark, lambda c: truncate_utf8(c, 2000), "abc") == "abc"
    assert one(spark, lambda c: truncate_utf8(c, 5), "ab\U0001F600") == "ab"


@settings(max_examples=25, deadline=None)
@given(st.text(min_size=0, max_size=60), st.integers(min_value=1, max_value=40))
def test_truncate_laws(spark, text, limit):
    got = one(spark, lambda c: truncate_utf8(c, limit), text)
    raw = text.encode("utf-8")
    assert text.startswith(got)
    assert len(got.encode("utf-8")) <= limit
    # longest such prefix
    if len(raw) > limit:
        assert len(text[: len(got) + 1].encode("utf-8")) > limit
    assert "�" not in got or "�" in text


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \t\n") + list(UNICODE_WS_CHARS)), max_size=30))
def test_normalize_matches_python_split_join(spark, text):
    # Python's split() also splits on U+001C..U+001F, which are absent from this alphabet.
    assert one(spark, normalize_text, text) == " ".join(text.split())


def test_repair_matches_python_replacement(spark):
    cases = [b"a\xffb", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"ok\xe4\xbd\xa0", b""]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = df.select(repair_utf8(F.col("b")).alias("s"), needs_utf8_repair(F.col("b")).alias("r")).collect()
    for raw, row in zip(cases, got):
        assert row.s == raw.decode("utf-8", "replace")
        assert row.r == (raw.decode("utf-8", "replace").encode("utf-8") != raw)
