"""Boilerplate removal and text extraction over a column of HTML pages.

Comment stripping and white-space collapsing are plain column expressions
that stay inside whole-stage code generation.  The steps that need a real
HTML5 tree (removing elements with their subtrees, removing attributes,
collecting visible text) run as one Arrow UDF per page column: one parse per
page whatever the number of rules, no shuffle.  Pages are taken out of their
batch one by one, so memory does not hold a whole batch as Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.functions.text import collapse_markup_whitespace, normalize_text
from newsmill.operators import html5
from newsmill.operators.rules import DEFAULT_RULES, RuleSet

COMMENT_PATTERN = r"(?s)<!--.*?-->"
_ASCII_WS = re.compile(r"[\t\n\f\r ]+")
#: Characters of pages whose results are held as Python objects at once.
HELD_CHARACTERS = 1 << 20


# ------------------------------------------------------------ one page

class _Matcher:
    """A rule set compiled once per task for fast per-element checks."""

    def __init__(self, rules: RuleSet):
        self.tags = frozenset(t.lower() for t in rules.tags)
        self.classes = frozenset(c.lower() for c in rules.classes)
        kws = []
        for k in rules.class_keywords:
            if k.startswith("^") and len(k) > 1:
                kws.append((0, k[1:]))
            elif k.endswith("$") and len(k) > 1:
                kws.append((1, k[:-1]))
            elif k and k not in ("^", "$"):
                kws.append((2, k))
        self.keywords = tuple(kws)
        self.prefixes = tuple(rules.attribute_prefixes)
        self.attributes = frozenset(a.lower() for a in rules.attributes)
        self.any_class_rule = bool(self.classes or self.keywords)

    def class_matches(self, value: str) -> bool:
        for token in _ASCII_WS.split(value):
            if not token:
                continue
            t = token.lower()
            if t in self.classes:
                return True
            for mode, k in self.keywords:
                if (mode == 0 and t.startswith(k)) or (mode == 1 and t.endswith(k)) or (mode == 2 and k in t):
                    return True
        return False

    def drops_element(self, el) -> bool:
        if el.name.lower() in self.tags:
            return True
        if self.any_class_rule and el.name != "body":
            for name, value in el.attrs:
                if name == "class" and self.class_matches(value):
                    return True
        return False

    def keeps_attribute(self, name: str) -> bool:
        low = name.lower()
        if low in self.attributes:
            return False
        return not low.startswith(self.prefixes) if self.prefixes else True


def prune(doc: html5.Document, matcher: _Matcher) -> bool:
    """Remove matching elements and attributes in place.

    Returns False when the root element itself is removed, which empties
    the page.
    """
    stack = [c for c in doc.children if not isinstance(c, str)]
    if any(matcher.drops_element(el) for el in stack):
        return False
    strip_attrs = bool(matcher.attributes or matcher.prefixes)
    while stack:
        el = stack.pop()
        el.children = [c for c in el.children if isinstance(c, str) or not matcher.drops_element(c)]
        if strip_attrs and el.attrs:
            el.attrs = [(k, v) for k, v in el.attrs if matcher.keeps_attribute(k)]
        stack.extend(c for c in el.children if not isinstance(c, str))
    return True


def clean_page(html: str, rules: RuleSet = DEFAULT_RULES, matcher: _Matcher | None = None) -> str:
    """Parse one page, drop what the rules name and serialise the rest."""
    doc = html5.parse(html)
    if not prune(doc, matcher or _Matcher(rules)):
        return ""
    return html5.to_html(doc)


def page_text(html: str, rules: RuleSet | None = None, block_separator: str | None = None,
              matcher: _Matcher | None = None) -> str:
    """Visible text of one page, optionally after removing what the rules name."""
    doc = html5.parse(html)
    if rules is not None or matcher is not None:
        if not prune(doc, matcher or _Matcher(rules)):
            return ""
    return html5.visible_text(doc, block_separator)


# ------------------------------------------------------------ Spark side

def strip_comments(html: Column) -> Column:
    """Remove every '<!--' ... nearest '-->' span by text matching, also inside
    scripts and attribute values; an unterminated '<!--' stays."""
    # Only text up to the last '-->' can hold a comment; searching no further
    # keeps pages with many unterminated '<!--' linear.
    rest = F.substring_index(html, "-->", -1)
    return F.concat(F.regexp_replace(F.substring(html, F.lit(1), F.length(html) - F.length(rest)), COMMENT_PATTERN, ""), rest)


def _page_by_page(pages: pa.Array, change: Callable[[str], object], kind: pa.DataType) -> pa.Array:
    """``change`` applied to every page that is not null."""
    done, held, size = [], [], 0
    for page in pages:
        html = page.as_py()
        held.append(None if html is None else change(html))
        size += len(html or "")
        if size >= HELD_CHARACTERS:
            done.append(pa.array(held, kind))
            held, size = [], 0
    return pa.concat_arrays([*done, pa.array(held, kind)])


def _tree_udf(rules: RuleSet):
    @F.arrow_udf(T.StringType())
    def prune_and_serialise(pages: pa.Array) -> pa.Array:
        matcher = _Matcher(rules)
        return _page_by_page(pages, lambda h: clean_page(h, matcher=matcher), pages.type)

    return prune_and_serialise.asNondeterministic()


CLEANED_TYPE = T.StructType([T.StructField("html", T.StringType()), T.StructField("text", T.StringType())])


def _clean_and_text_udf(rules: RuleSet):
    @F.arrow_udf(CLEANED_TYPE)
    def clean_both(pages: pa.Array) -> pa.Array:
        matcher = _Matcher(rules)

        def both(html: str) -> dict[str, str]:
            doc = html5.parse(html)
            if not prune(doc, matcher):
                return {"html": "", "text": ""}
            return {"text": html5.visible_text(doc), "html": html5.to_html(doc)}

        return _page_by_page(pages, both, pa.struct([("html", pages.type), ("text", pages.type)]))

    return clean_both.asNondeterministic()


def clean_html_and_text(html: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """struct<html, text> from one parse: the cleaned markup (as clean_html)
    and its visible text, not yet normalised (as raw_cleaned_text)."""
    both = _clean_and_text_udf(rules)(strip_comments(html))
    return F.struct(collapse_markup_whitespace(both["html"]).alias("html"), both["text"].alias("text"))


def _text_udf(rules: RuleSet | None, block_separator: str | None):
    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        matcher = _Matcher(rules) if rules is not None else None
        return _page_by_page(pages, lambda h: page_text(h, block_separator=block_separator, matcher=matcher), pages.type)

    return extract.asNondeterministic()


def prune_markup(html: Column, rules: RuleSet) -> Column:
    """Parse as HTML5, remove elements and attributes by ``rules``, serialise.

    Comments are not stripped and white space is not collapsed here; see
    clean_html for the full cleaning.
    """
    return _tree_udf(rules)(html)


def clean_html(html: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Full boilerplate removal of one HTML column.

    Order: strip comments by text, parse as HTML5, remove listed tags,
    matching classes and keywords (body exempt, a match on html empties the
    page), remove listed attributes and prefixes, serialise, then squeeze
    ASCII white space and trim.
    """
    return collapse_markup_whitespace(prune_markup(strip_comments(html), rules))


def raw_cleaned_text(html: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Visible text of a raw page after boilerplate removal, not yet
    normalised.

    Parses once: the tree that cleaning prunes is the one whose text is
    read, so its normalised form equals extract_text(clean_html(html))
    without a second parse.
    """
    return _text_udf(rules, None)(strip_comments(html))


def cleaned_text(html: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Normalised visible text of a raw page after boilerplate removal."""
    return normalize_text(raw_cleaned_text(html, rules))


def extract_text(html: Column, block_separator: str | None = None) -> Column:
    """Visible text of already cleaned HTML as the classifier sees it.

    Script, style and noscript content is left out, the title is kept and
    nothing is inserted between elements unless ``block_separator`` is
    given.  Not normalised; apply normalize_text next.
    """
    return _text_udf(None, block_separator)(html)


def clean_pages(pages: DataFrame, rules: RuleSet = DEFAULT_RULES, html_col: str = "html") -> DataFrame:
    """Replace the html column of a page table by its cleaned markup."""
    return pages.withColumn(html_col, clean_html(F.col(html_col), rules))
