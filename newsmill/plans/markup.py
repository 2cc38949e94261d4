"""Cleaning jobs over the pages of the archives and the shared page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.text import collapse_markup_whitespace, normalize_text, trim_unicode
from newsmill.operators import markup as M
from newsmill.operators.responses import response_pages as _response_pages
from newsmill.operators.rules import load_rule_set, validate_rules as _validate_rules
from newsmill.sources.tables import read_table


def non_blank_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Keep rows whose text has a character other than white space, and
    normalise that text.

    The test is a cheap trim on the raw text (empty after normalising means
    nothing but white space), so the optimizer does not run the
    normalisation twice when it pushes the filter down.
    """
    return df.filter(trim_unicode(F.col(col)) != "").withColumn(col, normalize_text(F.col(col)))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return _response_pages(read_table(spark, folder, "warc_records"))


def _rules(spark: SparkSession, folder: str, rule_set: str = "default"):
    return load_rule_set(read_table(spark, folder, "cleaning_rules"), rule_set)


def strip_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with HTML comments removed by text matching."""
    return _pages(spark, folder).select("record_id", M.strip_comments(F.col("html")).alias("html"))


def _pruned(spark, folder, *kinds):
    rules = _rules(spark, folder).only(*kinds)
    return _pages(spark, folder).select("record_id", M.prune_markup(F.col("html"), rules).alias("html"))


def drop_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without the listed elements and their subtrees."""
    return _pruned(spark, folder, "tags")


def drop_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without elements carrying a listed class."""
    return _pruned(spark, folder, "classes")


def drop_class_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without elements whose class tokens match a keyword."""
    return _pruned(spark, folder, "class_keywords")


def drop_attribute_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without attributes starting with a listed prefix."""
    return _pruned(spark, folder, "attribute_prefixes")


def drop_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without the listed attributes."""
    return _pruned(spark, folder, "attributes")


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with runs of ASCII white space squeezed to one space."""
    return _pages(spark, folder).select("record_id", collapse_markup_whitespace(F.col("html")).alias("html"))


def clean_html(spark: SparkSession, folder: str, rule_set: str = "default") -> DataFrame:
    """Every page cleaned by a rule set in one pass."""
    rules = _rules(spark, folder, rule_set)
    return _pages(spark, folder).select("record_id", "url", M.clean_html(F.col("html"), rules).alias("html"))


def clean_html_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every page cleaned by the stricter 'strict' rule set."""
    return clean_html(spark, folder, "strict")


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule with whether it can be used and why not."""
    return _validate_rules(read_table(spark, folder, "cleaning_rules"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every archived page once boilerplate is removed."""
    rules = _rules(spark, folder)
    return non_blank_text(
        _pages(spark, folder).select("record_id", "archive", "record_no", "url",
                                     M.raw_cleaned_text(F.col("html"), rules).alias("text"))
    )


def pages_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page of the shared page table."""
    rules = _rules(spark, folder)
    return non_blank_text(
        read_table(spark, folder, "pages")
        .select("page_id", "url", M.raw_cleaned_text(F.col("html"), rules).alias("text"))
    )


# ------------------------------------------------- reference SQL (DuckDB)

VALIDATE_RULES_SQL = r"""
SELECT rule_id, rule_set, rule_kind, pattern, reason IS NULL AS accepted, reason
FROM (SELECT *,
        CASE WHEN pattern = '' THEN 'empty'
             WHEN rule_kind = 'class_keywords'
                  AND pattern IN ('^', '$') THEN 'empty'
             WHEN rule_kind NOT IN ('tags', 'classes', 'class_keywords', 'attribute_prefixes', 'attributes')
                  THEN 'unknown_kind'
        END AS reason
      FROM cleaning_rules)"""

# Visible text of the shared pages.  These regexes fit the fixed template of
# that table only (nav, footer, script, style and one 'ad' block, entities
# &amp; and &quot;); they check the result and are no way to clean HTML.
PAGES_CLEAN_TEXT_SQL = r"""
SELECT * FROM (
  SELECT page_id, url,
    trim(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
        '(?s)<!--.*?-->', '', 'g'),
        '(?s)<script>.*?</script>|<style>.*?</style>|<nav>.*?</nav>|<footer>.*?</footer>|<div class="ad">.*?</div>', '', 'g'),
        '<[^>]*>', '', 'g'),
        '&quot;?', '"', 'g'),
        '&amp;?', '&', 'g'),
      '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS text
  FROM pages
) WHERE text <> ''"""
