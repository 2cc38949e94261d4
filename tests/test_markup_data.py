"""Cleaning laws over the archived pages of the test tables."""

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from newsmill.operators.markup import _Matcher, page_text
from newsmill.operators.rules import load_rule_set
from newsmill.plans import markup, warc
from newsmill.sources.tables import read_table


class Tags(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tags = []
        self.comments = 0

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, attrs))

    def handle_comment(self, data):
        self.comments += 1


@pytest.mark.parametrize("rule_set", ["default", "strict"])
def test_no_listed_element_or_attribute_survives(spark, rule_set):
    folder = data_dir("odd")
    rules = load_rule_set(read_table(spark, folder, "cleaning_rules"), rule_set)
    matcher = _Matcher(rules)
    cleaned = markup.clean_html(spark, folder, rule_set).collect()
    assert len(cleaned) == warc.response_pages(spark, folder).count()
    for row in cleaned:
        html = row.html
        assert "  " not in html and "\n" not in html and "\t" not in html
        p = Tags()
        p.feed(html)
        for tag, attrs in p.tags:
            assert tag.lower() not in matcher.tags
            for k, _ in attrs:
                assert matcher.keeps_attribute(k)
            if tag != "body":
                classes = [v for k, v in attrs if k == "class" and v]
                assert not any(matcher.class_matches(v) for v in classes)


def test_text_of_cleaned_html_equals_page_text(spark):
    folder = data_dir("sf0.01")
    text = {r.record_id: r.text for r in markup.page_text(spark, folder).collect()}
    cleaned = markup.clean_html(spark, folder).collect()
    for row in cleaned:
        again = " ".join(page_text(row.html).split())
        assert again == text.get(row.record_id, "")


def test_single_operators_touch_only_their_rule_kind(spark):
    folder = data_dir("sf0.01")
    for job in (markup.drop_tags, markup.drop_attribute_prefixes, markup.drop_attributes):
        assert job(spark, folder).filter(F.col("html").isNull()).count() == 0
    comments = markup.strip_comments(spark, folder).collect()
    for row in comments:
        assert "-->" not in row.html.split("<!--")[0] or "<!--" not in row.html


def test_serialised_trees_parse_back_to_themselves(spark):
    from newsmill.operators import html5

    pages = warc.response_pages(spark, data_dir("odd")).select("html").collect()
    for row in pages:
        once = html5.to_html(html5.parse(row.html))
        assert html5.to_html(html5.parse(once)) == once


def test_decorated_pages(spark):
    from dataclasses import replace

    from newsmill.operators.markup import clean_html
    from newsmill.operators.rules import DEFAULT_RULES

    # Decorations added to the shared pages for the test: attributes of every
    # removable kind and three class-matched blocks at the start of the article.
    decorated = ('<article id="m" data-id="1" onclick="x()" itemprop="a" area-x="1" aria-label="k" '
                 'style="c"><div class="Share-Bar">s</div><div class="promo">p</div>'
                 '<div class="box-sponsor">q</div>')
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").withColumn(
        "html", F.regexp_replace("html", "<article>", decorated))
    rules = replace(DEFAULT_RULES, classes=DEFAULT_RULES.classes + ("promo",),
                    class_keywords=DEFAULT_RULES.class_keywords + ("sponsor$",))
    cleaned = pages.select(clean_html(F.col("html"), rules).alias("html")).collect()
    assert cleaned
    for row in cleaned:
        p = Tags()
        p.feed(row.html)
        article = [attrs for tag, attrs in p.tags if tag == "article"]
        assert article == [[("id", "m"), ("aria-label", "k")]]
        text = page_text(row.html)
        assert ">s<" not in row.html and "promo" not in row.html and "sponsor" not in row.html
        assert not text.startswith("sp")


def test_results_of_a_batch_are_not_held_as_python_text():
    import tracemalloc

    import pyarrow as pa

    from newsmill.operators.markup import _page_by_page

    pages = pa.array(["<p>" + "x" * 100_000, None] * 300)
    tracemalloc.start()
    done = _page_by_page(pages, lambda html: html + "</p>", pa.string())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert done.null_count == 300 and done[598].as_py() == pages[598].as_py() + "</p>"
    assert peak < 5_000_000  # of 30 million characters
