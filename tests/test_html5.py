"""HTML parsing, pruning and text extraction on hand-written pages."""

import re
from html.parser import HTMLParser

import pytest

from newsmill.operators import html5
from newsmill.operators.markup import _Matcher, clean_page, page_text
from newsmill.operators.rules import DEFAULT_RULES, RuleSet


def body_of(html):
    """The serialised content of body."""
    m = re.search(r"<body[^>]*>(.*)</body>", html, re.S)
    return m.group(1) if m else html


def start_tags(html):
    """Start tags (name, attributes) of serialised markup, html/head/body left out."""
    tags = []

    class P(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag not in ("html", "head", "body"):
                tags.append((tag, tuple(attrs)))

    P().feed(html)
    return tags


def clean(html, rules=DEFAULT_RULES):
    return clean_page(html, matcher=_Matcher(rules))


@pytest.mark.parametrize("page, expected", [
    ("<NAV><p>x</p></NAV><p>y</p>", "<p>y</p>"),
    ("<body><a>x</a></body>", "<a>x</a>"),
    ('<div class="googleAd">x</div>', '<div class="googleAd">x</div>'),
    ('<div class="ad"><div>x</div>y</div><p>z</p>', "<p>z</p>"),
    ('<p class="address">x</p><p class="header">y</p>', '<p class="header">y</p>'),
    ('<body class="ad">x</body>', "x"),
    ('<p aria-label="k" data-x="1">x</p>', '<p aria-label="k">x</p>'),
    ('<a href="/" id="i" onclick="f()">x</a>', '<a id="i">x</a>'),
    ('<p hidden>kept</p>', "<p>kept</p>"),
    ('<div class="shareholder-notes">x</div><div class="SocialLink">y</div><p>z</p>', "<p>z</p>"),
])
def test_stock_rules(page, expected):
    assert body_of(clean(page)) == expected


def test_class_on_html_empties_page():
    assert clean('<html class="ad"><body>x</body></html>') == ""


def test_extra_rules():
    assert body_of(clean('<p class="a PROMO">x</p><p class="promos">y</p>', RuleSet(classes=("promo",)))) == \
        '<p class="promos">y</p>'
    assert body_of(clean('<p class="a-box">x</p><p class="box-a">y</p>', RuleSet(class_keywords=("box$",)))) == \
        '<p class="box-a">y</p>'
    # keywords are not lower-cased, so an upper-case keyword never matches
    assert body_of(clean('<p class="related">x</p>', RuleSet(class_keywords=("Related",)))) == \
        '<p class="related">x</p>'
    # '^x$' is the prefix 'x$'
    assert body_of(clean('<p class="ad">x</p>', RuleSet(class_keywords=("^ad$",)))) == '<p class="ad">x</p>'
    assert body_of(clean('<TABLE><tr><td>x</td></tr></TABLE><p>y</p>', RuleSet(tags=("TABLE",)))) == "<p>y</p>"
    # padded tag patterns never match
    assert "style" in clean("<style>x</style>", RuleSet(tags=(" Style ",)))


def test_unclosed_formatting_is_reopened_in_later_paragraphs():
    out = clean('<p><b>one<p>two</p><div class="share">three</div><p>four')
    assert body_of(out) == "<p><b>one</b></p><p><b>two</b></p><p><b>four</b></p>"


def test_tables_get_implied_tbody():
    out = clean("<table border=1><tr><td align=left>a</td></tr></table>")
    assert body_of(out) == "<table><tbody><tr><td>a</td></tr></tbody></table>"


def test_text_in_table_is_foster_parented():
    doc = html5.parse("<!DOCTYPE html><table>x<tr><td>c</td></tr></table>")
    assert body_of(html5.to_html(doc)) == "x<table><tbody><tr><td>c</td></tr></tbody></table>"


def test_p_is_closed_by_blocks_and_table_in_standards_mode():
    doc = html5.parse("<!DOCTYPE html><p>a<div>b</div><p>c<table><tr><td>d</td></tr></table>")
    assert body_of(html5.to_html(doc)) == \
        "<p>a</p><div>b</div><p>c</p><table><tbody><tr><td>d</td></tr></tbody></table>"


def test_list_items_and_headings_close_implicitly():
    doc = html5.parse("<ul><li>a<li>b</ul><h1>x<h2>y</h2>")
    assert body_of(html5.to_html(doc)) == "<ul><li>a</li><li>b</li></ul><h1>x</h1><h2>y</h2>"


def test_misnested_formatting_uses_adoption_agency():
    doc = html5.parse("<p>1<b>2<i>3</b>4</i>5</p>")
    assert body_of(html5.to_html(doc)) == "<p>1<b>2<i>3</i></b><i>4</i>5</p>"


def test_script_content_is_raw_text():
    doc = html5.parse('<script>var s = "</p><b>";</script><p>x</p>')
    html = html5.to_html(doc)
    assert '<script>var s = "</p><b>";</script>' in html
    assert start_tags(html) == [("script", ()), ("p", ())]


def test_unterminated_comment_swallows_the_rest():
    assert page_text("<p>a</p><!-- open <p>b</p>") == "a"


def test_entities_are_decoded_including_legacy_forms():
    assert page_text("<p>a &amp b &copy; &#8217; &middot</p>") == "a & b © ’ ·"
    doc = html5.parse('<a title="x&amp=1&ampy &amp z">t</a>')
    a = doc.children[0].children[1].children[0]
    assert a.attrs == [("title", "x&amp=1&ampy & z")]


def test_duplicate_attributes_keep_the_first():
    doc = html5.parse('<p id="a" ID="b" class="c">x</p>')
    p = doc.children[0].children[1].children[0]
    assert p.attrs == [("id", "a"), ("class", "c")]


def test_garbage_between_attributes_becomes_an_attribute():
    doc = html5.parse('<a href="/x"�� data-nav="1">P</a>')
    a = doc.children[0].children[1].children[0]
    assert [k for k, _ in a.attrs] == ["href", "��", "data-nav"]


def test_visible_text():
    assert page_text("<title>T</title><p>a</p><p>b &amp; c</p>") == "Tab & c"
    assert page_text("<script>x()</script>") == ""
    assert page_text("<head><noscript><img src=x></noscript><style>p{}</style></head><p>t</p>") == "t"
    assert page_text("") == ""
    assert page_text("<p>a</p><p>b</p>", block_separator="\n").split() == ["a", "b"]


def test_cleaning_laws_hold_on_messy_pages():
    page = ('<!DOCTYPE html><html><head><title>t</title><style>x</style></head><body>'
            '<nav><ul><li>n</ul></nav><div class="ad adv-slot">ad<p>in ad</div>'
            '<article id="s" data-id="1" onclick="x()" style="c"><p><b>bold<p>more'
            '<form><input></form><footer>f</footer>')
    out = clean(page)
    tags = start_tags(out)
    names = {t for t, _ in tags}
    assert not names & set(DEFAULT_RULES.tags)
    for _, attrs in tags:
        for k, _ in attrs:
            assert k not in DEFAULT_RULES.attributes
            assert not k.startswith(DEFAULT_RULES.attribute_prefixes)
    assert page_text(out) == "tboldmore"


@pytest.mark.parametrize("page, expected", [
    ("<a>1<p>2</a>3</p>", "<a>1</a><p><a>2</a>3</p>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<p>1<ul><li>2</ul>3", "<p>1</p><ul><li>2</li></ul>3"),
    ("<select><option>a<option>b</select>", "<select><option>a</option><option>b</option></select>"),
    ("<div><table>x</table></div>", "<div>x<table></table></div>"),
    ("x</p>", "x<p></p>"),
    ("a<br></br>b", "a<br><br>b"),
    ("<table><tr><td>1</td></tr><tr><td>2</table>",
     "<table><tbody><tr><td>1</td></tr><tr><td>2</td></tr></tbody></table>"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>"),
    ("<dl><dt>a<dd>b<dt>c</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
    ("<h1>a<h2>b</h1>c", "<h1>a</h1><h2>b</h2>c"),
    ("<textarea>\n<b>x</b></textarea>", "<textarea>&lt;b&gt;x&lt;/b&gt;</textarea>"),
    ("<pre>\n\nx</pre>", "<pre>\nx</pre>"),
    ("<svg><path/><circle></circle></svg><p>t</p>", "<svg><path></path><circle></circle></svg><p>t</p>"),
])
def test_tree_construction_cases(page, expected):
    doc = html5.parse("<!DOCTYPE html>" + page)
    assert body_of(html5.to_html(doc)) == expected


@pytest.mark.parametrize("page", [
    "<div>" * 20000 + "x",
    "<b>" * 20000 + "x<p>y",
    "<ul>" + "<li>x" * 20000,
    "<div>" * 5000 + "<li>a" * 5000,
    "<p>" + "a < " * 100000,
    "<p>" + "a</q>" * 50000,
])
def test_deeply_malformed_pages_stay_linear(page):
    # Made-up pathological markup for the test: thousands of unclosed elements.
    import time

    start = time.time()
    clean_page(page)
    page_text(page)
    assert time.time() - start < 10
