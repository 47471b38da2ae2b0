"""Tests for visible text extraction, using synthetic HTML and hand-written expected output."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.html_text import render, extract_visible_text
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

CASES = {
    "blocks": (
        "<h1>T</h1>a<div>b</div><div>c</div><p>d<br>e</p>f",
        "T\n\na\nb\nc\n\nd\ne\n\nf",
    ),
    "inline": (" a <b> b</b>c\n<i>d </i> &amp;&nbsp;&#233; 1 < 2", "a bc d & é 1 < 2"),
    "implied ends": (
        "<p>a<p><b>b<div>c</div>d</p>e<h1>f<h2>g",
        "a\n\nb\n\nc\nd\n\ne\n\nf\n\ng",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "unseen": (
        "<!DOCTYPE html><title>t</title><style>p{margin:0}</style><script>x='</p><p>'</script>"
        "<!-- <p>c --><template><p>t</template><noscript>n</noscript><a title='>'>seen</a>",
        "seen",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c<b>d</b></span>"
        "<div style=visibility:hidden>e<b style='visibility:visible'>f</b></div><dialog>g</dialog>",
        "b\n\nf",
    ),
    "style sheet": (
        "<style>/* x */ .a, #b {display:none} @media print {.c{display:none}} i{display:block}"
        "</style><p class='z a'>1<p id=b>2<p class=c>3<i>4</i><p class=a style=display:block>5",
        "3\n4\n\n5",
    ),
    "details": (
        "<details><summary>s</summary>a<p>b</details><details open>c</details>",
        "s\nc",
    ),
    "lists": (
        "a<ul><li>b<li>c<ol start=9><li>d<br>e<li><li value=3>f</ol><li hidden>g</ul>h",
        "a\n\n* b\n* c\n  9. d\n     e\n  3. f\n\nh",
    ),
    "letters": (
        "<ol type=A start=26><li>x<li>y<li value=0>z</ol>",
        "Z. x\nAA. y\n0. z",
    ),
    "numerals": ("<ol type=i start=4><li>x<li value=1994>y</ol>", "iv. x\nmcmxciv. y"),
    "countdown": ("<ol reversed> <li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
    "important": (
        "<style>.a{display:none !important} #b{display:block}</style><p class=a id=b>1"
        "<p class=a style=display:block>2<p class=a style='display:block!important'>3",
        "3",
    ),
    "kept lines": (
        "<p style=white-space:pre-line>a  b \n  <b>c\nd</b><pre style=white-space:inherit>e\nf",
        "a b\nc\nd\n\ne f",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": (
        "a<pre>\n  b  <b>c</b>\n\n\td</pre>e  f",
        "a\n\n  b  c\n\n\td\n\ne f",
    ),
    "table": (
        "<table><caption>Prices</caption><tfoot><td>sum<td>12<thead><tr><th>item<th>price"
        "<tbody><tr><td>apple<br>(green)<td>5<tr><td><td>7</table>after",
        "Prices\nitem     price\napple    5\n(green)\n         7\nsum      12\n\nafter",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide cell  z\n   b  c       d",
    ),
    "nested table": (
        "<table>stray<td>x<td><table><td>a<td>b<tr><td>ccc<td>d</table><td>y</table>",
        "stray\nx  a    b  y\n   ccc  d",
    ),
    "stray tags": ("</div></td>a<td>b</b><svg><title>t</title><path/></svg>c", "abc"),
    "cut off": ("a<p class='b>c", "a"),
    "open comment": ("a<!-- b", "a"),
    "huge reference": ("a&#" + "9" * 5000 + ";", "a\ufffd"),
}


@pytest.mark.parametrize("name", CASES)
def test_render_returns_expected_text(name):
    html, expected = CASES[name]
    assert render(html) == expected


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p>", "<", "<a "]
)
def test_render_preserves_text_in_long_or_deeply_nested_markup(opening):
    html = f"{opening}> 1 " * 20_000 + "<span hidden>2</span>"
    assert re.findall("[12]", render(html)) == ["1"] * 20_000


TAGS = "p div b ul ol li table tr td th caption thead pre br h1 dl dd a select option".split()


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *"xxxx \n"]
        )
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(parts):
    assert render("".join(parts)).count("x") == parts.count("x")


def test_page_texts_preserves_all_body_words(spark, data_dirs):
    text_by_page_id = dict(
        collect_sorted_rows(
            queries.page_texts(spark, data_dirs["medium"]), "page_id", "text"
        )
    )
    for page_id, html in read_stored_rows(
        data_dirs["medium"], "pages", ("page_id", "html")
    ):
        body = html.partition("<body>")[2].replace("<li>", " * ")
        assert (
            text_by_page_id[page_id].split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(0, None), (1, ""), (2, "<p> </p>"), (3, "a"), (3, "a")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    texts = pages.select("page_id", extract_visible_text("html"))
    assert collect_sorted_rows(texts) == [
        (0, None),
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
    ]
    assert pages.limit(0).select(extract_visible_text("html")).collect() == []
