"""Test HTML text extraction with hand-written cases and randomly generated markup."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalsieve.llm import queries
from signalsieve.llm.html_text import extract_text, render
from tests.llm.corpora import collect_by_id, make_documents_df, make_empty_documents_df

PAGE_COLUMN_MAPPING = {"doc_id": "page_id", "text": "html"}
VISIBLE_TAGS = (
    "a b br caption dd div form h1 li ol p pre table tbody td th tr ul".split()
)
MARKUP = [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<h1>T</h1><p>a \n <b> b</b>c<p>d<div>e</div><div>f</div>",
            "T\n\na bc\n\nd\n\ne\nf",
        ),
        ("<br>a<br>b<br><br>c<br><p>d</br>e</p></p>", "a\nb\n\nc\n\nd\ne"),
        ("<p><b>a<br><p>b<br/>c<img/>d", "a\n\nb\ncd"),
        ("<b><p>a</b>b</p><h1>c</h2>d", "ab\n\nc\n\nd"),
        ("a &amp; b&nbsp;&#233; 1 < 2<!-- <p>no --><![if x]>", "a & b\xa0é 1 < 2"),
        ("x<pre>\n a  b\n\n  c</pre>y", "x\n\n a  b\n\n  c\n\ny"),
        ('<head><title>t</title><script>a="</p>"</script><p>shown', "shown"),
        ("<head><meta>shown</body></html> too", "shown too"),
        ('<p hidden>a<p style="DISPLAY: none">b<p>c<template>d</template>', "c"),
        (
            'a<i style="visibility:hidden">b<u style="visibility: visible">c</u></i>',
            "a c",
        ),
        (
            "<details><summary>a</summary>b</details><details open>c</details><dialog>d",
            "a\nc",
        ),
        (
            "<style>.x, #y {display:none} @media print {.z {display:none}}</style>"
            '<p class="w x">a<p id=y>b<p class=z>c<p class=x style="display:block">d',
            "c\n\nd",
        ),
        ("<ul><li>a<ul><li>b<br>c</ul><li>d</ul>e", "* a\n  * b\n    c\n* d\n\ne"),
        ("<ol start=9><li>a<li hidden>x<li>b<li value=3>c", "9. a\n10. b\n3. c"),
        ("<ol reversed><li>a<li hidden>x<li>b</ol>", "2. a\n1. b"),
        ("<ol reversed start=1 type=a><li>p<li>q<li>r", "a. p\n0. q\n-1. r"),
        ("<ol type=A start=26><li>p<li>q<li value=703>r", "Z. p\nAA. q\nAAA. r"),
        ("<ol type=i start=4><li>p<li value=1990>q", "iv. p\nmcmxc. q"),
        ("<ol type=I start=3999><li>p<li>q", "MMMCMXCIX. p\n4000. q"),
        (
            '<a style="display:block">a</a><a style="display: Flex">b</a>c<a style="">d',
            "a\nb\ncd",
        ),
        (
            '<p style="display:none; display:block">a<p hidden style="display:block">b',
            "a\n\nb",
        ),
        ('<p style="display:none !important; display:block">a<p>b', "b"),
        ('<p style="visibility:hidden; visibility:visible">a', "a"),
        (
            '<style>.x {display:none}</style><p class=x style="font-display:swap">a<p>b',
            "b",
        ),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e", "a\n  b\nc\n\n  d\n\n  e"),
        (
            "<table><caption>c</caption><th>name<th>count<tr><td>a<td align=right>7</table>",
            "c\nname  count\na         7",
        ),
        (
            "<table><tr><td rowspan=2>r<td colspan=2>wide one<tr><td>a<br>b<td>c</table>",
            "r  wide one\n   a  c\n   b",
        ),
        ("<table>stray<td>漢字<td>x<tr><td>abc<td>y", "stray\n漢字  x\nabc   y"),
        ("<table><td><table><td>a<td>b</table><td>c<tr><td>d<td>e", "a  b  c\nd     e"),
        pytest.param("x" + "<a " * 20_000, "x", id="endless tag"),
        pytest.param("x" + "<!--" * 20_000, "x", id="endless comment"),
        pytest.param("<table><td>" * 5000 + "deep", "deep", id="deep nesting"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_renders_expected_layout(html, text):
    assert render(html)[1] == text


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*MARKUP, "<td colspan=3 rowspan=2>"]), max_size=40))
def test_renders_each_visible_word_exactly_once(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))

    assert sorted(map(int, re.findall(r"w(\d+)", render(html)[1]))) == list(
        range(len(tags))
    )


def test_returns_one_row_per_edge_case_page(spark):
    pages = {1: "<title> a\n b</title>c", 2: None, 3: "", 4: "<p>word" * 50_000}

    result_df = extract_text(
        make_documents_df(spark, pages).withColumnsRenamed(PAGE_COLUMN_MAPPING)
    )

    assert collect_by_id(result_df, "title", "text") == {
        1: ("a b", "c"),
        2: (None, ""),
        3: (None, ""),
        4: (None, "\n\n".join(["word"] * 50_000)),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_text(
            make_empty_documents_df(spark).withColumnsRenamed(PAGE_COLUMN_MAPPING)
        ).collect()
        == []
    )


def test_query_preserves_all_body_words_in_order(spark, small_dir):
    actual = collect_by_id(queries.extract_page_texts(spark, small_dir), "text")

    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        body = re.sub(r"<[^>]*>", " ", page["html"].partition("<body>")[2])
        assert (
            re.sub(r"(?m)^\* ", "", actual[page["page_id"]]).split()
            == unescape(body).split()
        )


@pytest.mark.parametrize(
    "styles, shown",
    [
        ("<style media='screen'>.menu {display: none}</style>", False),
        ("<style media='print, ALL'>.menu {display: none}</style>", False),
        ("<style media='print'>.menu {display: none}</style>", True),
        (
            "<style media='screen and (max-width: 9em)'>.menu {display: none}</style>",
            True,
        ),
        ("<noscript><style>.menu {display: none}</style></noscript>", True),
        ("<template><style>.menu {display: none}</style></template>", True),
        ("<style>.menu {display: none} .menu {display: block}</style>", True),
        (
            "<style>.menu {display: block} .menu {display: none} .menu {color: red}</style>",
            False,
        ),
        (
            "<style>.menu {display: none !important} .menu {display: block}</style>",
            False,
        ),
    ],
)
def test_only_active_screen_css_rules_hide_text(styles, shown):
    assert render(f"{styles}<p class=menu>Home</p>")[1] == ("Home" if shown else "")


def test_renders_svg_text_and_ignores_svg_title():
    html = "<svg><title>Icon</title><desc>A circle</desc><text>Label</text></svg>"

    assert render(html) == (None, "Label")
