import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import plans
from reelmart.llm.pages.extraction import extract_text
from reelmart.llm.pages.layout import render
from reelmart.llm.pages.tree import parse_page
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    query_corpus,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def text_of(source):
    return render(parse_page(source))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<h1>One</h1><p>two\n  <b>th</b>ree<p>4<div>5</div><div>6</div>",
            "One\n\ntwo three\n\n4\n\n5\n6",
        ),
        ("a<br>b<br><br>c<br><p>d</p></p>e", "a\nb\n\nc\n\nd\n\ne"),
        ("<p>x</p><pre>\n  a  b\n\n c</pre>", "x\n\n  a  b\n\n c"),
        ("&copy; &amp;lt; &#x41;&nbsp;1 < 2 &bogus;", "© &lt; A\u00a01 < 2 &bogus;"),
        (
            "<A title='a>b' HREF=x>link</a><!-- <p>no --> end<i class='never closed>gone",
            "link end",
        ),
        ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
        (
            "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>",
            "- a\n- b\n  9. c\n  10. d\n      e\n- f",
        ),
        ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
        (
            "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
            "a\n  b\nc\n\n  d\n\n  e",
        ),
        (
            "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
            "a\nbc",
        ),
    ],
)
def test_renders_blocks_lists_and_implied_tags(source, text):
    assert text_of(source) == text


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<table><th>Name<th>Qty<tr><td>Apricot<td>7<tr><td><td>12",
            ["Name     Qty", "Apricot  7", "         12"],
        ),
        (
            "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide</table>",
            ["a  b  c", "   wide"],
        ),
        (
            "<table><tr><td>a<br>long<td>b<tr><td>中文字<td>c</table>",
            ["a       b", "long", "中文字  c"],
        ),
        (
            "<table><tfoot><td>z<tbody><td>m<thead><td>a</thead><caption>Title</table>",
            ["Title", "a", "m", "z"],
        ),
        (
            "<table>stray<tr><td hidden>no<td>a<td><table><td>b<td>c</table></table>",
            ["stray", "", "a  b  c"],
        ),
    ],
)
def test_table_cells_are_aligned(source, lines):
    assert text_of(source).split("\n") == lines


@pytest.mark.parametrize(
    "source",
    [
        "<head><title>no</title><script>var t='</p>no';</script><style>p{margin:0}</style><body>yes",
        "<p hidden>no<p>yes<template><p>no</template><dialog>no</dialog>",
        "<div style='color:red; DISPLAY : none'><p>no</p></div><i aria-hidden=true>yes</i>",
        "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
        "<details><summary>yes</summary>no</details><svg><title>no</title><desc/></svg>",
        "<style>#a{display:block} .x,em{display:none} @media print{p{display:none}}</style>"
        "<em>no</em><p id=a class=x>yes",
        "<style>.x{display:none !important;display:block} #a{display:block}</style>"
        "<p id=a class=x style='display:block'>no<p class=x style='display:block!important'>yes",
        "<style>nav UL.sub.shut{display:none}</style><nav><div><ul class='shut sub'>no</ul><ul class=sub>yes",
        "<style>nav .sub{display:none}</style><nav><b class=sub>no</b></nav><b class=sub>yes",
        "<style>html > body > div>b{display:none}</style><div><b>no</b><div><b>yes",
        "<style>[data-shut], p[role='a b'], #a *{display:none}</style>"
        "<p data-shut>no<p role='a b'>no<p id=a role=a>yes<b>no",
        "<style>div p.x{display:block} .x{display:none}</style><p class=x>no</p><div><p class=x>yes",
        "<style>p:hover, p::after, i + p, p >, , [a~=b]{display:none}</style><p>yes",
        "<style>:is(h1, p, h2):empty, [a='x, p, y'], b{display:none}</style><p>yes<b>no",
        "<style>.x .x{display:none}</style><body class=x>yes<p class=x>no",
    ],
)
def test_only_visible_text_is_kept(source):
    assert text_of(source) == "yes"


TAGS = "p div b a span ul li dd table tbody tr td th caption h1 h2 pre br button option".split()


@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *"x" * 20]
        ),
        max_size=60,
    )
)
@settings(deadline=None, max_examples=500)
def test_preserves_text_in_malformed_html(parts):
    assert text_of("".join(parts)).count("x") == parts.count("x")


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<ul><li>x",
        "<table><td>x",
        "<table><tbody><td rowspan=9>x<td>",
        "<font><b><i><div>x</i></b></font>",
    ],
)
def test_preserves_text_in_deeply_nested_html(unit):
    assert text_of(unit * 3000 + "&#" + "9" * 5000).count("x") == 3000


def test_long_selectors_over_deep_trees_do_not_backtrack():
    stylesheet = f"<style>{'div div > ' * 40}b{{display:none}}</style>"
    assert text_of(stylesheet + "<div>" * 79 + "<b>yes</b><div><b>no") == "yes"


def test_handles_null_empty_and_duplicate_pages(spark):
    page = "<title> A &amp;\nB </title><p>text"
    extracted_df = extract_text(
        with_colliding_columns(
            make_df(spark, "html string", [(None,), ("",), (page,), (page,)]), "text"
        )
    )
    assert_same_rows(
        extracted_df.select("title", "text"),
        [(None, ""), (None, ""), ("A & B", "text"), ("A & B", "text")],
    )
    assert_extra_columns_preserved(extracted_df)


def test_report_words_match_regex_tag_stripping(spark, corpus):
    def strip_tags(source):
        visible_html = re.sub(
            r"<(script|style|title)>.*?</\1>|<!--.*?-->|\0",
            "",
            source or "",
            flags=re.DOTALL,
        )
        return html.unescape(re.sub("<[a-zA-Z/!][^>]*>", " ", visible_html))

    pages = collect_tuples(query_corpus(corpus, "SELECT page_id, html FROM pages"))
    actual = collect_tuples(
        plans.html_extraction(spark, corpus).select("page_id", "text")
    )
    assert_same_rows(
        [(page_id, re.findall(r"\w+", text)) for page_id, text in actual],
        [
            (page_id, re.findall(r"\w+", strip_tags(source)))
            for page_id, source in pages
        ],
    )
