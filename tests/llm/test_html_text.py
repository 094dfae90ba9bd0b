import random
import re
from collections import Counter

import pytest

from playmart.llm import jobs
from playmart.llm.html_text import extract_text, render_html
from playmart.sources.literals import create_local_df


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><h1>H</h1><p>one\n  two<p>three<div>four</div>five",
            "H\n\none two\n\nthree\n\nfour\nfive",
        ),
        ("a<b>b </b> <i> c</i><br>d<br><br>e", "ab c\nd\n\ne"),
        ("<p>a<br></p><p>b</p>c</p>d", "a\n\nb\n\nc\n\nd"),
        ("1 < 2 &amp; &lt;p&gt; &copy;&nbsp;x", "1 < 2 & <p> © x"),
        ("<pre>\n a  b\n\n  c</pre>d", " a  b\n\n  c\n\nd"),
        ("<a title='x>y' href=/a/b>link</a><!-- <p>no</p> --><b", "link"),
        (
            "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
            "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
        ),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
        (
            "<table><tr><th>name<th>n<tr><td>語語語<td>1<tr><td><td>22</table>",
            "name    n\n語語語  1\n        22",
        ),
        (
            "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<br>e</table>",
            "a  b  c\n   d\n   e",
        ),
        (
            "<table><tr><td>cell</td></tr>stray<caption>title</table>after",
            "stray\ntitle\ncell\n\nafter",
        ),
        ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
        ("a<span style='display:block'>b</span>c", "a\nb\nc"),
        (
            "<style>nav li {display:inline-block}</style><nav><ul><li>a<li>b</ul></nav><ul><li>c",
            "a b\n\n- c",
        ),
        (
            "<div style='white-space:pre'>a  <b>b\nc</b></div><pre style='white-space:normal'>d  e",
            "a  b\nc\n\nd e",
        ),
    ],
)
def test_renders_layout_as_plain_text(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize("height", [64, 65, 1000])
def test_large_rowspan_reserves_column_in_all_spanned_rows(height):
    html = f"<table><tr><th>k<th>v<tr><td rowspan={height}>a<td>b{'<tr><td>b' * (height - 1)}<tr><td>c<td>d</table>"
    assert render_html(html).split("\n") == [
        "k  v",
        "a  b",
        *["   b"] * (height - 1),
        "c  d",
    ]


@pytest.mark.parametrize(
    "html",
    [
        '<head><script>var a = "</p><p>no";</script><style>p {}</style><body>yes',
        "<p hidden>no<p>yes<template><p>no</template><dialog>no</dialog>",
        "<div style='DISPLAY : none'><b style='display:block'>no</b></div>yes",
        "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
        "<details>no<summary>yes</summary><p>no</details>",
        "<i class='a ad'>no</i><i id=x>no</i><b>yes</b><style>.ad, #x {display:none} @media print {b {display:none}}",
        "<svg/><svg><text>no</text></svg>yes<script>no",
    ],
)
def test_only_visible_text_is_rendered(html):
    assert render_html(html) == "yes"


@pytest.mark.parametrize(
    ("css", "html"),
    [
        (
            ".tab {display:none} .tab.on {display:block}",
            "<p class=tab>no<p class='on tab'>yes",
        ),
        (
            ".open .menu {display:block} .menu {display:none}",
            "<i class=menu>no</i><p class=open><b><i class=menu>yes",
        ),
        ("DIV > b {display:none}", "<div><b>no</b><i><b>yes</b></i></div>"),
        (".hide {display:none} .show {display:inline}", "<i class='show hide'>yes</i>"),
        ("#a {display:none} i.b.c {display:inline}", "<i id=a class='b c'>no</i>yes"),
        (
            "i {display:none !important} b {display:none}",
            "<i style=display:inline>no</i><b style=display:inline>yes",
        ),
        (
            ".js body.home > i {display:none} body {display:none}",
            "<html class=js><body class=home><i>no</i>yes",
        ),
        ("b:hover, i + b, b[x], .B, {display:none}", "<b class=b>yes</b>"),
        (
            "",
            "<style media=print>b {display:none}</style><style media=tv,screen>i {display:none}</style><b>yes<i>no",
        ),
    ],
)
def test_css_cascade_determines_visibility(css, html):
    assert render_html(f"<style>{css}</style>{html}") == "yes"


def test_preserves_all_text_in_malformed_html():
    rng = random.Random(0)
    tags = "p div b a li ul ol table tr td th caption tbody pre h1 br dd option".split()
    for _ in range(1000):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{n} " for n in range(40)
        )
        assert sorted(re.findall(r"w\d+", render_html(html))) == sorted(
            f"w{n}" for n in range(40)
        )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_renders_deeply_nested_html_without_truncation(opening):
    assert render_html(f"{opening}x " * 5000 + "<p hidden>x").count("x") == 5000


def test_extract_text_handles_edge_case_pages(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>a", "old"),
        (2, "<p>a", "old"),
        (3, "<p>word" * 50_000, "old"),
    ]
    pages = create_local_df(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
    ]
    assert Counter(map(tuple, extract_text(pages).collect())) == Counter(expected)
    assert extract_text(pages.limit(0)).collect() == []


def test_extracts_sample_page_text_without_scripts_or_styles(spark, source_dirs):
    texts = [
        row.text
        for row in jobs.extract_page_texts(spark, source_dirs["sample"]).collect()
    ]
    assert texts and all(
        "©" in text and "track(" not in text and "margin:" not in text for text in texts
    )
