import html
import re

import pytest

from hazeline.llm import queries
from hazeline.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    stored,
)

ONE = generate_text(1, 6)
TWO = generate_text(2, 4)
THREE = generate_text(3, 5)
LINKS_HTML = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(30))
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(seed, 7)}</p></div>" for seed in range(10, 30)
)

PAGES = {
    "names that tell nothing": (
        f"<div class=a><ul>{LINKS_HTML}</ul></div><div class=b>Buy now, pay later.</div>"
        f"<div class=c><h2>Title</h2><p>{ONE}<p>Short.<ul><li>x<li>y</ul><p>{TWO}</div>"
        f"<div class=d><h3>About</h3><p>{generate_text(4, 1)}</p></div><div class=e>All rights kept.</div>",
        f"Title {ONE} Short. x y {TWO}",
    ),
    "a table as layout": (
        f"<table><tr><td class=l><ul>{LINKS_HTML}</ul><td class=m>{ONE}<br><br>{TWO}"
        "<td class=r>Win a prize!<tr><td>Imprint</table>",
        f"{ONE} {TWO}",
    ),
    "comments longer than the article": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{TWO}</p>"
        f'<aside>{ONE}</aside></article><section id="comments">{COMMENTS_HTML}</section></main>'
        f"<form><p>{THREE}</p></form><div class=cookieBar>{THREE}</div><footer>{ONE}</footer>",
        f"Title {TWO}",
    ),
    "a wrapper named like furniture": (
        '<div class="content-sidebar-wrap"><div class="post tag-social">'
        "<h1><a href=/>Title</a></h1>"
        f'<div class=entry><p>{ONE}</p><div class="ad-slot">{TWO}</div><p>{THREE}</p></div></div>'
        f"<div class=sidebar><p>{TWO}</p></div></div>",
        f"Title {ONE} {THREE}",
    ),
    "a form around everything": (
        f"<form><nav>{LINKS_HTML}</nav><div><p>{ONE}</p></div></form>",
        ONE,
    ),
    "inline markup and references": (
        "<p>A<b>b</b>c &amp;amp; <a href='>'>d</a>&#233;&#x21;\n\t&lt;p&gt;<br>e<!-- <p>f -->"
        '<script>write("</p>g")</script><span hidden>h</span>&nbsp;i</p><style>p{}</style>',
        "Abc &amp; dé! <p> e i",
    ),
    "tables and code in an article": (
        f"<article><p>{ONE}<table><tr><td>1<td>2</table><pre>x <span class=comment># y</span></pre>"
        f"<ul>{LINKS_HTML}</ul></article>",
        f"{ONE} 1 2 x # y",
    ),
    "no article": (
        f"<title>T</title><nav>{LINKS_HTML}</nav><div class=ad>Buy.</div><footer>F.",
        "",
    ),
    "deep nesting": ("<div>" * 20_000 + ONE, ONE),
    # Synthetic, deliberately malformed HTML.
    "a cut-off tag": (f"<p>{ONE} <a href='/x", ONE),
    "a cut-off comment": (f"<p>{ONE} <!-- {TWO}", ONE),
    "broken markup": (
        f"</div></p><![bogus]><p>{ONE}</b></td>&#{'0' * 5000}65;",
        f"{ONE}A",
    ),
}


@pytest.mark.parametrize(("page", "expected"), PAGES.values(), ids=PAGES)
def test_extracts_article_text(page, expected):
    assert extract_page_text(page) == expected


def test_ratio_threshold_applies_without_semantic_markup():
    page, _ = PAGES["names that tell nothing"]
    assert "Buy now" in extract_page_text(page, threshold=0.01)


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "bare"),
        (3, "<p>x"),
        (3, "<p>x"),
        (4, f"<p>{ONE}" * 5000),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare"),
        (3, "x"),
        (3, "x"),
        (4, " ".join([ONE] * 5000)),
    ]
    for input_rows, expected_rows in ((rows, expected), ([], [])):
        pages = documents(spark, input_rows).selectExpr("*", "text as html")
        assert collect_sorted_rows(
            extract_main_text(pages), "doc_id", "text"
        ) == sort_rows(expected_rows)


def test_query_returns_text_of_each_article_element(spark, corpus_folder):
    expected = []
    for page_id, url, page in stored(corpus_folder, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, corpus_folder)) == sort_rows(
        expected
    )
