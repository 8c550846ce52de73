"""Test article extraction across page layouts. The pages, including the malformed HTML, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import main_text, queries
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, fetch_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 25)
MENU = "<ul>" + '<li><a href="/">Home page</a>' * 6 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} {SECOND} End."

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
    "classes": f'<div id="menu">{MENU}</div><div class="x">{BODY}</div><div class="sideBar"><p>{NOISE * 9}</div>',
    "no hints": f"<div>{MENU}</div><div><p>{NOISE}</p></div><div>{BODY}</div><div><div><p>{NOISE}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>Title<br>{FIRST}<br><br>{SECOND}<br>End.<tr><td>{NOISE}</table>",
    "title beside the body": f"<div>{MENU}</div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}<p>End.</div>{MENU}",
    "blocks as divs": f"{MENU}<div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div><div>End.</div></div>{MENU}",
    "furniture inside": (
        f'<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><aside>{NOISE}</aside>'
        f"<p>{SECOND}<form><p>{NOISE}<input></form><p hidden>{NOISE}<p>End.</article>"
    ),
    "long comments": (
        f'<main><article>{BODY}</article><section id="comments"><article><p>{NOISE * 20}</article></section></main>'
    ),
    "unnamed comments": f"<article>{BODY}</article><div><article><p>{NOISE * 20}</article></div>",
    "body beside the mark": f"{MENU}<article><h1>Title</h1></article><div><p>{FIRST}<p>{SECOND}<p>End.</div>{MENU}",
    "continued": f"<article><h1>Title</h1><p>{FIRST}</article><article><p>{SECOND}<p>End.</article><p>{NOISE}",
    "unnamed menus inside the mark": f"<main><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div></main>",
    "long text beside a whole article": f"<article>{BODY}</article><div><p>{NOISE * 20}</div>",
    "wrappers": f'<form><div class="page sidebar-left">{MENU}<div>{BODY}</div><div class="sidebar">{NOISE}</div>',
    "layout flags": f'{MENU}<div class="with-sidebar no-comments">{BODY.replace("h1", "h2")}</div>',
    "unclosed menu": f"<nav>{MENU}<main>{BODY}",
    "scripts": (
        f'<title>{NOISE}</title><SCRIPT>if (a<b) s="<p>{NOISE}</p>"</SCRIPT><!-- <p>{NOISE} -->'
        f'<div title="a > b">{BODY}<style>p {{}}</style></div><script>{NOISE}'
    ),
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir) -> main_text.Extractor:
    return main_text.fit(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_and_without_learned_weights(learned, layout):
    assert (
        learned.article(LAYOUTS[layout])
        == main_text.Extractor().article(LAYOUTS[layout])
        == ARTICLE
    )


def test_handles_inline_markup_entities_and_whitespace(learned):
    page = '<article><p> un<b>broken</b>,\n\t<a href="/">a&nbsp;&amp;&#x20AC;&lt;p&gt;</a>. 1 < 2<li>é<li>&amp;amp;'
    assert learned.article(page) == "unbroken, a &€<p>. 1 < 2 é &amp;"


def test_learns_tag_weights_from_labelled_pages(spark):
    labelled = (
        f"<div><article><p>{FIRST}</p></article><address>Written by me</address></div>"
    )
    page = labelled.replace("<article>", "").replace("</article>", "")
    rows = [
        (labelled.replace("<div>", f'<div class="content" id="{n}">'),)
        for n in range(1500)
    ]
    extractor = main_text.fit(table(spark, rows, "html string"))
    assert main_text.Extractor().article(page).endswith("Written by me")
    assert extractor.article(page.replace("Written by me", "Me")) == FIRST


@given(st.lists(st.integers(-5, 5)))
def test_max_score_span_matches_brute_force(scores):
    span_start, span_end = main_text.find_max_score_span(scores)
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[span_start:span_end]) == max(sums)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <nav> <article> </div> <h1> <td> <!-- <script> =" a & &#9'.split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = main_text.Extractor().article("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark, learned):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        (3, "plain text", "plain text"),
        (3, "plain text", "plain text"),
        (4, "<div>" * 20_000 + "<p>word" * 50_000, " ".join(["word"] * 50_000)),
        (
            5,
            "<p>a &#" + "9" * 5000 + ";" + "<a " * 100_000,
            "a \N{REPLACEMENT CHARACTER}",
        ),
        (6, "<article>tied</article><article>even</article>", "tied"),
        (7, "<nav><article>", ""),
    ]
    result = main_text.extract_main_text(
        add_colliding_columns(
            table(spark, cases, "page_id long, html string, text string")
        ),
        learned,
    )
    assert_same_rows(result.select("page_id", "html", "text").collect(), cases)
    assert_colliding_columns_preserved(result)


def test_extracts_sample_articles_with_and_without_semantic_tags(
    spark, sample_dir, learned
):
    expected, untagged_matches = [], []
    for page_id, url, page in fetch_rows(sample_dir, "FROM pages"):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
        untagged_matches.append(
            learned.article(
                re.sub('<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page)
            )
            == text
        )
    assert_same_rows(queries.page_main_text(spark, sample_dir).collect(), expected)
    assert sum(untagged_matches) >= 0.95 * len(untagged_matches)
