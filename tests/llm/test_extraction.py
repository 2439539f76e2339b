"""Tests for min-cut optimality and main text extraction from synthetic pages in several layouts."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    label_blocks,
    train_block_classifier,
)
from shelfline.llm.mincut import min_cut_source_side
from shelfline.llm.page_blocks import parse_blocks
from shelfline.llm.queries import read_table
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The ferry to the outer islands will run all winter, the harbour board said after a long meeting."
SECOND_PARAGRAPH = "Fares stay as they are, though the last boat of the day will leave an hour earlier than in summer."
ARTICLE = ["Ferry news", FIRST_PARAGRAPH, "Good", SECOND_PARAGRAPH]
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH.replace('harbour board', '<a href=/b>harbour <i>board</i></a>')}<p>Good</p><p>{SECOND_PARAGRAPH}</p>"
BODY = f"<h1>Ferry news</h1>{PARAGRAPHS}"
NAV_LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>"
        for name in ("Home", "Local news", "Weather")
    )
    + "</ul>"
)
COMMENT_PARAGRAPH = "<p>I have taken this boat for twenty years, and I must say that it was never once on time. Not once!</p>"
COOKIE_NOTICE = "This site uses cookies to give you the best experience. By staying you agree to that."
TEASER = f"<article><h2><a href=/x>More</a></h2>{COMMENT_PARAGRAPH}</article>"
COMMENT = f"<div class=e><span>Ann, 3 May</span>{COMMENT_PARAGRAPH}</div>"
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Ferry</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>The Coast Paper</h1><nav>{NAV_LINKS}</nav></header><!-- ad --><main><article>{BODY}
        <footer>Filed under boats.</footer></article><aside>{COMMENT_PARAGRAPH}</aside></main><footer>{COOKIE_NOTICE}</footer>""",
    "named divs": f"""<body class="has-sidebar"><div id="cookieBanner">{COOKIE_NOTICE}</div><div class="top-menu">{NAV_LINKS}</div>
        <div class="wrap with-sidebar"><div class="post">{BODY}</div><div id="comments">{COMMENT_PARAGRAPH * 9}</div>
        <div class="sidebar">{COMMENT_PARAGRAPH}</div></div><div class="site_footer">{COOKIE_NOTICE}</div>""",
    "nameless divs": f"""<div><div>{NAV_LINKS}</div><div>{COOKIE_NOTICE}</div></div><div><div><h1>Ferry news</h1>
        <div>{PARAGRAPHS}</div></div><div><h3>5 opinions</h3>{f"<div><b>Ann</b>{COMMENT_PARAGRAPH}</div>" * 5}</div></div>
        <div>Copyright The Coast Paper</div>""",
    "table": f"<table><tr><td colspan=2>The Coast Paper<tr><td>{NAV_LINKS}<td>{BODY}<tr><td>{COOKIE_NOTICE}</table>",
    "inside a form": f"<form><nav>{NAV_LINKS}</nav><div>{BODY}</div><footer>{COOKIE_NOTICE}</footer></form>",
    "cluttered article": f"""<article><header><h1>Ferry news</h1><p>By Ann, 3 May</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy a boat of your own today.</div><p>Good</p><p hidden>Unseen.</p><p>{SECOND_PARAGRAPH}</p>{NAV_LINKS}
        <form><label>Your mail</label><input><button>Send</button></form><article>{COMMENT_PARAGRAPH}</article></article>""",
    "teasers": f"<main><article>{BODY}</article>{TEASER * 4}</main>",
    "nameless comments": f"""<title>Ferry news | Coast</title><div class=a><h1>Coast</h1>{NAV_LINKS}</div>
        <div class=b><h2>Ferry news</h2><div class=c>{PARAGRAPHS}</div><div class=d>{COMMENT * 6}</div></div>""",
    "misleading name": f"""<title>Ferry news</title><div class="story ad-free">{BODY}</div>
        <div class=sidebar>{COMMENT_PARAGRAPH * 9}</div>""",
    "in two parts": f"""<div class=a>{NAV_LINKS}</div><h1>Ferry news</h1><div class=b><p>{FIRST_PARAGRAPH}<p>Good</div>
        <div class=c><a href=/buy>Buy a boat</a></div><div class=b><p>{SECOND_PARAGRAPH}{NAV_LINKS}</div>
        <div class=d>{COOKIE_NOTICE}</div>""",
    "line breaks": f"<nav>{NAV_LINKS}</nav><div><h1>Ferry news</h1>{FIRST_PARAGRAPH}<br><br>Good<br> <br/>{SECOND_PARAGRAPH}</div>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def trained(spark, medium):
    return train_block_classifier(read_table(spark, medium, "pages"), max_pages=100)


def extract_main_blocks(html, weights=PRIOR_WEIGHTS):
    blocks = parse_blocks(html)
    return [
        block.text
        for block, is_content in zip(blocks, label_blocks(blocks, weights))
        if is_content
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3)),
)
def test_min_cut_matches_brute_force(preferences, edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]

    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            preference for preference, label in zip(preferences, labels) if label
        ), sum(labels)

    assert compute_cost(min_cut_source_side(preferences, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(trained, layout):
    assert (
        extract_main_blocks(LAYOUTS[layout])
        == extract_main_blocks(LAYOUTS[layout], trained)
        == ARTICLE
    )


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    link = "<p><a href=/t>Timetable</a></p>"
    assert extract_main_blocks(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    ) == [FIRST_PARAGRAPH, "Timetable", SECOND_PARAGRAPH]
    assert extract_main_blocks(
        f"<article><p>{FIRST_PARAGRAPH}</p><div>{link * 3}</div></article>"
    ) == [FIRST_PARAGRAPH]


def test_decodes_html_entities_and_collapses_whitespace():
    html = "<article><p> Fish &amp;\n chips&#33; &lt;b&gt; caf&eacute;<br>an<b>d</b>&nbsp;tea<pre>a\t b</pre>end"
    assert extract_main_blocks(html) == ["Fish & chips! <b> café and tea", "a b", "end"]


def test_returns_one_row_per_input_row_for_edge_cases(spark, trained):
    long_html = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    edge_cases = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav>",
        "<p class='open",
        "<![odd[ x ]]></div></p>",
        "<div>" * 5000,
    ]
    rows = [
        *enumerate(edge_cases),
        (None, BODY),
        (7, BODY),
        (7, BODY),
        (8, long_html),
        (9, "<div>" * 5000 + FIRST_PARAGRAPH),
    ]
    pages_df = create_documents_df(
        spark, [(*row, None) for row in rows], "page_id long, html string, url string"
    )
    article = "\n\n".join(ARTICLE)
    expected = [
        (None, article),
        *((n, "") for n in range(6)),
        (7, article),
        (7, article),
    ]
    expected += [(8, "\n\n".join([FIRST_PARAGRAPH] * 20_000)), (9, FIRST_PARAGRAPH)]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, trained), "page_id", "text")
        == expected
    )
    assert (
        extract_main_text(pages_df.limit(0)).isEmpty()
        and train_block_classifier(pages_df.limit(0)) == PRIOR_WEIGHTS
    )
