"""Tests for main-text extraction. Inline pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.llm.html_blocks import read_blocks
from saldora.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from saldora.llm.min_cut import solve_min_cut
from saldora.llm.queries import page_texts, read_corpus
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, html string"
ONE, TWO, ASIDE = (generate_text(45, seed) + "." for seed in range(3))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
STORY_TEXT = f"Title {ONE} Yes {TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id="comments"><article><p>{ASIDE * 9}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer><p>{ASIDE}</p></footer>""",
    "named": f"""<div class="cookie-notice">{ASIDE}</div><div class="page sidebar-right">
        <div class="postBody">{STORY}</div><div id="sidebar"><p>{ASIDE}</p></div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>Buy two now.</div><div><div>{STORY}</div></div>
        <div>{LINKS}</div><div>&copy; 2020 Somebody. <a href="/">Terms</a></div>""",
    "beside an article": f"""<div><div><p>{ASIDE * 9}</p></div></div>
        <article class="post has-comments tag-social">{STORY}</article>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved</table>",
    "interrupted": f"""<form><article><header><h1>Title</h1></header>
        <p>{ONE}<div class="ad">{ASIDE}</div>
        <p>Yes<form><label>Mail</label><input><button>Send</button></form><p hidden>{ASIDE}
        <p>{TWO}</p>{LINKS}</article></form>""",
    "wrapped, without a headline": f"""<nav>{LINKS}</nav><form><div class="layout sidebar-left">
        <article>{STORY.replace("h1", "h2")}</article><aside>{ASIDE}</aside></div></form>""",
    "with anchors and code": f"""<article><h1 id="binary-search">Title</h1><p>{ONE}</p>
        <pre><code><span class="token comment">Yes</span></code></pre><p>{TWO}</p></article>""",
    "with media": f"""<article>{STORY}<video src="x">Your browser shows no videos.</video>
        <div aria-label="Advertisement"><p>{ASIDE}</p></div></article>""",
    "counted comments": f"<div>{STORY}<h3>2 Comments</h3><div>{ASIDE}</div><p>{ASIDE}</p></div>",
    "comments in the article": f"""<article>{STORY}
        <section><h2>Comments</h2><article><p>{ASIDE}</p></article></section></article>""",
    "count under the headline": f"""<article><h1>Title</h1><h6>2 comments</h6>
        <p>{ONE}</p><p>Yes</p><p>{TWO}</p></article>""",
    "teaser": f"<main><article>{STORY}</article><div><h3>More</h3><p>{ASIDE}</p></div></main>",
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_block_classifier(read_corpus(spark, sample_dir, "pages"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=12
    ),
)
def test_min_cut_matches_brute_force(preferences, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(p) for p, label in zip(preferences, labels) if (p > 0) != label
        )
        pairwise_cost = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return unary_cost + pairwise_cost, sum(labels)

    assert tuple(solve_min_cut(preferences, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> c<br>d<P>e</p>f", ["ab c d", "e", "f"]),
        ("<p> x &amp;lt; &#233;&#x1F600;\n\t&copy y </p>", ["x &lt; é😀 © y"]),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><style>p{}</style>x',
            ["x"],
        ),
        ('<a title="a>b" href=x>1 < 2 > 0</a></div></span><svg/>z', ["1 < 2 > 0", "z"]),
        ("x<script>never closed", ["x"]),
        ("x<p class='never closed", ["x"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(weights, layout):
    page = f"<html><body>{LAYOUTS[layout]}</body></html>"
    assert (
        main_text(page, weights)
        == main_text(page, list(PRIOR_WEIGHTS.values()))
        == STORY_TEXT
    )


def test_keeps_article_section_titled_comments(weights):
    page = f"<article><h1>Title</h1><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p></article>"
    assert main_text(page, weights) == f"Title {ONE} Comments {TWO}"


def test_does_not_fall_back_to_comments_or_teasers(weights):
    boilerplate = f"<article><p>{ASIDE}</p></article>"
    assert (
        main_text(f"<article></article><div id='comments'>{boilerplate}</div>", weights)
        == ""
    )
    assert main_text(f"<aside>{boilerplate}</aside>", weights) == ""


def test_smoothing_keeps_block_rejected_by_classifier(weights, monkeypatch):
    page = f"<body><div><p>{ONE}</p><div>Ok</div><p>{TWO}</p></div></body>"
    assert main_text(page, weights) == f"{ONE} Ok {TWO}"
    monkeypatch.setattr("saldora.llm.main_text.SMOOTHNESS", (0, 0))
    assert main_text(page, weights) == f"{ONE} {TWO}"


def test_long_and_deeply_nested_pages_are_not_truncated(weights):
    assert main_text(f"<article>{STORY * 5000}", weights) == " ".join(
        [STORY_TEXT] * 5000
    )
    nested_page = "<div>" * 50_000 + STORY + "</i>" * 50_000 + "<a " * 50_000
    assert main_text(nested_page, weights) == STORY_TEXT


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    page = f"<article>{STORY}</article><nav>{LINKS}</nav>"
    rows = [(1, None), (2, ""), (3, page), (3, page), (None, page), (4, "<nav>x</nav>")]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "text", "example"
    )
    actual = extract_main_text(pages_df, fit_block_classifier(pages_df)).collect()
    assert len(actual) == 6 and preserves_conflicting_columns(actual)
    assert all(row.text == (STORY_TEXT if row.html == page else "") for row in actual)


def test_empty_input_falls_back_to_prior_weights(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert fit_block_classifier(empty_df) == list(PRIOR_WEIGHTS.values())
    assert extract_main_text(empty_df, list(PRIOR_WEIGHTS.values())).collect() == []


def test_extracts_articles_from_sample_corpus(spark, sample_dir):
    expected = []
    for page_id, url, page in read_corpus(spark, sample_dir, "pages").collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)
