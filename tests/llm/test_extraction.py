"""Test main-text extraction: min-cut optimality and boilerplate removal on synthetic pages."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coursepulse.llm import extraction
from coursepulse.llm.corpus import read_corpus_table
from coursepulse.llm.extraction import (
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from coursepulse.llm.html_blocks import extract_text_blocks
from coursepulse.llm.mincut import min_cut_labels
from coursepulse.llm.queries import page_main_texts
from tests.llm.support import row_multiset
from tests.support import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town stood a metre deep in water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the old bridge will stay closed for several weeks."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)
COMMENT_HTML = "<p>I have lived there for thirty years and have never seen anything like it at all.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{COMMENT_HTML * 5}</article></section></main>"
    f"<aside>{COMMENT_HTML}</aside><form>{COMMENT_HTML}<button>Send</button></form>"
    f"<footer>{COMMENT_HTML}</footer>",
    "classes": f'<div class="page has-sidebar"><div id="cookieNotice">{COMMENT_HTML}</div>'
    f'<div class="post-content">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_HTML}</div></div>'
    f'<div class="sidebar">{COMMENT_HTML * 3}</div></div>',
    "bare": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><p>© 2024 Daily</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "nameless": f"<div><h1>Daily</h1><ul>{NAV_LINKS_HTML}</ul></div><div>{COMMENT_HTML}</div><div><div>{ARTICLE_HTML}"
    f"</div><div><h3>9 replies</h3>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 9}</div></div>",
    "other articles": f"<div><article>{COMMENT_HTML}</article></div>"
    f"<article>{ARTICLE_HTML}<div>{f'<article>{COMMENT_HTML}</article>' * 3}</div></article>",
    "page form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "named wrapper": f'<div class="content-sidebar-wrap"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{COMMENT_HTML * 3}</div></div>',
    "named article": f'<header><h1>Daily</h1>{COMMENT_HTML * 2}</header><div class="sidebar-right">'
    f'<article class="comments-open">{ARTICLE_HTML}</article><div id=comments>{COMMENT_HTML * 9}</div></div>',
    "unended menu": f"<body><nav><ul>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}</article>"
    f"<footer>{COMMENT_HTML}</footer></body>",
    "titled": f"<title>Flood | Co</title><div><h3>Us</h3>{COMMENT_HTML * 3}</div>"
    f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "flat comments": f"<div>{ARTICLE_HTML}<div><h3>Kommentare (30)</h3>{COMMENT_HTML * 30}</div></div>",
    "labelled advert": "<div><p>We use cookies to remember your choices and to count our visitors."
    f"</div><div>{ARTICLE_HTML.replace('<p>Why', '<div>Advertisement</div><p>Why')}</div>",
    "headed comments": f"<div>{ARTICLE_HTML}</div><div id=comments><h1>Replies</h1>{COMMENT_HTML * 9}</div>",
}


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_block_classifier(
        read_corpus_table(spark, sample_dir, "pages"), max_pages=100
    )


@given(st.lists(st.integers(-9, 9), min_size=2, max_size=8), st.data())
def test_min_cut_finds_optimal_labels(gains, data):
    nodes = st.integers(0, len(gains) - 1)
    candidate_edges = data.draw(
        st.lists(st.tuples(nodes, nodes, st.integers(0, 9)), max_size=16)
    )
    edges = [edge for edge in candidate_edges if edge[0] != edge[1]]

    def score_labels(labels):
        cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(gain * label for gain, label in zip(gains, labels)) - cut_cost, -sum(
            labels
        )

    best_labels = max(product([False, True], repeat=len(gains)), key=score_labels)
    assert min_cut_labels(gains, edges) == list(best_labels)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x41;&#66; &copy &nope; 1 < 2",
            ["<p> &amp; AB © &nope; 1 < 2"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<p title="a>b">c</p><p hidden>d</p><p style="display: none">e</p>f',
            ["c", "f"],
        ),
        (
            "<b><p>a</b>b</p></div></i><svg/><svg><g>c</g></svg>d<![if x]><a href=",
            ["ab", "d"],
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;<!-- never closed", ["�A"]),
    ],
    ids=["inline", "references", "raw text", "hidden", "broken", "long numbers"],
)
def test_extracts_text_blocks(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_from_each_layout(weights, layout):
    expected = f"Flood\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"
    assert main_text(LAYOUTS[layout]) == expected
    assert main_text(LAYOUTS[layout], weights) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Daily</h1>{COMMENT_HTML * 3}</header><article></article>",
        f"<div id=masthead><h1>Daily</h1>{COMMENT_HTML}</div><div id=comments>{COMMENT_HTML * 9}</div>",
    ],
    ids=["header", "comments"],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""


def test_article_headings_are_not_boilerplate_markers():
    page = f"<div>{ARTICLE_HTML}<h2 id=social-costs>Social costs</h2><h2>Comments</h2><p>{FIRST_PARAGRAPH}</div>"
    assert main_text(page).split("\n")[-3:] == [
        "Social costs",
        "Comments",
        FIRST_PARAGRAPH,
    ]


def test_keeps_sections_lists_and_quotes_without_content_markers(weights):
    page = (
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>"
        "<div><h2>Closed</h2><ul><li>The bridge<li>Schools</ul><blockquote><p>We will rebuild."
        f"</blockquote></div></div><div><h3>About us</h3>{COMMENT_HTML}</div>"
    )
    expected = [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
        "Closed",
        "The bridge",
        "Schools",
        "We will rebuild.",
    ]
    assert (
        main_text(page).split("\n") == main_text(page, weights).split("\n") == expected
    )


def test_smoothing_keeps_block_rejected_by_classifier(monkeypatch):
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p>See <a href=/map>the map</a></p><p>{SECOND_PARAGRAPH}</p></div>"
    assert "See the map" in main_text(page)
    monkeypatch.setattr(extraction, "SMOOTHNESS", 0)
    assert "See the map" not in main_text(page)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    articles = (
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    )
    expected = Counter((*row, len(row[2])) for row in articles)
    assert row_multiset(page_main_texts(spark, sample_dir)) == expected


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<article>🙂</article>")] * 2,
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "u", "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000),
        (5, "u", "<article>" + "<div><i>" * 20_000 + FIRST_PARAGRAPH),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).withColumns(
        {"text": lit(0), "draw": lit("extra")}
    )
    assert row_multiset(extract_main_text(pages_df), "page_id", "n_chars") == {
        (1, 0): 1,
        (None, 0): 1,
        (2, 1): 2,
        (3, 0): 1,
        (4, 20_000 * (len(FIRST_PARAGRAPH) + 1) - 1): 1,
        (5, len(FIRST_PARAGRAPH)): 1,
    }
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0
