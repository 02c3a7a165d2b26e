"""Test main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm.extraction import extract_article, extract_pages, page_texts
from tests.catalogues import make_df
from tests.compare import fetch, sorted_rows
from tests.llm.corpora import random_text

FIRST, SECOND, THIRD = (
    f"{random_text(n, 20)}, {random_text(n + 9, 20)}." for n in range(3)
)
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"{FIRST}\n{SECOND}\n{THIRD}"
BOILERPLATE = f"<p>{random_text(5, 30)}, {random_text(6, 30)}, {random_text(7, 30)}</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 12)}, more</a>' for n in range(12))


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><ul>{LINKS}</ul></nav><article>{PARAGRAPHS}</article><footer>{BOILERPLATE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{PARAGRAPHS}</div><div>Imprint and terms</div>",
        f'<div class="post">{PARAGRAPHS}</div><div id="userComments">{BOILERPLATE * 30}</div>',
        f"<div>{PARAGRAPHS}</div><section id=comments><article>{BOILERPLATE * 30}</article></section>",
        f'<div class="cookie-notice">{BOILERPLATE}</div><div class="has-sidebar">{PARAGRAPHS}</div>',
        f'<div class="sidebar-layout"><main>{PARAGRAPHS}</main><aside>{BOILERPLATE}</aside></div>',
        f"<div id=sidebar-wrap><h1><img></h1>{PARAGRAPHS}</div><footer>{BOILERPLATE}</footer>",
        f"<form><div><article>{PARAGRAPHS}</article></div></form>",
        f"<div><section><p>{FIRST}<p>{SECOND}</section><section><p>{THIRD}</section></div>",
        f"<div><p>{FIRST}</p><div class=story><p>{SECOND}</p></div><p>{THIRD}</p></div>",
        f"<div><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div><div>Imprint</div>",
        f"<div class=k><p>{FIRST}<p>{SECOND}</div><div><p>Buy now</div><div class=k><p>{THIRD}",
        f"<div class=a>{PARAGRAPHS}</div><div class=b>{f'<div>A reader{BOILERPLATE}</div>' * 3}</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br><br>{SECOND}<br> <br>{THIRD}</table>",
        f"<article><p>{FIRST}<span class=ad>Buy now</span></p><div class=advert>{BOILERPLATE}</div>"
        f"<p>{SECOND}</p><ul>{LINKS}</ul><form>Name <input><button>Go</button></form>"
        f"<p hidden>no</p><p style='display: none'>no</p><!-- no --><p>{THIRD}</article>",
        f"<script>let a = '</p><p>no';</script><style>p {{}}</style><title>no</title>{PARAGRAPHS}",
        f'<div><p><b>{FIRST}<br><p>{SECOND}</i></span><![odd]><p>{THIRD}<a href="cut',
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_article(page) == ARTICLE


def test_preserves_block_order_and_strips_markup():
    page = (
        "<header><h1>Site</h1></header><article><header><h1> A &amp;\n B </h1>by me</header>"
        "<p>x<b>y</b>&nbsp;<a href=/>z</a><br>&lt;p&gt; &#233;&#x1F3AC;</p>"
        "<ul><li>one<li>two</ul>loose<blockquote>Ok.</blockquote></article>"
    )
    assert extract_article(page) == "A & B\nxy z <p> é🎬\none\ntwo\nloose\nOk."


def test_selects_first_container_on_tie():
    containers = (
        f"<div><div class=post><p>{word} {FIRST}</div>x</div>"
        for word in ("one", "two")
    )
    assert extract_article("".join(containers)) == f"one {FIRST}"


def test_long_deeply_nested_page_is_not_truncated():
    page = "<div>" * 20_000 + f"<p>{FIRST}" * 5_000 + "<p>The end."
    assert extract_article(page) == f"{FIRST}\n" * 5_000 + "The end."


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![]- a='\"", "<p>", "</div>", "<li>", "<td>", "<svg/>"]
        )
    )
)
def test_malformed_markup_yields_normalized_lines_without_error(fragments):
    lines = extract_article("".join(fragments)).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_returns_text_for_every_row_including_nulls_and_duplicates(spark):
    schema = "page_id long, html string, text int, n_chars string"
    rows = [
        (None, None),
        (1, ""),
        (2, "<nav>menu</nav>"),
        (3, "<p>🎬", 7, "x"),
        (3, "<p>🎬"),
    ]
    expected = [(None, "", 0), (1, "", 0), (2, "", 0), (3, "🎬", 1), (3, "🎬", 1)]
    assert sorted_rows(extract_pages(make_df(spark, rows, schema))) == expected
    assert extract_pages(make_df(spark, [], schema)).count() == 0


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = fetch(sample_dir, "SELECT page_id, url, html FROM pages ORDER BY 1")
    expected = [
        (page_id, url, text := extract_expected_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert sorted_rows(page_texts(spark, sample_dir)) == expected
