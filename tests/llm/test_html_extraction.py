"""Tests for wrapper induction on synthetic sites, with and without semantic markup."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import jobs
from daybook.llm.html_extraction import extract_articles
from daybook.llm.structures.page_tree import parse_page
from daybook.llm.structures.page_wrapper import extract_main_texts
from daybook.sources.storage import session_setting
from tests.llm.corpora import (
    conflicting_columns_preserved,
    mutate_text,
    random_words,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <button> </button> <h1> <article> <script>".split()
HTML_FRAGMENTS += ["<!--", "<", "=", "'", "x"]


def extract_texts(*sources):
    return extract_main_texts([parse_page(source) for source in sources])


def article(rng):
    return [
        random_words(rng, 4),
        *(random_words(rng, 30) for _ in range(rng.randint(2, 5))),
    ]


def make_non_semantic_page(rng, blocks):
    """Build a page whose boilerplate can be distinguished from the article only by repetition across the site."""
    optional_promo = "<div><h4>Only today</h4><ul><li>Free delivery</li></ul></div>" * (
        rng.random() < 0.5
    )
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    links = "".join(f"<li><a href=/>{random_words(rng, 5)}</a></li>" for _ in range(3))
    return (
        f"<div>The Daily Example</div><div><h1>{blocks[0]}</h1><div>Offer number {rng.randrange(3)}, just for you</div>"
        f"{optional_promo}{body}<p>Thanks for reading.</p><ol>{links}</ol></div>"
        f"<div><p>{random_words(rng, 9)}</p></div><div>Imprint</div>"
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;&amp;lt;&#x41;<p>1 < 2",
            ["a bc d e &lt;A", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">text</P>',
            ["text"],
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>next</article><footer>f",
            ["T", "open", "next"],
        ),
        (
            "<article>x<ul><li>a<li>b</ul>y<table><tr><td>c<td>d</table></article>",
            ["x", "a", "b", "y", "c", "d"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1><p>By X</header><p>a</article>",
            ["T", "a"],
        ),
        (
            "<article><p>a<span class=ad>buy</span> b<form><p>c</form><p hidden>d</article>",
            ["a b"],
        ),
        (
            "<main><p>a</p><section id=comments><article><p>a much longer comment</article></section></main>",
            ["a"],
        ),
        (
            "<form><div class='has-sidebar'><main><p>a</main><aside>b</aside></div></form>",
            ["a"],
        ),
        ("<nav><p>menu</nav><footer>end</footer>", []),
        ("plain text", ["plain text"]),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
)
def test_extracts_blocks_from_single_page(source, blocks):
    assert extract_texts(source) == [blocks]


def test_removes_constant_rotating_and_link_boilerplate():
    rng = random.Random(0)
    articles = [article(rng) for _ in range(30)]
    sources = [make_non_semantic_page(rng, blocks) for blocks in articles]
    assert extract_texts(*sources) == articles
    assert "Thanks for reading." in extract_texts(sources[0])[0]


def test_duplicates_and_shared_paragraphs_are_not_boilerplate():
    rng = random.Random(1)
    shared_article = article(rng)
    near_duplicates = [
        [*shared_article[:-1], mutate_text(rng, shared_article[-1], 1)]
        for _ in range(20)
    ]
    common_opening = [article(rng) for _ in range(20)]
    for blocks in common_opening[::2]:
        blocks.insert(1, "A common opening.")
    for articles in (
        [shared_article] * 5,
        near_duplicates,
        common_opening,
        [*common_opening, *[shared_article] * 200],
    ):
        sources = (
            f"<article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"
            for blocks in articles
        )
        assert extract_texts(*sources) == articles


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_texts(
        "<article>" + "".join(f"<h2>{n}</h2><p>text" for n in range(10_000))
    )[0][-2:] == ["9999", "text"]
    assert extract_texts("<div>" * 5_000 + "deep") == [["deep"]]


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=5))
@settings(deadline=None, max_examples=300)
def test_malformed_html_yields_non_empty_trimmed_blocks(sources):
    assert all(
        block and block == block.strip()
        for blocks in extract_texts(*sources)
        for block in blocks
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_splits_skewed_host_and_preserves_all_rows(spark, threshold):
    rng = random.Random(2)
    articles = [article(rng) for _ in range(150)]
    rows = [
        (n, f"HTTPS://Big.example:443/{n}", make_non_semantic_page(rng, blocks))
        for n, blocks in enumerate(articles)
    ]
    edge_case_rows = [
        (None, None, "<p>😀 x"),
        (200, "http://big.example", None),
        (201, "::", ""),
        rows[0],
    ]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        pages_df = with_conflicting_columns(
            spark.createDataFrame(rows + edge_case_rows, PAGES_SCHEMA), "text"
        )
        result = extract_articles(pages_df, cohort_pages=50).collect()
    expected = {
        **dict(enumerate(map("\n".join, articles))),
        None: "😀 x",
        200: "",
        201: "",
    }
    assert len(result) == len(rows + edge_case_rows) and conflicting_columns_preserved(
        result
    )
    assert all(
        (row.text, row.n_chars) == (expected[row.page_id], len(expected[row.page_id]))
        for row in result
    )


def test_detects_boilerplate_when_duplicates_dominate_host(spark):
    rng = random.Random(3)
    articles = [article(rng) for _ in range(50)]
    articles += [
        [*articles[1][:-1], mutate_text(rng, articles[1][-1], 1)] for _ in range(300)
    ]
    sources = [make_non_semantic_page(rng, blocks) for blocks in articles]
    articles, sources = articles + articles[:1] * 10_000, sources + sources[:1] * 10_000
    rows = [(n, f"https://big.example/{n}", source) for n, source in enumerate(sources)]
    result = sorted(
        extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    )
    assert (
        sum(
            row.text.split("\n") != blocks
            for row, blocks in zip(result, articles, strict=True)
        )
        == 0
    )


def test_job_extracts_sample_articles(spark, sample_dir):
    def extract_expected_blocks(source):
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                for part in parts
            ),
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    result = {
        row.page_id: (row.url, row.text)
        for row in jobs.page_articles(spark, sample_dir).collect()
    }
    assert result == {
        row.page_id: (row.url, "\n".join(extract_expected_blocks(row.html)))
        for row in pages
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
