"""Tests for HTML text extraction. The pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import pytest

from shopstrata.llm import jobs
from shopstrata.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from shopstrata.llm.minimum_cut import find_source_side
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns

FIRST = "The river rose for three days, and the town moved its market up the hill to the old church square."
SECOND_PARAGRAPH = "By the end of the week the stalls were back, although the traders say they liked the view from above."
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)
BOTH_PARAGRAPHS = f"{FIRST} {SECOND_PARAGRAPH}"

PAGES = {
    "semantic markup": (
        f"<header><h1>The Site</h1>{MENU_HTML}</header><main><article><header><h1>Flood</h1></header><p>{FIRST}"
        f"<aside>{SECOND_PARAGRAPH}</aside><div class='ad-slot'>{SECOND_PARAGRAPH}</div><p>No.<form>{SECOND_PARAGRAPH}<input></form>"
        f"<section id=comments><article><p>{SECOND_PARAGRAPH}</article></section></article><p>{SECOND_PARAGRAPH}</main>"
        f"<div class=cookieNotice>{SECOND_PARAGRAPH}</div><footer>{SECOND_PARAGRAPH}",
        f"Flood {FIRST} No.",
    ),
    "no markup to go by": (
        f"<div>{MENU_HTML}<div>Log in</div></div><div><h2>Flood</h2><p>{FIRST}</p><p>Then rain</p><p>{SECOND_PARAGRAPH}</p></div>"
        f"<div>{MENU_HTML}<div>Then rain</div></div>",
        f"Flood {FIRST} Then rain {SECOND_PARAGRAPH}",
    ),
    "class names": (
        f"<div id=sidebar>{SECOND_PARAGRAPH}</div><div class='post tag-social'>{FIRST}<p>Ok</div>",
        f"{FIRST} Ok",
    ),
    "a misleading class and many comments": (
        f"<article class=comments-open><h1>Flood</h1><p>Ok</article><div class=comments>{f'<p>{FIRST}' * 9}",
        "Flood Ok",
    ),
    "a form around everything": (
        f"<form>{MENU_HTML}<h1>Flood</h1><p>{FIRST}<p>{SECOND_PARAGRAPH}</form>",
        f"Flood {BOTH_PARAGRAPHS}",
    ),
    "teasers as the only articles": (
        f"<div><p>{FIRST}<p>{SECOND_PARAGRAPH}</div><div><article>More</article></div>",
        BOTH_PARAGRAPHS,
    ),
    "names that only look like boilerplate": (
        "<article><h2 id=related-work>Related work</h2><pre>x = 1 <span class=comment># one</span></pre>",
        "Related work x = 1 # one",
    ),
    "a table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{FIRST}<br>{SECOND_PARAGRAPH}</table>",
        BOTH_PARAGRAPHS,
    ),
    "links in the article": (
        f"<article><p>{FIRST}<p><a href=x>Map</a><p>{SECOND_PARAGRAPH}{MENU_HTML}",
        f"{FIRST} Map {SECOND_PARAGRAPH}",
    ),
    "an inline advert": (
        f"<article><p>{FIRST} <span class=advert>Buy</span> {SECOND_PARAGRAPH}",
        BOTH_PARAGRAPHS,
    ),
    "references and white space": (
        "<article><p> a&amp;lt;b\n\t&#233;&#x41;&nbsp;<b>c</b>d 1 < 2 &bogus; </p><pre>x\n  y</pre>",
        "a&lt;b éA cd 1 < 2 &bogus; x y",
    ),
    "things that are not text": (
        "<title>T</title><article><script>s='</p><p>x'</script><style>p{}</style><!-- <p>x --><noscript><p>x</noscript>"
        "<p hidden>x<p style='display: none'>x</p><![x]><button>x</button><svg/><p title='a>b'>Kept",
        "Kept",
    ),
    "fallback blocks inside a paragraph": (
        "<article><p>Ke<noscript><div>x</div></noscript><video><p>x</p></video><button><div>x</div></button>pt<hr>too",
        "Kept too",
    ),
    "inline elements that end inside boilerplate": (
        f"<article><b><aside><p>x</b> {SECOND_PARAGRAPH}</aside><span><div class=comments>x</span> {SECOND_PARAGRAPH}</div><p>{FIRST}",
        FIRST,
    ),
    "a link that ends inside a block": (
        f"<a href=x><div>Home</a><p>{FIRST}<p>{SECOND_PARAGRAPH}",
        BOTH_PARAGRAPHS,
    ),
    "a line break written as an end tag": ("<article><p>one</br>two", "one two"),
    "cut off in an end tag": ("<article><p>Kept</p", "Kept"),
    "endless markup without an end": ("<article><p>Kept" + "<?<!</a" * 100_000, "Kept"),
    "cut off in a tag": ("<article><p>Kept <a href='x", "Kept"),
    "cut off in a comment": ("<article><p>Kept <!-- note <p>more", "Kept"),
    "only boilerplate": (f"<nav>{MENU_HTML}</nav><footer>{FIRST}</footer>", ""),
    "no tags": (FIRST, FIRST),
    "deep nesting": ("<div>" * 30_000 + FIRST + "</span>" * 30_000, FIRST),
}


@pytest.fixture(scope="module")
def fitted(spark, larger_shop) -> BlockClassifier:
    return fit_block_classifier(jobs.read_table(spark, larger_shop, "pages"))


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_without_boilerplate(fitted, case):
    page, expected = PAGES[case]
    assert extract_page_text(page) == expected
    assert fitted != BlockClassifier() and extract_page_text(page, fitted) == expected


def test_minimum_cut_matches_brute_force():
    def compute_cut_cost(labels: tuple) -> tuple[int, int]:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), sum(labels)

    rng = random.Random(1)
    for _ in range(300):
        terminal_weights = [rng.randint(-9, 9) for _ in range(8)]
        edges = [
            (*rng.sample(range(8), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(16))
        ]
        assert compute_cut_cost(find_source_side(terminal_weights, edges)) == min(
            map(compute_cut_cost, product([False, True], repeat=8))
        )


def test_parser_handles_fuzzed_markup():
    rng = random.Random(2)
    fragments = [
        *"<>/&;#='\" !-[]?x\0",
        "<p",
        "</p>",
        "<li>",
        "<a href",
        "<nav>",
        "</div",
        "<script>",
        "<![",
        "&#9;",
    ]
    for _ in range(3000):
        text = extract_page_text(
            "<article>" + "".join(rng.choices(fragments, k=rng.randrange(25)))
        )
        assert text == " ".join(text.split())
    assert (
        extract_page_text(f"<article>a &#{'9' * 5000}; b")
        == "a \N{REPLACEMENT CHARACTER} b"
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 30_000 + "<p>End"
    rows = [(1, None), (2, ""), (None, FIRST), (3, FIRST), (3, FIRST), (4, long_page)]
    pages_df = with_conflicting_columns(
        create_documents_df(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    result_df = extract_main_text(pages_df, fit_block_classifier(pages_df)).select(
        "page_id", "text", "n_chars"
    )
    expected_texts = ["", "", FIRST, FIRST, FIRST, f"{FIRST} " * 30_000 + "End"]
    assert_same_rows(
        result_df.collect(),
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert (
        extract_main_text(
            pages_df.where("false"), fit_block_classifier(pages_df.where("false"))
        ).collect()
        == []
    )


def test_job_returns_article_text_for_each_page(spark, larger_shop):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in jobs.read_table(spark, larger_shop, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, larger_shop).collect()
    } == expected
