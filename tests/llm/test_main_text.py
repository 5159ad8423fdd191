"""Tests for main-text extraction on synthetic pages held out from training."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chatyard.llm.html_examples import (
    generate_layout_examples,
    select_self_labelled_pages,
)
from chatyard.llm.html_tokens import tokenize
from chatyard.llm.main_text import (
    SIGNS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
)
from tests.llm.corpus import collect_sorted, prose, with_extra_columns
from tests.rows import frame, values

TITLE = prose("title", 5)
FIRST = prose(1, 70)
SECOND = prose(2, 45)
LAST = "The end."
ARTICLE_TEMPLATE = f"<h1>{TITLE}</h1><p>{FIRST}</p>{{}}<p>{SECOND}</p><p>{LAST}</p>"
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 8 + "</ul>"
BLURB = prose("blurb", 14)
COMMENT = f"<p>{prose('comment', 200)}</p>"

HTML_FRAGMENTS = '<p>|</p>|<nav>|</nav>|<div|>|<h1>|<article>|<!--|x |&#|="|<'.split(
    "|"
)
PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>"
    f"{ARTICLE_TEMPLATE.format(f'<aside>{BLURB}</aside>')}<footer>{BLURB}</footer></article>"
    f"<section><article>{COMMENT}</article></section></main><footer>{BLURB}</footer>",
    "named boxes": f"<div class='sidebar-left'><div id=cookieNotice><p>{BLURB}</p></div>"
    "<div class='no-ads tag-social'>"
    f"{ARTICLE_TEMPLATE.format(f'<div class=ad-slot>{BLURB}</div>')}</div></div>"
    f"<div class='comments'><p>{BLURB}</p></div>",
    "nameless boxes": f"<div class=a1>{MENU}</div><div class=a2>{BLURB}</div><div class=a3>"
    f"{ARTICLE_TEMPLATE.format('<div><img src=x></div>')}</div><div class=a4><h3>More</h3>{MENU}</div>"
    f"<div class=a5><div><p>{BLURB}</p></div><div><p>{BLURB}</p></div></div>",
    "sections": f"<div>{BLURB}</div><div><div><h1>{TITLE}</h1></div><section><p>{FIRST}</section>"
    f"<section><p>{SECOND}</section><section><p>{LAST}</section></div><div><p>{BLURB}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_TEMPLATE.format('')}<td>{BLURB}</table>"
    f"<center>{BLURB}</center>",
    "one big form": f"<form><nav>{MENU}</nav>"
    f"<div>{ARTICLE_TEMPLATE.format('<button>Like</button>')}</div></form>",
    "article with a header": f"<ARTICLE><HEADER><H1>{TITLE}</H1></HEADER><P>{FIRST}<P>{SECOND}"
    f"<form><label>{BLURB}</label></form><p hidden>{BLURB}<P>{LAST}</ARTICLE>{COMMENT}",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_weights(
        generate_layout_examples(spark).withColumn("origin", lit("generated"))
    )


@pytest.fixture
def extract(spark, weights):
    def extract_texts(*pages):
        pages_df = with_extra_columns(
            frame(spark, "page_id long, html string", enumerate(pages)), "text"
        )
        rows = collect_sorted(extract_main_text(pages_df, weights), "page_id")
        assert all(
            row["n_chars"] == len(row["text"]) and row["row"] == "extra" for row in rows
        )
        return [row["text"] for row in rows]

    return extract_texts


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    spans = combinations(range(len(scores) + 1), 2)
    assert sum(scores[find_max_subarray(np.array(scores))]) == max(
        [0, *(sum(scores[a:b]) for a, b in spans)]
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_token_offsets_are_sorted_for_arbitrary_markup(fragments):
    offsets = [token.offset for token in tokenize("".join(fragments))]
    assert offsets == sorted(offsets)


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert (np.sign(weights) == SIGNS).all() and len(set(weights)) > 20


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_full_article_without_boilerplate(extract, layout):
    head = (
        "<!DOCTYPE html><html><head><title>Tab</title><script>w('</p>')</script><body>"
    )
    assert extract(head + PAGE_LAYOUTS[layout]) == [
        "\n\n".join([TITLE, FIRST, SECOND, LAST])
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_trailing_list_and_table_but_drops_link_list(extract, tag):
    trailing_html = "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>"
    page = f"<{tag}>{ARTICLE_TEMPLATE.format('')}{trailing_html}{MENU}</{tag}>"
    assert extract(page) == ["\n\n".join([TITLE, FIRST, SECOND, LAST, *"abcd"])]


@pytest.mark.parametrize(
    "comments",
    [
        f"<section><article>{COMMENT}</article><article>{COMMENT}</article></section>",
        f"<h3><span>2</span> Comments</h3>{COMMENT}{COMMENT}",
        f"<div><h2>Kommentare (2)</h2><div>{COMMENT}</div>{COMMENT}</div>",
        f"<h2>Leave a reply</h2>{COMMENT}",
    ],
    ids=["nested articles", "counted", "counted in a box", "invited"],
)
def test_drops_comments_inside_article_without_class_hints(extract, comments):
    page = f"<article>{ARTICLE_TEMPLATE.format('')}{comments}</article>"
    assert extract(page) == ["\n\n".join([TITLE, FIRST, SECOND, LAST])]


def test_keeps_content_that_resembles_comments(extract):
    comments_heading_page = (
        f"<article>{ARTICLE_TEMPLATE.format('<h2>Comments</h2>')}</article>"
    )
    byline_count_page = (
        f"<article><h1>{TITLE}</h1><h4>2 comments</h4><p>{FIRST}</p></article>"
    )
    nested_page = f"<article><h1>{TITLE}</h1><article><p>{FIRST}</p><p>{SECOND}</p></article></article>"
    first, second, third = extract(
        comments_heading_page, byline_count_page, nested_page
    )
    assert first == "\n\n".join([TITLE, FIRST, "Comments", SECOND, LAST])
    assert second.endswith(FIRST) and third.endswith(f"{FIRST}\n\n{SECOND}")


def test_word_count_error_is_low_on_held_out_layouts(spark, weights):
    pages = extract_main_text(
        generate_layout_examples(spark, count=200, seed=1), weights
    ).collect()
    content_tokens = [
        tokenize(page.html[page.content_start : page.content_end]) for page in pages
    ]
    expected_counts = np.array(
        [sum(token.words for token in tokens) for tokens in content_tokens]
    )
    actual_counts = np.array([len(page.text.split()) for page in pages])
    assert np.abs(actual_counts - expected_counts).sum() < 0.03 * expected_counts.sum()


def test_handles_html_entities_whitespace_and_block_boundaries(extract):
    page = (
        "<article><h1> A &amp;amp; B&nbsp;&#x1F600; </h1>"
        "<p title='a>b'>un<b>bro</b>ken\n\t1 < 2<br>"
        f"line<br> <br>next<!-- <p>not --><style>p{{}}</style>"
        f" &lt;p&gt; &#{'9' * 5_000};</p></article>"
    )
    assert extract(page) == ["A &amp; B 😀\n\nunbroken 1 < 2 line\n\nnext <p> �"]


def test_handles_null_empty_duplicate_and_very_long_pages(extract):
    long_page = "<article>" + f"<p>{FIRST}" * 5_000 + "<b>" * 50_000 + "</i>" * 50_000
    no_content_pages = [
        None,
        "",
        "<html><nav>Home</nav>",
        "<script>never closed",
        "<p a='" * 9_999,
    ]
    assert extract(*no_content_pages, "plain", "plain", long_page) == [
        *[""] * 5,
        "plain",
        "plain",
        "\n\n".join([FIRST] * 5_000),
    ]
    assert extract() == []


def test_ties_resolve_to_first_region(extract):
    assert extract(
        f"<div><p>one two</p></div><div>{MENU}</div><div><p>six ten</p></div>"
    ) == ["one two"]


def test_self_labels_single_article_pages_and_defaults_weights_without_examples(spark):
    pages = frame(
        spark,
        "html string",
        zip(["é<article>a</article>", "<article></article>" * 2, None]),
    )
    labelled = select_self_labelled_pages(pages).withColumn("origin", lit("own"))
    assert values(labelled, "content_start", "content_end") == [(1, 11)]
    assert (fit_weights(labelled.limit(0)) == SIGNS).all()
