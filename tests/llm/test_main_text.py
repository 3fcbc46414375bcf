"""Tests for article text extraction from synthetic HTML pages with various layouts."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerbook.llm import queries
from brokerbook.llm.documents import SCHEMAS, read_table
from brokerbook.llm.main_text import extract_main_text, extract_article_text
from brokerbook.sources.literals import create_literal_df
from tests.llm.support import assert_passed_through, with_conflicting_columns
from tests.support import to_multiset, collect_by_key

ONE, TWO, THREE, OTHER = (
    f"{word} paragraph, with commas, and enough words to count."
    for word in "A B C D".split()
)
MENU_HTML = "<ul>" + '<li><a href="/">A link to some other page</a>' * 5 + "</ul>"
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
BOILERPLATE_HTML = f"<p>{OTHER}</p>" * 9

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside>",
    "named": f'<div class="cookieNotice">{OTHER}</div><div id="post">{ARTICLE_HTML}</div><div id="comments">{BOILERPLATE_HTML}</div>',
    "nameless": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved.</div>",
    "nameless replies": f"<div>{ARTICLE_HTML}</div><h3>Replies</h3><div>{f'<div><h4>Ann</h4><p>{OTHER}</div>' * 4}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "split": f'<div class="a"><p>{ONE}<p>{TWO}</div><div class="ad">{OTHER}</div><div class="a"><p>{THREE}</div>',
    "sections": f"<article><section><div><p>{ONE}<p>{TWO}</div></section><ul><li>{THREE}</ul></article><p>{OTHER}",
    "inserts": f"<article><p>{ONE}<form><p>{OTHER}</form><p>{TWO}<span hidden>x</span>{MENU_HTML}<p>{THREE}</article>",
    "wrapped": f'<body class="has-sidebar"><form><article>{ARTICLE_HTML}</article><div class="sidebar">{BOILERPLATE_HTML}</div></form>',
    "replies": f'<main><article>{ARTICLE_HTML}<section class="comments"><article>{BOILERPLATE_HTML}</article></section></article>',
    "scripts": f'<title>T</title><script>a="<p>x</p>"</script><!-- <p>y --><div title="a>b">{ARTICLE_HTML}<style>p{{}}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == f"{ONE}\n{TWO}\n{THREE}"


@pytest.mark.parametrize(
    "opening",
    [
        '<h1>Site</h1><article class="post tag-social">',
        '<div class="layout has-sidebar"><article>',
        '<div class="post comments-open">',
        '<form id="aspnetForm"><div class="content">',
        '<div class="post sidebar-left">',
        '<div class="sidebar-layout"><main>',
        '<div class="widget"><div>',
    ],
)
def test_keeps_article_when_wrapper_looks_like_boilerplate(opening):
    html = f'<div class="cookies">{OTHER}</div>{opening}<h2>Title</h2>{ARTICLE_HTML}<div class="post-comments">{OTHER}</div>'
    assert extract_article_text(html) == f"Title\n{ONE}\n{TWO}\n{THREE}"


def test_keeps_inline_text_with_boilerplate_class_name():
    assert (
        extract_article_text(
            '<p>Price per <span class="share-price">42 EUR</span> today.'
        )
        == "Price per 42 EUR today."
    )


def test_best_container_matches_recursive_scorer_and_ties_pick_first():
    rng = random.Random(1)
    level_weights = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

    def generate_container(depth):
        """Return a random list of nested containers (lists) and paragraphs (comma counts)."""
        return [
            (
                generate_container(depth - 1)
                if depth and rng.random() < 0.4
                else rng.randrange(3)
            )
            for _ in range(2)
        ]

    def score_container(nodes, level=0):
        return sum(
            (
                score_container(node, level + 1)
                if isinstance(node, list)
                else (1 + node) * level_weights[level]
            )
            for node in nodes
        )

    def find_best_score(nodes):
        return round(
            max(
                [
                    score_container(nodes),
                    *(
                        find_best_score(node)
                        for node in nodes
                        if isinstance(node, list)
                    ),
                ]
            ),
            9,
        )

    def render_html(node, name):
        if isinstance(node, list):
            return f"<div>{''.join(render_html(child, name) for child in node)}</div>"
        return f"<p>{name * 30}{',' * node}</p>"

    for _ in range(300):
        branches = dict(
            zip(
                "abc",
                rng.choices(
                    [
                        generate_container(2),
                        generate_container(2),
                        generate_container(0),
                    ],
                    k=3,
                ),
            )
        )
        # Nest each branch deeply enough in its own wrappers that no score propagates to a common ancestor.
        html = "".join(
            "<div>" * 5 + render_html(nodes, name) + "</div>" * 5
            for name, nodes in branches.items()
        )
        best_branch = max(branches, key=lambda name: find_best_score(branches[name]))
        assert set(extract_article_text(html)) - set(",\n") == {best_branch}


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><h1> A&amp;lt;B </h1><p>un<b>believ</b>able\n\t <i>1 < 2</i> &#233;&#xE9;&eacute;<p>  <p>Hi."
    assert extract_article_text(html) == "A&lt;B\nunbelievable 1 < 2 ééé\nHi."


def test_page_with_only_boilerplate_or_links_returns_empty_text():
    assert (
        extract_article_text(
            f"<nav>{MENU_HTML}</nav><article></article><footer>{OTHER}</footer>"
        )
        == extract_article_text(MENU_HTML)
        == ""
    )
    assert (
        extract_article_text(
            f'<div class="cookie-notice"><p>{OTHER}</p></div><article></article>'
        )
        == ""
    )


def test_parses_pathological_html_without_truncation():
    assert extract_article_text("<div>" * 30_000 + ONE + "</span>" * 30_000) == ONE
    assert extract_article_text(f"<p>{ONE}" + '<a b="' * 50_000) == ONE
    assert (
        extract_article_text("<p>&#" + "9" * 9_000 + "; &#" + "0" * 9_000 + "65;")
        == "\ufffd A"
    )
    assert extract_article_text(f"<p>{ONE}" * 20_000).count("\n") == 19_999


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <a href=x> <li> <td> <nav> <!-- --> < > & " x ,'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(parts):
    text = extract_article_text(" ".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
    ]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["pages"]), "text", "blocks"
    )
    extracted = extract_main_text(pages)
    assert to_multiset(extracted, "page_id", "text") == {
        (1, ""): 1,
        (None, ""): 1,
        (2, f"{ONE}\n{TWO}\n{THREE}"): 2,
    }
    assert_passed_through(extracted, "blocks")
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_article_element_from_every_sample_page(spark, corpus_dir):
    def extract_expected_article(html):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        return text, len(text)

    pages = collect_by_key(read_table(spark, corpus_dir, "pages"), "page_id", "html")
    actual = collect_by_key(
        queries.page_main_text(spark, corpus_dir), "page_id", "text", "n_chars"
    )
    assert actual == {
        page_id: extract_expected_article(html) for page_id, html in pages.items()
    }
