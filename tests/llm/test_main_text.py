"""Tests for article extraction. All pages, notices and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import queries
from adtally.llm.main_text import extract_main_text, main_text
from tests.llm.support import (
    assert_handles_empty_input,
    assert_keeps_other_columns,
    collect_by_id,
    documents,
)
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The ferry left at dawn, in fog, and the crew spent an hour looking for the far bank."
SECOND_PARAGRAPH = "By noon the river had risen, so the passengers, tired and wet, walked to the bridge."
COMMENT_TEXT = (
    "Well, I was there, and frankly, it was worse, much worse, than this piece lets on. "
    * 4
)
MENU_HTML = "".join(
    f'<li><a href="/{n}">Section number {n} of the site</a>' for n in range(12)
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic tags": f"<header>Daily</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<aside>{COMMENT_TEXT}</aside><footer>Filed by us</footer></article></main><footer>{COMMENT_TEXT}",
    "class names": f'<div id="topMenu">{MENU_HTML}</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div class="cookie_notice"><p>{COMMENT_TEXT}</div><div id="comments"><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}',
    "no hints": f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights kept",
    "a table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}<td>Buy</table>",
    "siblings": f'<div class="x"><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class="y"><a href="/">Offers</a></div>'
    f'<div class="x"><p>{SECOND_PARAGRAPH}</div>',
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section><section><h2>Yes.</h2></section>"
    f"<div><div><p>{SECOND_PARAGRAPH}</div></div><ul>{MENU_HTML}</ul></article>",
    "inserts": f'<div><p>{FIRST_PARAGRAPH}<div class="ad">Buy</div><p>Yes.<span hidden>No <span>no</span> no'
    f'</span><form><p>Your mail<input></form><script>x="</p>"</script><p>{SECOND_PARAGRAPH}</div>',
    "wrappers": f'<body class="sidebar"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div>',
    "comments as articles": f'<article>{ARTICLE_HTML}<ol class="comment-list"><li><article><p>{COMMENT_TEXT}',
    "divisions as paragraphs": f"<div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div>"
    f"<ul>{MENU_HTML}</ul>",
    "a layout named after its sidebar": f'<div class="sidebar-left"><div id="story">{ARTICLE_HTML}</div>',
    "announced comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments:</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}",
    "a long thread with reply links": f"<div>{ARTICLE_HTML}</div><div>"
    + f'<div><b>Sam</b><p>{COMMENT_TEXT}</p><p><a href="/">Reply</a></div>' * 9,
    "a thread with bylines inside the article": f"<article>{ARTICLE_HTML}<ol>"
    + f"<li><div><h4>Kim says:</h4><p>{COMMENT_TEXT}</div>" * 2,
    "counted responses": f"<div>{ARTICLE_HTML}</div><div><h3>2 Responses</h3><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}",
    "inline adverts": f'<div><p>{FIRST_PARAGRAPH} <a class="x sponsored" href="/">Buy <b>now</b></a><p>Yes.'
    f'<p><span class="ad">Sale</span>{SECOND_PARAGRAPH}</div>',
    "a bare body": f"<title>Not this</title>{ARTICLE_HTML}<!-- nor this --><![if odd]><![",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"


def test_prefers_text_under_headline_over_unlabelled_comments():
    comments = (
        f'<div><b>Sam</b><p>{COMMENT_TEXT[:80]}</p><a href="/">Reply</a></div>' * 2
    )
    page = f'<div><h1>Ferry</h1><div class="q1">{ARTICLE_HTML}</div><div class="q2">{comments}</div></div>'
    assert main_text(page) == f"Ferry {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"


def test_quotes_and_code_comments_are_not_treated_as_reader_comments():
    quoted = (
        f"<p>{FIRST_PARAGRAPH}<p>Kim wrote:<blockquote>{SECOND_PARAGRAPH}</blockquote>"
    )
    code = '<pre>go() <span class="comment"># twice</span></pre>'
    page = f"<article><section>{quoted}</section><section>{quoted}</section>{code}"
    assert (
        main_text(page)
        == f"{FIRST_PARAGRAPH} Kim wrote: {SECOND_PARAGRAPH} " * 2 + "go() # twice"
    )


def test_keeps_article_containing_a_reply_link():
    reply = '<a href="/">Reply</a>'
    thread = f"<div><p>{COMMENT_TEXT}</p>{reply}</div>" * 3
    page = f"<div>{ARTICLE_HTML}<ul><li>{reply}</ul></div><div>{thread}</div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<article><header><h1> A &amp; B </h1></header><p>un<b>bro</b>ken\n\t&lt;p&gt; &#233;"
    assert main_text(f'{page} <a href="/">link</a><li>&amp;lt;<li>R&D') == (
        "A & B unbroken <p> é link &lt; R&D"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(f"<ul>{MENU_HTML}</ul><footer><p>{COMMENT_TEXT}</p></footer>") == ""
    )


@given(
    st.lists(
        st.sampled_from([*"<>/&![]-=\"' xp", "<p>", "</div>", "<li>", "<svg>", "&#"])
    )
)
@settings(max_examples=1000, deadline=None, database=None)
def test_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_nulls_duplicates_and_long_or_deeply_nested_pages(spark):
    nested_page = "<div>" * 30_000 + FIRST_PARAGRAPH
    long_page = f"<p>{FIRST_PARAGRAPH}" * 40_000
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>😀"),
        (2, "<p>😀"),
        (3, nested_page),
        (4, long_page),
    ]
    assert collect_sorted_rows(
        extract_main_text(documents(spark, rows, 2, PAGES_SCHEMA)), "page_id", "n_chars"
    ) == [
        (None, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, len(FIRST_PARAGRAPH)),
        (4, 40_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    pages = documents(spark, [ARTICLE_HTML], 1, PAGES_SCHEMA)
    assert_keeps_other_columns(extract_main_text, pages, "text")
    assert_handles_empty_input(extract_main_text, pages)


def test_query_matches_article_tag_text_of_sample_pages(spark, corpus):
    def extract_article_tag_text(page):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())

    pages = collect_by_id(
        queries.read_corpus_table(spark, corpus, "pages"), "html", key="page_id"
    )
    actual = collect_by_id(queries.page_articles(spark, corpus), "text", key="page_id")
    assert actual == {
        page_id: extract_article_tag_text(page) for page_id, page in pages.items()
    }
