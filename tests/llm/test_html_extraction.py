"""Tests for main-content extraction across a range of synthetic HTML layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from penumbra.llm import plans
from penumbra.llm.html_extraction import extract
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import read_table
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

ONE, TWO, THREE, OTHER = (
    f"{generate_text(n, 25)}, {generate_text(n + 9, 25)}, and so on." for n in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}, more</a>' for n in range(30))
    + "</ul>"
)
FORUM_POSTS = (
    f'<div class="c7"><a href="/u">someone</a> wrote:<p>{OTHER}</p></div>' * 12
)
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>"
    f"<h1>Title</h1></header>{BODY}<footer>Tags</footer></article><aside><p>{OTHER}</aside></main>",
    "no hints": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div>Imprint, terms</div>",
    "title beside the body": f"<div><h1>Title</h1><div>{BODY}</div><div>{LINKS}</div></div>",
    "comments outweigh the article": f'<div class="post"><h1>Title</h1>{BODY}</div>'
    f'<div id="userComments">{f"<article><p>{OTHER}</p></article>" * 20}</div>',
    "names run together": f'<div class="cookiebar">{OTHER}</div><div class="story"><header>'
    f'<h1>Title</h1></header>{BODY}<ol class="commentlist"><li>{OTHER}</ol></div>',
    "split by an advert": f'<div class="part"><h1>Title</h1><p>{ONE}<p>{TWO}</div>'
    f'<div class="ad-slot">{OTHER}</div><div class="part"><p>{THREE}</div><div>{LINKS}</div>',
    "sections": f"<article><h1>Title</h1><section><div><p>{ONE}<p>{TWO}</div></section>"
    f"<section><ul><li>{THREE}</ul></section></article>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}"
    "<tr><td>Imprint",
    "paragraphs as divs": f"<div>{LINKS}</div><div><div>Title</div><div>{ONE}</div><div>{TWO}</div>"
    f"<div>{THREE}</div></div>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div><h1>Title</h1>{BODY}</div>'
    f'<div class="sidebar"><p>{OTHER}</div></div></form>',
    "clutter inside": f'<article><h1>Title</h1><div class="share">Share</div><p>{ONE}'
    f'<script>var a = "</p><p>";</script><!-- <p>old --><p hidden>{OTHER}<p>{TWO}</p>'
    f'<form><p>Sign up</form><div style="display: none">x</div><p>{THREE}</p>{LINKS}</article>',
    "comments known by their heading": f"<div><h1>Title</h1>{BODY}<h3>2 Comments</h3>"
    f"<p>{OTHER}<div><p>{OTHER}</div></div>",
    "comments known by their bylines": f'<div class="a"><h2>Title</h2>{BODY}</div><div>{FORUM_POSTS}',
    "comments as inner articles": f"<article><h1>Title</h1>{BODY}<section><article><p>{OTHER}",
    "a discussion after the article": f'<div><h1>Title</h1>{BODY}</div><div id="discussion">'
    + f"<p>{OTHER}" * 9,
    "a discussion within the article": f"<article><h1>Title</h1><p>{ONE}<p>{TWO}"
    f'<section id="discussion"><p>{THREE}</section></article>',
    "classes that name traits": '<div class="has-sidebar"><h2>Title</h2>'
    f'<div class="post tag-cookies has-comments">{BODY}</div><div class="sidebar">{OTHER}</div>',
    "a form with a lesser title": f"<form><div>{LINKS}</div><div><h2>Title</h2>{BODY}</div></form>",
    "misnested styling": f"<font><div><h1>Title</h1><p>{ONE}</font><p>{TWO}<p>{THREE}</div>Imprint",
    "a header in main": f"<header>Site</header><main><header><h1>Title</h1></header>{BODY}</main>",
    "more prose outside main": f"<main><h1>Title</h1>{BODY}</main><div>"
    + f"<p>{OTHER}" * 30,
    "a wrapped title": f'<div><div class="t"><h1>Title</h1></div><div class="b">{BODY}</div></div>',
    "a wrapped name of the site": f"<div><h1>Site</h1></div><div><h2>Title</h2>{BODY}</div>",
    "teasers": f'<div><h1>Title</h1>{BODY}</div><div><article><h3><a href="/a">Other</a></h3>'
    "<p>A short teaser for another story, here.</article></div>",
    "a note in the content column": f'<div id="content"><div><h1>Title</h1>{BODY}</div>'
    '<div class="text-muted"><p>All rights reserved, by us and others.</div></div>',
    "every paragraph wrapped": "<div><h1>Title</h1>"
    + "".join(f"<div><div><p>{text}</div></div>" for text in (ONE, TWO, THREE)),
    "split into plain parts": f"<div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>"
    f'<ins class="adsbyvendor">Buy</ins><div><p>{THREE}</div></div><div>{LINKS}</div>',
    "a small part named as a post": f'<div class="content"><h2>Title</h2>{BODY}</div>'
    '<div class="post-meta">Filed on Monday, under news</div>',
    "a closing quotation": f"<div><h1>Title</h1><p>{ONE}<p>{TWO}</div><blockquote>{THREE}",
    "a row of links": f"<article><h1>Title</h1>{BODY}<p>"
    + " | ".join(f'<a href="/">{name}</a>' for name in ("Previous", "Next", "Home")),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    )
    assert extract(page) == f"Title {ONE} {TWO} {THREE}"


def test_handles_inline_markup_entities_and_whitespace():
    page = '<article><p> un<b>bro</b>ken\n &amp;lt; &#x1F600;&eacute; <p><a href="/">a link</a><p>x'
    assert extract(page) == "unbroken &lt; 😀é a link x"


def test_keeps_short_article_and_drops_boilerplate():
    cookie_notice = f'<div class="cookie-notice"><p>{OTHER}</div>'
    boilerplate = f"<nav>{LINKS}</nav>{cookie_notice}<footer>{OTHER}</footer>"
    assert extract(f"{boilerplate}<article>Hi.</article>") == "Hi."
    assert extract(boilerplate) == extract(LINKS) == ""


def test_numbered_steps_and_forum_pages_are_not_classified_as_comments():
    steps = f"<div><p>Step 1<p>{TWO}</div><div><p>Step 2<p>{THREE}</div>"
    assert (
        extract(f"<div><p>{ONE}</p>{steps}</div>")
        == f"{ONE} Step 1 {TWO} Step 2 {THREE}"
    )
    assert extract(f"<div>{LINKS}</div><div>{FORUM_POSTS}</div>").count(OTHER) == 12


HTML_FRAGMENTS = """
    <p> </p> <div> </div> <li> <td> <tr> <a href=x> </a> <![x <!-- &# < text <nav> <svg> </svg>
    <article> <h1> <b> </b> <h2> Comments <main> <form> 1: <blockquote>
"""


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
@settings(deadline=None, max_examples=500)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sort_rows(plans.extract_articles(spark, medium_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("count", [0, 6])
def test_handles_edge_case_pages_and_empty_input(spark, tmp_path, count):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, None, "plain 😀", "plain 😀"),
        (2, None, "plain 😀", "plain 😀"),
        (3, "u", "<div>" * 20_000 + "deep", "deep"),
        (4, "u", f"<p>{ONE}" * 5000, " ".join([ONE] * 5000)),
    ][:count]
    pages_df = create_small_dataframe(
        spark, cases, "page_id long, url string, html string, text string"
    )
    with_conflicting_columns(pages_df).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sort_rows(
        plans.extract_articles(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)
