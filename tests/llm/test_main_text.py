"""Pages made up for the tests, each with a known article among comments, menus, notices and adverts."""

from __future__ import annotations

import random

import pytest

from casoflow.llm.main_text import main_text

BODY = "Words of the article that go on for a while, so that it is dense."
OTHER = "Somebody else wrote this long remark about something on the page, and nobody asked."


@pytest.mark.parametrize("name", ["comments", "comment-list", "postComments", "sidebar", "left-side-bar", "cookie-notice", "ad-slot-2", "site-footer"])
def test_other_parts_stay_out_whatever_their_size(name):
    long = f"<p>{OTHER}</p>" * 40
    for article in (f"<article><p>{BODY}</p></article>", f"<main><p>{BODY}</p></main>", f"<div><p>{BODY}</p><p>{BODY}</p></div>"):
        for attribute in ("class", "id"):
            text = main_text(f'<body>{article}<div {attribute}="{name}">{long}</div></body>')
            assert set(text.split("\n")) == {BODY}


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post comments-open">{}</article><footer>' + f"<p>{OTHER}</p>" * 30 + "</footer>",
        '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">x</div></div>',
        '<div class="popup"><article>{}</article></div>',
        '<article><section class="related-work">{}</section></article>',
        '<article><div data-id="share" data-class="ad">{}</div></article>',
        "<div><section id='comments'><article><p>" + OTHER + "</p></article></section><div>{}</div></div>",
    ],
)
def test_an_article_stays_in_elements_that_mention_other_things(page):
    assert main_text("<body>" + page.format(f"<p>{BODY}</p>" * 3)) == "\n".join([BODY] * 3)


def test_title_and_styled_paragraphs_belong_to_the_article():
    page = f"""<header><h1>Site</h1></header><article><header><h1>Title</h1></header>
      <div class="text"><p>{BODY}</p><p class="alert">Mind this.</p><p>{BODY}</p></div>
      <div class="share">Share it</div><aside>Aside</aside></article>"""
    assert main_text(page) == f"Title\n{BODY}\nMind this.\n{BODY}"


@pytest.mark.parametrize("page", [None, "", "<", "<p>", "<nav>Home</nav>", f'<div class="comments"><p>{OTHER}</p></div>'])
def test_pages_without_an_article_give_no_text(page):
    assert main_text(page) == ""


def test_text_without_markup_is_an_article():
    assert main_text(" plain \n text ") == "plain text"
    assert main_text("<p a='>x") == "x"


def test_known_articles_on_varied_pages():
    draw = random.Random(11)
    for _ in range(300):
        blocks = [f"{k} {BODY}" * draw.randrange(1, 4) for k in range(draw.randrange(1, 8))]
        article = "".join(f"<{tag}>{b}</{tag}>" for b in blocks for tag in [draw.choice(["p", "p", "p", "blockquote", "h2"])])
        for _ in range(draw.randrange(4)):
            article = f'<{(tag := draw.choice(["div", "section"]))} class="{draw.choice(["text", "post-body", "content has-comments", "x"])}">{article}</{tag}>'
        page = [f"<article>{article}</article>"]
        for name in ("comments", "sidebar", "cookie-banner", "related", "menu"):
            if draw.random() < 0.6:
                tag, remark = draw.choice(["div", "section"]), f"<p>{OTHER}</p>" * draw.randrange(1, 30)
                page.insert(draw.randrange(len(page) + 1), f'<{tag} class="{name}">{remark}</{tag}>')
        shell = draw.choice(["{}", "<div>{}</div>", '<div id="page"><div class="layout with-sidebar">{}</div></div>'])
        text = main_text(f"<body><nav><a href='/'>Home</a></nav>{shell.format(''.join(page))}<footer>{OTHER}</footer></body>")
        assert text.split("\n") == blocks
