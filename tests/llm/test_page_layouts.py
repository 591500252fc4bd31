"""Main text of pages whose layout names or wraps the article in unusual ways. The pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from tillcast.llm import pages

LONG = "This paragraph has many words so that it counts as a real one in the story that we tell here today, and goes on."
STORY = ["A heading of the story", LONG, "Read it there", "A short one after it.", "Next part", LONG]
ARTICLE = (f"<h1>{STORY[0]}</h1><p>{LONG}</p><p><a href=x>{STORY[2]}</a></p><p>{STORY[3]}</p><h2>{STORY[4]}</h2><p>{LONG}</p>")
NAV, FOOTER = "<nav><a href=/>Home</a> <a href=/b>News</a></nav>", "<footer>Copyright someone</footer>"


@pytest.mark.parametrize("page", [
    f"<body class='single-post has-sidebar'>{NAV}<article>{ARTICLE}</article>{FOOTER}",
    f"<body><div class='layout no-sidebar'>{NAV}<article>{ARTICLE}</article>{FOOTER}</div>",
    f"<body><div class='sidebar-layout'>{NAV}<main>{ARTICLE}</main>{FOOTER}</div>",
    f"<body><form id=page>{NAV}<article>{ARTICLE}</article>{FOOTER}</form>",
    f"<body><form>{NAV}<div class=content>{ARTICLE}</div>{FOOTER}</form>",
    f"<body><article>{ARTICLE}<form><p>Your address please</p><input></form></article>{FOOTER}",
    f"<body><article>{ARTICLE}</article><section id=comments><article><p>I liked this one, thank you for it all</p></article></section>",
], ids=["body names", "layout names", "inner main", "page-wide form", "page-wide form without article", "form to fill in", "reader comments"])
def test_article_is_kept_whole(page):
    assert pages.main_text(page, pages.train()).split("\n") == STORY


def test_unclosed_containers_take_time_in_proportion():
    start = time.perf_counter()
    pages.main_text("<div><p>a</section>" * 50_000, pages.train())
    assert time.perf_counter() - start < 20
