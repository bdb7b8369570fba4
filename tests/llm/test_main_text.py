"""The article is found in ordinary layouts, whatever wraps it; pages are made up for the tests."""

import time

import numpy as np
import pytest

from headroom.llm import html

LINES = [f"Sentence number {i} of the article, which goes on for a while and says something." for i in range(5)]
ARTICLE = "<h1>A title</h1>" + "".join(f"<p>{line}</p>" for line in LINES) + "<p>Short.</p>"
WANTED = "\n".join(["A title", *LINES, "Short."])
LINKS = " ".join(f'<a href="/{i}">Topic {i}</a>' for i in range(9))
LIST = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9)) + "</ul>"
REMARK = "I read this twice and still think that the author is wrong about most of it. " * 20

PAGES = {
    "named wrapper": f'<div class="layout with-sidebar"><article>{ARTICLE}</article><div class="sidebar">{REMARK}</div></div>',
    "wrapper named after a part": f'<div class="layout sidebar"><div>{ARTICLE}</div><aside><p>Elsewhere today.</p></aside></div>',
    "form around the page": f"<form><nav>{LINKS}</nav>{ARTICLE}<input><button>Go</button></form><footer>Imprint of us</footer>",
    "menu of plain links": f"<div>{LINKS}</div><div>{ARTICLE}</div>",
    "list of plain links": f"<div>{LIST}</div>{ARTICLE}<div>{LINKS}</div>",
    "long comments": f'<main>{ARTICLE}</main><div class="comments"><article><p>{REMARK}</p></article></div>',
    "comments in the article": f'<article>{ARTICLE}<section id="comments"><p>{REMARK}</p></section></article>',
    "title outside": f'<header><a href="/">Us</a></header><h1>A title</h1><div>{ARTICLE[16:]}</div>',
    "hidden and silent parts": f"<script>if (a<b) x('<p>no</p>')</script><main>{ARTICLE}<p hidden>No</p><svg><text>No</text></svg></main>",
    "cut off": f"<nav>{LINKS}</nav><article>{ARTICLE}<p clas",
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts_give_the_article(name):
    assert html.main_text(f"<html><head><title>No</title></head><body>{PAGES[name]}</body></html>") == WANTED


@pytest.mark.parametrize("page,text", [
    ("<nav>Menu</nav>", ""), ("<nav>Menu</nav><article></article><footer>Imprint of us, the owners</footer>", ""),
    ("<article></article><div class='notice'><p>We store cookies on your disk.</p></div>", ""),
    ("<form><nav>Menu</nav><p>Only this line.</p></form>", "Only this line."), ("<nav>Menu</nav><article>x</article><footer>Imprint of us</footer>", "x")])
def test_pages_with_little_text(page, text):
    assert html.main_text(page) == text


def test_ratios_decide(monkeypatch):
    monkeypatch.setattr(html, "smoothed", lambda ratios: np.ones(len(ratios)))
    assert html.main_text(PAGES["list of plain links"]) != WANTED


def test_time_grows_with_the_page_not_with_its_depth():
    start = time.perf_counter()
    assert html.main_text("<div>" * 60_000 + "deep text") == "deep text"
    assert time.perf_counter() - start < 20


def test_odd_tables(spark):
    schema = "page_id long, html string, text string, n_chars int"
    assert html.extract_main_text(spark.createDataFrame([], schema).drop("text")).count() == 0
    rows = [(1, None, "x", 0), (1, "", "x", 0), (2, "<p>One &amp;\n two</p>", "x", 0), (2, "<p>One &amp;\n two</p>", "x", 0)]
    got = html.extract_main_text(spark.createDataFrame(rows, schema)).select("page_id", "text").collect()
    assert sorted(map(tuple, got)) == [(1, ""), (1, ""), (2, "One & two"), (2, "One & two")]
