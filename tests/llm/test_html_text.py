"""Main text of web pages: hand-written pages, the given ones, and cuts against all possible ones."""

from __future__ import annotations

import itertools
import random
import re
import time
from html import unescape

import numpy as np
import pytest

from silverline.llm import html_text, jobs

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header id=top><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<main><article><h1>A &lt;title&gt; &amp; more</h1><p>First&nbsp;  paragraph
with <a href='x>y'>a link</a>, and a<br>break.<p>Second, <!-- <p>hidden</p> --> unclosed.
<div class="ad-box"><p>Buy this very good product now, it is cheap, really.</p></div>
<ul><li>point one</li><li>point two</li></ul><table><tr><td>cell</td><td>next</td></tr></table>
<form><label>Search</label><input></form><script>track()</script></article></main>
<aside><p>Other long stories, told at length, with commas and full stops. Read on.</p></aside>
<section id="comments"><article class="comment"><p>I like this text, it is long and friendly. Thanks.</p></article></section>
<footer><p>&copy; 2020 Somebody</p></footer></body></html>"""
ARTICLE = ["A <title> & more", "First paragraph with a link, and a break.", "Second, unclosed.", "point one", "point two", "cell", "next"]

PLAIN = """<body><table><tr><td><a href=1>Start</a></td><td><a href=2>About us</a></td><td><a href=3>Contact</a></td></tr></table>
<div><p>{0}</p><p>Short one here, too.</p><p>{0}</p></div><div><a href=4>Imprint</a></div><div><a href=5>Terms of use</a></div></body>"""


def test_markup_tells_content_from_boilerplate():
    assert html_text.main_blocks(PAGE, html_text.PRIOR) == ARTICLE


def test_looks_decide_where_markup_is_silent():
    prose = "This is a sentence of some length, with commas. " * 5
    assert html_text.main_blocks(PLAIN.format(prose), html_text.PRIOR) == [prose.strip(), "Short one here, too.", prose.strip()]


@pytest.mark.parametrize("html", ["", " ", "<", "<p", "<p class='x", "<!-- never closed <p>x</p>", "<script>x", "</p></div>", "&#0;&#xD800;<b>", "<title>x"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(html_text.main_blocks(html, html_text.PRIOR), list)


def test_given_pages_give_their_article(spark, medium):
    pages = jobs.read_table(spark, medium, "pages").collect()
    got = {r.page_id: r for r in jobs.page_texts(spark, medium).collect()}
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in re.split(r"</?(?:h1|p)>", article)]
        text = "\n".join(b for b in blocks if b)
        assert got[page.page_id].text == text and got[page.page_id].n_chars == len(text)


def test_minimum_cut_equals_the_best_of_all_cuts():
    pick = random.Random(4)
    for _ in range(300):
        n = pick.randint(1, 9)
        costs = [pick.choice([0, 1, -1, 2, -3, 0.5]) * pick.random() for _ in range(n)]
        edges = [(*pick.sample(range(n), 2), pick.random()) for _ in range(pick.randint(0, 14)) if n > 1]

        def price(sides) -> float:
            pulled = sum(abs(c) for c, s in zip(costs, sides, strict=True) if (c > 0) != s and c)
            return pulled + sum(w for a, b, w in edges if sides[a] != sides[b])

        best = min(price(sides) for sides in itertools.product([False, True], repeat=n))
        assert price(html_text.min_cut(costs, edges)) == pytest.approx(best)


def test_regression_learns_from_samples():
    rng = np.random.default_rng(1)
    samples = np.column_stack([np.ones(400), rng.random((400, 5))])
    weights = html_text.fit_looks(samples, samples[:, 2] > 0.5)
    assert ((samples @ weights > 0) == (samples[:, 2] > 0.5)).mean() > 0.9
    assert (html_text.fit_looks(np.zeros((0, 6)), np.zeros(0, bool)) == html_text.PRIOR).all()


def test_long_pages_take_time_in_proportion():
    for page in ["<div>" * 20_000 + "x" + "</section>" * 20_000, "<p>a b" * 50_000, "<a b='" * 50_000, "<" * 200_000, "<li>a, b. <p>" * 30_000]:
        start = time.perf_counter()
        html_text.main_blocks(page, html_text.PRIOR)
        assert time.perf_counter() - start < 5, page[:20]


def test_odd_pages(spark):
    rows = [(1, None, "mine", "mine"), (2, "", "mine", "mine"), (3, PAGE, "mine", "mine"), (3, PAGE, "mine", "mine")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, looks string")
    texts = html_text.extract_main_text(pages, html_text.fit_extractor(pages))
    assert sorted(map(tuple, texts.select("page_id", "looks", "text").collect())) == [
        (1, "mine", ""), (2, "mine", ""), (3, "mine", "\n".join(ARTICLE)), (3, "mine", "\n".join(ARTICLE))]
    assert html_text.extract_main_text(pages.limit(0), html_text.fit_extractor(pages.limit(0))).count() == 0
