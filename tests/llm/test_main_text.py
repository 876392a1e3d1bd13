"""Main texts of small made-up pages, and minimum cuts against all choices."""

import itertools
import random

import pytest

from tabassure.llm import main_text
from tabassure.llm.mincut import minimum_cut

ARTICLE = "<h1>A title</h1><p>First&nbsp;para <b>bold</b>text &lt;x&gt; it's.<p>A\n line<br>break <button>Share</button> end.<ul><li>one<li>two</ul><p>Ok."
TEXT = "A title\nFirst para boldtext <x> it's.\nA line break end.\none\ntwo\nOk."
AROUND = [
    "<nav><ul><li><a href='/a'>Home</a><li><a href=/b>Contact and everything else that is here</a></ul></nav>",
    "<header><a href=/>Our site</a></header>",
    "<footer>&copy; 2025 Somebody. All rights are reserved by the people who wrote this.</footer>",
    "<aside>Related stories that you may want to read next, all of them long and well written.</aside>",
    '<div id="cookie-notice"><p>We use cookies to make this page better for you, so please accept them all.</p></div>',
    '<div class="ad">Buy the best thing that was ever sold to anyone, today and tomorrow only.</div>',
    "<form action=/in><label>Your name</label> <input name=n> <textarea>typed text</textarea></form>",
    '<section class="userComments"><article><p>I have read this twice, and I think that the writer is right in all points.</p></article></section>',
    "<script>var t = '</p><p>not text</p>';</script><style>p { margin: 0 }</style><!-- <p>hidden</p> -->",
    "<div hidden>Nobody sees this sentence, as long as it may be, unless a script shows it.</div>",
]


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title></head><body>{''.join(AROUND)}<article>{ARTICLE}</article>{''.join(AROUND)}</body></html>",
    f"<body class='has-sidebar'>{''.join(AROUND)}<form id=page><div class=content>{ARTICLE}{''.join(AROUND[3:])}</div></form>{AROUND[2]}",
    f"<main>{AROUND[0]}<article>{ARTICLE}{AROUND[5]}</article></main>{AROUND[7]}",
    f"<article>{ARTICLE}",
])
def test_only_the_article_is_kept(spark, page):
    pages = spark.createDataFrame([(1, page, "old")], "page_id int, html string, text string")
    assert [tuple(r) for r in main_text.extract(pages, keep=["page_id"]).collect()] == [(1, TEXT)]


def test_pages_without_markup_are_told_by_their_looks(spark):
    long = "This is a sentence of the story, which goes on for more than a few words and then ends."
    links = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(9))
    marked = [(i, f"<nav>{links}</nav><article><p>{long}</p><p>{long}</p></article>") for i in range(20)]
    pages = spark.createDataFrame(marked, "page_id int, html string")
    plain = spark.createDataFrame([(1, f"{links}<div>{long}</div><div>{long}</div>{links}")], "page_id int, html string")
    assert main_text.extract(plain, main_text.fit(pages)).first().text == f"{long}\n{long}"
    assert main_text.fit(pages.where("page_id < 0")) == main_text.fit(pages.where("page_id < 0").select("html"))


def test_odd_pages(spark):
    odd = [None, "", " \n", "<", "<p", "<!-- never closed", "<script>never closed", "</div></p></article>", "<article></article>",
           "<div>" * 20_000, "<a =" * 20_000 + ">", "<p><" * 20_000 + "<"]
    rows = list(enumerate(odd)) + [(50, f"<article>{'word ' * 100_000}</article>")] * 2
    pages = spark.createDataFrame(rows, "page_id int, html string")
    got = main_text.extract(pages, main_text.fit(pages)).collect()
    assert sorted((r.page_id, len(r.text)) for r in got if r.page_id != 11) == [(i, 0) for i in range(11)] + [(50, 499_999)] * 2
    assert main_text.extract(pages.where("page_id < 0")).count() == 0


def test_cuts_are_minimal():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randint(1, 8)
        gains = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.randint(1, 5)) for _ in range(rng.randint(0, 14))]

        def worth(chosen):
            return sum(g for g, c in zip(gains, chosen) if c) - sum(w for i, j, w in edges if chosen[i] != chosen[j]), -sum(chosen)

        assert worth(minimum_cut(gains, edges)) == max(map(worth, itertools.product([False, True], repeat=n)))
