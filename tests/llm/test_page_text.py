"""The main text of pages that mark little or nothing, made up for these tests."""

import random

import numpy as np
import pytest

from railspark.llm.page_text import main_text, shared_lines

MENU, END = "<p>Home</p><p>News</p>", "<p>All rights reserved</p>"


def _texts(spark, pages):
    frame = spark.createDataFrame([(n, *page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_text(frame).orderBy("page_id").collect()]


def test_copies_of_a_page_lose_its_frame_and_keep_its_article(spark):
    page = f"<body>{MENU}<p>First story</p><p>goes on</p>{END}</body>"
    edited = page.replace("goes on", "went on")
    other = page.replace("First", "Second").replace("goes on", "is short")
    pages = [("https://a.example/x/1", page)] * 3 + [("https://a.example/x/1", edited), ("https://a.example/x/9", page), ("https://a.example/y", other)]
    assert _texts(spark, pages) == ["First story\ngoes on"] * 3 + ["First story\nwent on", "First story\ngoes on", "Second story\nis short"]


def test_a_host_of_one_page_keeps_all_lines(spark):
    assert _texts(spark, [("https://a.example/1", "<p>a<p>b"), ("https://a.example/2", "<p>a<p>b"), (None, "<p>c")]) == ["a\nb", "a\nb", "c"]


def test_parts_are_judged_by_whole_names(spark):
    html = (
        '<article><div class="related-work">Work</div><div id="share-prices">Prices</div><div class="related-posts">no</div>'
        '<div class="box ad-slot-2">no</div><div class="cookie_notice">no</div><p class="comment-free">Free</p></article>'
        '<article class="comment">me too</article><section id="comments"><article>me three</article></section>'
    )
    assert _texts(spark, [("https://a.example/1", html)]) == ["Work\nPrices\nFree"]


def test_body_text_outside_the_article_stays(spark):
    pages = [(f"https://a.example/{n}", f"{MENU}<p>Intro {n}</p><article><p>News</p></article><p>Note {n}</p>{END}") for n in "ab"]
    assert _texts(spark, pages) == ["Intro a\nNews\nNote a", "Intro b\nNews\nNote b"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcdef") for _ in range(rng.randint(0, 14))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        shared = shared_lines(a, b)
        assert shared.sum() == table[-1, -1]
        rest = iter(b)
        assert all(x in rest for x, both in zip(a, shared, strict=True) if both)


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, None, None), (3, "https://[", "<p>x")]])
def test_odd_pages(spark, rows):
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect()) == ["", "", "x"][: len(rows)]


def test_very_long_pages_need_little_memory():
    lines = [str(n) for n in range(20_000)]
    assert shared_lines(lines, [*lines[5:], *lines[:5]]).sum() == 19_995
