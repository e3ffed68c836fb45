"""Extraction on labelled pages that the model has not seen, and on odd mark-up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from clubops.llm import html_text
from clubops.llm.labelled_pages import MAIN, labelled_pages


@pytest.fixture(scope="module")
def model():
    return html_text.train()


def test_unseen_pages(model):
    pages = labelled_pages(200, seed=99)
    right = 0
    for page in pages:
        wanted = " ".join(b.text for html, label in page if label == MAIN for b in html_text.blocks(html))
        right += model.extract("".join(html for html, _ in page)) == wanted
    assert right >= 0.93 * len(pages)


def test_blocks_of_odd_markup():
    html = """<!DOCTYPE html><title>no</title><script>var a = "</p>";</script><!-- <p>no</p> -->
    <P class='x>y'>one <b>t</b>wo<br>three &amp;&nbsp;four<p>five<ul><li>six<li>seven</ul></div>tail < 3 <unclosed"""
    assert [b.text for b in html_text.blocks(html)] == ["one two three & four", "five", "six", "seven", "tail < 3 <unclosed"]


def test_stray_quotes_in_tags_lose_no_text():
    # Made-up pages with common slips.
    texts = lambda html: [b.text for b in html_text.blocks(html)]
    assert texts('<div class="x"">one</div><p>two') == ["one", "two"]
    assert texts("<p title=it's>first don't</p><p>second") == ["first don't", "second"]
    assert texts('<p title="a > b">three</p>') == ["three"]
    assert texts('<p title="never closed>four</p><p>five</p>') == ["four", "five"]
    assert texts("<p>six<!-- never closed <p>seven") == ["six"]


@pytest.mark.parametrize("piece", ['<a "', "<a ='", '<a b="', "<p x='>\"", "<!", "< ", "<a =", "<script>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.perf_counter()
    html_text.blocks(piece * (400_000 // len(piece)))
    html_text.blocks(piece * (400_000 // len(piece)) + ">")
    assert time.perf_counter() - start < 10


def test_a_closing_tag_ends_all_that_is_open_in_its_element():
    # Made-up page with blocks that are never closed.
    found = html_text.blocks("<nav>" + "<div>menu" * 30 + "</nav><article><p>story</article>")
    assert found[-1].text == "story" and [x.strip() for x in found[-1].path] == ["article", "p"]


def test_every_row_is_returned(spark, model):
    article = "<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>" + "Some words, and more. " * 20_000 + "</p></article>"
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (None, "v", ""), (3, "w", "<")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = sorted((tuple(r) for r in html_text.main_text(pages, model).collect()), key=str)
    text = "Title " + " ".join(["Some words, and more."] * 20_000)
    assert found[:2] == [(1, "u", text, len(text))] * 2
    assert found[2] == (2, None, "", 0) and found[4] == (None, "v", "", 0)
    assert html_text.main_text(pages.limit(0), model).collect() == []
