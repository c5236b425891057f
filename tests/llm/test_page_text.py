import itertools
import random
import time

import pytest

from answerwise.llm import page_text


def test_article_keeps_its_headline_and_texts_named_by_subject():
    page = """<body><header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>Text.</p>
    <p class="share-price">12 euros.</p><p class="share-links">Share</p><ul><li class="menu item">Home</li></ul>
    <div class="reader-comments"><p>First!</p></div></article><div class="google-ads">Buy</div></body>"""
    assert page_text.main_text(page) == "Headline\nText.\n12 euros."


def test_quotes_hide_the_end_of_a_tag():
    assert page_text.main_text('<article><p title="a > b" id=\'">\'>One</p><p title="open>Two</p></article>') == "One\nTwo"


def test_minimum_cut_equals_trying_all_labellings():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randrange(1, 8)
        source, sink = ([rng.choice([0, 0, 1, 2.5, 4]) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.choice([0.5, 1, 3])) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept):
            return (sum(source[k] for k in range(n) if not kept[k]) + sum(sink[k] for k in range(n) if kept[k])
                    + sum(c for a, b, c in edges if kept[a] != kept[b]))

        best = min(cost(kept) for kept in itertools.product([False, True], repeat=n))
        assert cost(page_text.minimum_cut(source, sink, edges)) == pytest.approx(best)


@pytest.mark.parametrize("page", [
    "<article>" + "<p>Some text.</p><p><a href=x>a link here</a></p><div class=ad>Buy</div>" * 15_000,
    "<article>" + "<p title=\"x>Text</p><a href='u>y</a>" * 25_000,
    "<div><b>" * 60_000 + "text" + "</i>" * 50_000,
    "<a " * 300_000,
], ids=["alternating", "open quotes", "deep", "open tags"])
def test_a_page_of_a_megabyte_takes_seconds(page):
    started = time.process_time()
    page_text.main_text(page)
    assert time.process_time() - started < 20


def test_table_of_pages(spark):
    rows = [(1, "u", "<article><p>One &amp; two</p></article>", "x"), (1, "u", "<article><p>One &amp; two</p></article>", "x"),
            (2, None, None, "x"), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, "u", "One & two", 9), (1, "u", "One & two", 9), (2, None, "", 0), (None, "v", "", 0)], key=repr)
    assert page_text.extract_text(pages.limit(0)).collect() == []
