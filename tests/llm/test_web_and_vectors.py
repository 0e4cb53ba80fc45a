"""URL filter, page text and vector search against plain versions on small rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymatch.llm import html_text, topk, url_filter


def test_urls_split_and_match_the_longest_rule(spark):
    cases = {
        "http://a.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/x#y": ("example.net", "/de/x", "net/", "block"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://host.org/fr/": ("host.org", "/fr/", "org/fr/", "allow"),
        "http://site.net": ("site.net", "", None, None),
        "http://site.net?x=/": ("site.net", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict if verdict else rows[i]["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_models_tell_unlabelled_urls_apart(spark):
    rng = np.random.default_rng(0)

    def word(letters):
        return "".join(rng.choice(list(letters), 8))

    labelled = [f"http://{word('abcde')}.org/fr/{word('abcde')}" for _ in range(200)] + [f"http://{word('vwxyz')}.net/{word('vwxyz')}" for _ in range(200)]
    unknown = [f"http://{word('abcde')}.info/{word('abcde')}" for _ in range(50)] + [f"http://{word('vwxyz')}.info/{word('vwxyz')}" for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(labelled + unknown)), "page_id long, url string")
    rows = sorted(url_filter.judge_urls(pages).collect(), key=lambda r: r["page_id"])[400:]
    right = sum(r["verdict"] == ("allow" if i < 50 else "block") for i, r in enumerate(rows))
    assert right >= 95


PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Menu</a></nav>'
    '<div class="cookie-notice">Accept</div><article><h1>Title {0}</h1><p>Share this page</p><p>Text &amp; more\n <b>{0}<br>end<p>Last &eacute; {0}</p>'
    '<div class="comments"><p>A reader says</p></div></article><aside>Side</aside><footer>&copy; F</footer>'
)


def test_main_text_leaves_out_marked_parts_and_constant_slots(spark):
    made = [(i, f"http://h.example/{i}", PAGE.format(f"number{i}"), "clash") for i in range(8)]
    made += [(8, "http://other.example/", PAGE.format("alone"), "clash"), (9, None, None, "clash"), (10, "x", "", "clash"), (0, made[0][1], made[0][2], "clash")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string, host string")
    rows = html_text.extract_pages(pages).collect()
    texts = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == len(made) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert texts[0] == "Title number0\nText & more number0 end\nLast é number0"
    assert texts[8] == "Title alone\nShare this page\nText & more alone end\nLast é alone"  # nothing to compare with
    assert texts[9] == texts[10] == ""
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    # Made-up pages: one article many times, each with a counter of its own that is no text.
    made = [(i, f"http://h.example/{i}", f"<script>track({i})</script>" + PAGE.format("same" if i < 20 else f"number{i}")) for i in range(22)]
    rows = html_text.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in rows if r["page_id"] < 20} == {"Title same\nShare this page\nText & more same end\nLast é same"}


def test_deep_and_broken_pages_are_read():
    deep = "<div>" * 3000 + "text" + "</p></div>" * 10
    nodes, texts = html_text.read_page(deep)
    assert texts == ["text"]
    assert html_text.match_trees(html_text._tree(nodes), html_text._tree(nodes))[1] == [(0, 0)]
    assert html_text.read_page("<![if x]>a<p")[1]


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_top_k_equals_brute_force(spark, scale):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=40) * scale).tolist()) for i in range(500)]
    vectors += [(700 + i, vectors[0][1]) for i in range(12)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 40), (903, [math.inf] * 40), (904, []), (None, [1.0] * 40)]
    df = spark.createDataFrame([(*r, 0) for r in vectors + odd + [vectors[100]]], "vec_id long, embedding array<double>, score int")
    table = topk.quantised(df, "vec_id", "embedding")
    found = topk.top_k(table.where(F.col("id") % 100 == 0), table).collect()
    rows = vectors + [vectors[100]]
    exact = np.array([[math.floor(1024 * x) for x in v] for _, v in rows], dtype=object)
    expected = []
    for q, (query_id, _) in enumerate(rows):
        if query_id % 100 == 0:
            scores = exact @ exact[q]
            best = sorted((-s, i) for k, (s, (i, _)) in enumerate(zip(scores, rows)) if k != q)[:10]
            expected += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == sorted(expected)
    assert topk.top_k(table.limit(0), table).count() == 0
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


LONG = "A long paragraph of the article that says much about its subject. " * 4


@pytest.mark.parametrize("html, expected", [
    (f'<div class="layout with-sidebar"><h1>T</h1><p>{LONG}</p><div class="sidebar">Side</div></div>', ["T", LONG.strip()]),
    (f"<form><h1>T</h1><p>{LONG}</p><form>Your name</form></form>", None),
    (f'<h1>T</h1><div id="no-comments"><p>{LONG}</p></div>', ["T", LONG.strip()]),
    (f'<h1>T</h1><p>{LONG}</p><p class="share-price">Shares rose</p><p class="share-buttons">Share</p>', ["T", LONG.strip(), "Shares rose"]),
    (f"<article><h2>Teaser</h2></article><div><h1>T</h1><p>{LONG}</p></div>", ["Teaser", "T", LONG.strip()]),
    (f"<header><h1>T</h1><a>Home</a></header><div><p>{LONG}</p></div>", ["T", LONG.strip()]),
    (f'<article><h1>T</h1><p>{LONG}</p><div class="comments">{LONG * 4}</div></article>', ["T", LONG.strip()]),
])
def test_common_layouts_keep_their_article(html, expected):
    texts = html_text.read_page(f"<html><body>{html}</body></html>")[1]
    assert texts == expected if expected else texts[:2] == ["T", LONG.strip()]


def test_templates_are_found_per_layout_whatever_their_names(spark):
    # Made-up pages of one host in two layouts; no class says what a part is.
    post = '<div class="x1"><div class="x2">Start Shop About</div><h1>Post {0}</h1><p>Text {0}</p><div class="x3">We use small files</div></div>'
    offer = '<section><p>Offer {0}</p><p>Price {0}</p></section><section class="y"><p>Write to us</p></section>'
    made = [(i, f"http://h.example/{i}", (post if i % 2 else offer).format(i)) for i in range(20)]
    made.append((99, "http://h.example/broken", "<"))
    rows = html_text.extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in rows if r["page_id"] < 99}
    assert texts == {i: f"Post {i}\nText {i}" if i % 2 else f"Offer {i}\nPrice {i}" for i in range(20)}


def test_long_pages_are_aligned_as_short_ones_are():
    # Made-up pages: the second has one more block in front, the first one more at its end.
    for n in (20, 1500):
        blocks = [node for i in range(n) for node in ((1, ("p", "h2", "li")[i * i % 7 % 3]), (2, "#"))]
        a = html_text._tree([(0, "div"), *blocks, (1, "table"), (2, "#")])
        b = html_text._tree([(0, "div"), (1, "pre"), (2, "#"), *blocks])
        score, pairs = html_text.match_trees(a, b)
        assert score == 2 + 2 * n
        assert sorted(pairs) == [(i, i + 1) for i in range(n)]
