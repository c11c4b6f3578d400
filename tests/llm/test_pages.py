"""Web page text and address rules."""

from __future__ import annotations

import pytest

from refinery.llm import html_text, url_filter
from refinery.llm.storage import Scratch

WORDS = "The river rose slowly over the fields, and the people of the town went up the hill. "


@pytest.fixture(scope="module")
def model(spark):
    """Learned from made-up pages that mark their article."""
    pages = [
        (
            k,
            f"<html><head><title>t</title></head><body><nav><ul>{'<li><a href=/x>Section</a></li>' * (3 + k % 5)}</ul></nav>"
            f"<div class='ad'>{WORDS[: 30 + k % 40]}</div><article><h1>Title {k}</h1>{f'<p>{WORDS * (1 + k % 6)}</p>' * (1 + k % 4)}"
            f"</article><footer>&copy; {k} {WORDS[: k % 60]}</footer></body></html>",
        )
        for k in range(80)
    ]
    return html_text.train(spark.createDataFrame(pages, "page_id long, html string"))


def test_main_text_of_an_unmarked_page(model):
    page = f"""<!doctype html><html><head><script>if (a < b) x("<p>no</p>")</script><style>p {{}}</style></head><body>
    <div class="site-header"><a href="/">Home</a></div><div id="cookie-notice">We use cookies, and more cookies.</div>
    <div class="post-content"><h1>High&nbsp;water &amp; mud</h1><p>{WORDS}<br>{WORDS}<p>Second
      <b>para</b>graph. {WORDS}</p><form class="newsletter"><p>Your address</p></form></div>
    <div class="comments"><p>{WORDS}</p><p>{WORDS}</p></div><div class="sidebar"><ul><li>{WORDS}</li></ul></div></body>"""
    line = WORDS.strip()
    assert html_text.main_text(page, model).split("\n") == ["High water & mud", f"{line} {line}", f"Second paragraph. {line}"]


def test_odd_pages(spark, model):
    rows = [(1, None, "x", "old"), (2, "", "x", "old"), (3, "<script>", "x", "old"), (4, "a < b", "x", "old"), (5, "<p>" * 3000, "x", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    got = html_text.extract_text(pages, model)
    assert got.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert [texts[k] for k in (1, 2, 3, 5)] == [""] * 4
    assert html_text.train(pages) is None


def test_stated_rules_and_parts_of_addresses(spark):
    urls = {
        "HTTP://A.Example.ORG/es/1?q=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org#x": ("example.org", "", None, "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://b.com/de/?a=/fr/": ("b.com", "/de/", "com/de/", "block"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "clutter") for k, u in enumerate(urls)], "page_id long, url string, tokens string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, url_filter.EDITORIAL_RULES).collect()}
    assert list(got[k] for k in range(len(urls))) == list(urls.values())


def test_mined_rules_need_all_their_tokens(spark):
    labelled = [(f"http://{'bets' if k % 2 else 'news'}.site{k % 7}.net/{'win' if k % 3 else 'blog'}/{k}", k % 2 and k % 3) for k in range(900)]
    labels = spark.createDataFrame([(u, "block" if bad else "allow") for u, bad in labelled], "url string, verdict string")
    urls = ["http://bets.new.net/win/1", "http://bets.new.net/blog/1", "http://news.new.net/win/1", "http://other.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], labels).collect()}
    assert [got[k] for k in range(4)] == ["block", "allow", "allow", "allow"]


def test_long_addresses_give_few_rules(spark):
    # Made-up addresses: 25 folders that always occur together, under two hosts with opposite labels.
    folders = "/".join(f"part{chr(97 + k)}" for k in range(25))
    rows = [(f"https://{host}.net/{folders}/{k}", verdict) for k in range(40) for host, verdict in (("good", "allow"), ("bad", "block"))]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    tokens = labelled.select(url_filter.url_tokens(labelled.url).alias("tokens"), "verdict")
    rules = url_filter.mine_rules(tokens, Scratch(spark, "rules")).collect()
    assert 0 < len(rules) < 10
    pages = spark.createDataFrame([(1, f"https://good.net/{folders}/99"), (2, "https://bad.net/x")], "page_id long, url string")
    got = url_filter.judge_urls(pages, [], labelled).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "allow", 2: "block"}


def test_empty_tables_give_no_rows(spark, model):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(none, model).count() == html_text.extract_text(none, None).count() == 0
    assert url_filter.judge_urls(none, [("org", "/")]).count() == 0
