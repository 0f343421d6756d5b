"""Pages, archives, URLs and embeddings. All pages and vectors are made up for the tests."""

import base64
import gzip
import hashlib
import math
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from release_audit.llm import html_text, urls, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now, it is a long and wordy advert for something.</div>
<article><h1>A &amp; B</h1><p>First <b>bold<i>er</i></b>
 words &eacute;.<br>Next<p>Short.</article><div id="comments"><p>I disagree with every word of this article.</p></div>
<footer>&copy; someone</footer></body></html>"""
UNMARKED = """<body><div><a href=1>Home</a> <a href=2>News</a></div><div><h1>Title</h1><p>A long paragraph with many words, more
than any menu has, going on for a while.</p><p>Short.</p></div><div><a href=3>One</a> <a href=4>Two</a></div></body>"""


def test_main_text(spark):
    assert html_text.main_text(PAGE) == "A & B First bolder words é. Next Short."
    assert html_text.main_text(UNMARKED) == "Title A long paragraph with many words, more than any menu has, going on for a while. Short."
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>" + "word " * 50000)], "page_id int, url string, html string")
    got = {r.page_id: r for r in html_text.extract_text(rows).collect()}
    assert got[2].text == got[3].text == "" and got[4].n_chars == 249999 and got[1].n_chars == len(got[1].text)


def test_names_do_not_cost_a_page_its_article():
    story = "<h1>Title</h1><p>" + "A story goes on. " * 9 + "</p>"
    text = "Title " + ("A story goes on. " * 9).strip()
    for page in ('<div class="content-sidebar-wrap"><main>{}</main></div>', '<article class="post no-comments">{}</article>', '<div class="has-sidebar"><div>{}</div></div>',
                 '<div id="social"><div class="banner"><article>{}</article></div><div class="share">Tell everybody you know</div></div>',
                 '<article class="related">{}</article><div id="comments"><article class="comment">I disagree.</article></div>'):
        assert html_text.main_text("<body>" + page.format(story)) == text, page


def test_lists_and_tables_stay_with_their_text():
    long = ("A story goes on. " * 18).strip()
    menu = "<ul><li><a href=1>Home page</a></li><li><a href=2>All the news</a></li></ul>"
    inner = ("<p>{0}</p><p>{0}</p><ul><li>First item</li><li>Second one</li><li>Third item</li></ul><table><tr><td><a href=3>Row</a></td><td>12 boats</td></tr></table>"
             "<p>{0}</p>").format(long)
    text = f"{long} {long} First item Second one Third item Row 12 boats {long}"
    assert html_text.main_text(f"<body>{menu}<div>{inner}{menu}</div>{menu}</body>") == text
    blocks = f"<div><div>{long}</div><div>He left.</div><div>{long}</div></div>"
    assert html_text.main_text(f"<body>{menu}{blocks}{menu}<div>Terms</div></body>") == f"{long} He left. {long}"
    assert html_text.main_text(f"<body>{menu}<div><h1>Boats</h1><div>{long}</div></div>{menu}</body>") == f"Boats {long}"


def test_teasers_do_not_replace_the_story():
    long = ("A story goes on. " * 18).strip()
    cards = '<article class="card"><a href=1>Boats are back</a></article><article class="card"><a href=2>Rain</a><p>More soon.</p></article>'
    for story in (f'<div class="post-body"><p>{long}</p><p>{long}</p></div>', f"<div><div>{long}</div><div>{long}</div></div>", f"<p>{long}</p><p>{long}</p>"):
        assert html_text.main_text(f"<body>{story}{cards}</body>") == f"{long} {long}", story
    assert html_text.main_text(f"<body><div>A short word before.</div><article>{long}</article></body>") == long


@pytest.mark.parametrize("page", [
    '<form id="page"><ul><li><a href=1>Home page</a></li></ul><div><p>{0}</p></div></form>', "<form><main>{0}</main></form>",
    '<div class="page-header-fixed"><div>{0}</div></div>', '<div class="site-nav-open"><div><p>{0}</p></div><footer>Terms apply.</footer></div>',
    '<div class="comments-open"><p>{0}</p></div>', "<header>{0}</header>", '<div>{0}</div><div class="comments"><p>{0}</p><p>{0} I disagree.</p></div>',
    '<div class="ad">Buy two boats and get a third one for half the price, today only.</div><article>Rain.</article><footer>All rights reserved.</footer>'])
def test_wrappers_never_cost_a_page_its_text(page):
    long = ("A story goes on. " * 18).strip()
    assert html_text.main_text(f"<body>{page.format(long)}</body>") == ("Rain." if "Rain." in page else long)


@pytest.mark.parametrize("part", ["<td>some words", "<tr><td>some words", "<li>some words", "<div>some words", "<li>some words</x>", "<form>some words"])
def test_time_grows_with_the_page_alone(part):
    """Elements that are never closed; with work for all elements around each line this would take many minutes."""
    start = time.process_time()
    assert html_text.main_text("<body><table>" + part * 50_000).count("words") == 50_000
    assert time.process_time() - start < 15


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ä</p>" * 9, "", None, "x" * 1000, "<p>ä</p>" * 9, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "x" * 1000, "x" * 1000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a b/{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    folder = str(tmp_path / "archive")
    files = warc.archive(pages, folder)
    got = {r.record_id: r for r in warc.archived_records(files, folder).collect()}
    first = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        own = first.setdefault(data, i)
        assert tuple(got[i]) == (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                 "response" if own == i else "revisit", None if own == i else own)
    names = os.listdir(f"{folder}/archives")
    assert {r.file for r in files.collect()} == set(names)
    assert all(gzip.open(f"{folder}/archives/{n}").read().startswith(b"WARC/1.1\r\n") for n in names)


def test_long_payloads_travel_in_chunks(spark):
    data = bytes(range(256)) * 41
    rows = spark.createDataFrame([(7, bytearray(data)), (8, None)], "record_id bigint, payload binary")
    chunked = warc.chunks(rows, 1000)
    parts = sorted((r.chunk_no, bytes(r.data), r["last"]) for r in chunked.filter("record_id = 7").collect())
    assert b"".join(p[1] for p in parts) == data and [p[2] for p in parts] == [False] * 10 + [True]
    assert {r.record_id: r.n_bytes for r in warc.digests(chunked).collect()} == {7: len(data), 8: 0}


def test_rules_and_parts_of_urls(spark):
    cases = {"https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/"), "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
             "http://x.com/": ("x.com", "/", "com/"), "http://x.net/es/1": ("x.net", "/es/1", "net/es/"), "http://notcom/": ("notcom", "/", None),
             "no scheme/en/": ("", "", None), "http://h?q": ("h", "", None), None: ("", "", None), "": ("", "", None)}
    model = urls.train(urls.labelled_urls(spark))
    got = {r.url: r for r in urls.judge(spark.createDataFrame([(u,) for u in cases], "url string"), model).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in got.items()} == cases
    says = dict(urls.RULES)
    assert all(r.verdict == says[r.rule] for r in got.values() if r.rule) and all(r.verdict in ("allow", "block") for r in got.values())


def test_columns_of_any_name_stay(spark):
    model = urls.train(urls.labelled_urls(spark))
    rows = spark.createDataFrame([("http://x.com/", 1, "old", 2, 3)], "url string, features int, host string, grams int, `a.b` int")
    got = urls.judge(rows, model)
    assert got.columns == ["url", "features", "grams", "a.b", "host", "path", "rule", "verdict"]
    assert tuple(got.first()) == ("http://x.com/", 1, 2, 3, "x.com", "/", "com/", "allow")


def test_url_classifier_on_held_out_topics(spark):
    """Hosts about topics that the classifier never saw, and hosts that do not come from the table at all."""
    part = F.array_position(F.array(*map(F.lit, urls.UNWANTED + urls.ORDINARY)), F.col("topic")) % 4
    rows = urls.labelled_urls(spark).withColumn("part", part).coalesce(4).cache()
    right = F.avg(((F.col("verdict") == "block") == (F.col("label") == 1)).cast("double")).alias("right")
    judged = [urls.judge(rows.filter(F.col("part") == k), urls.train(rows.filter(F.col("part") != k).select("url", "label")), rules=()) for k in range(4)]
    shares = judged[0].union(judged[1]).union(judged[2]).union(judged[3]).groupBy("label").agg(right).collect()
    assert len(shares) == 2 and all(r.right >= 0.78 for r in shares), shares
    model = urls.train(rows.select("url", "label"))
    hosts = {"cheap-viagra": 1, "onlineslots": 1, "casinoworld": 1, "hotporn4u": 1, "fastpaydayloan": 1, "buyreplicawatches": 1, "freecryptobonus": 1, "sexcams": 1,
             "publiclibrary": 0, "riverside-school": 0, "daily-newspaper": 0, "naturalhistory": 0, "chessclub": 0, "musicschool": 0, "thebookreview": 0, "cityofleeds": 0}
    test = spark.createDataFrame([(f"https://www.{h}.example.org/en/1", float(y)) for h, y in hosts.items()], "url string, label double")
    assert all(r.right >= 0.8 for r in urls.judge(test, model, rules=()).groupBy("label").agg(right).collect())
