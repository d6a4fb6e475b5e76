"""Page and vector operators on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import time
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import html_text, neighbours, warc

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies</div>
<article><h1>Title &amp; more</h1><p>First  <b>long</b>
paragraph &eacute; of the article that goes on for a while.<p>Short.<div class="ad-slot">Buy now</div>
<form>Mail: <input name="m"></form><p>Last<br>line.</p><section id="comments"><p>First!</p></section></article>
<aside>See also</aside><footer>&copy; site</footer>"""


def test_article_text_without_what_surrounds_it():
    want = "Title & more First long paragraph é of the article that goes on for a while. Short. Last line."
    assert html_text.main_text(PAGE) == want
    plain = "<body><div class='menu'>A B</div><div><p>" + "Some text here. " * 20 + "</p><p>End.</p></div></body>"
    assert html_text.main_text(plain).endswith("here. End.") and "A B" not in html_text.main_text(plain)
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<![if x]>a", "just text")] == ["", "", "", "a", "just text"]


def test_ids_made_from_headings_hide_no_article_text():
    page = """<article><h1>Trees</h1><p>Intro.</p><h2 id="search-algorithms">Search algorithms</h2><p>Depth first.</p>
    <section id="related-work"><h2>2. Related <i>work</i><a href="#related-work">¶</a></h2><p>Others.</p>
    <section id="share-of-nodes"><h3>Share of nodes</h3><p>Half.</p></section></section>
    <div class="section" id="navigation"><h2><span id="Navigation">Navigation</span></h2><p>Up and down.</p></div>
    <section id="related"><h2>More to read</h2><p>Teaser.</p></section><section id="notice" class="popup"><h2>Notice</h2></section>
    <div id="comments"><h2>Comments</h2><p>First!</p></div><div role="search"><p>Find</p></div></article>"""
    want = "Trees Intro. Search algorithms Depth first. 2. Related work¶ Others. Share of nodes Half. Navigation Up and down."
    assert html_text.main_text(page) == want


def test_names_that_only_sound_like_page_parts_hide_nothing():
    long = "<p>" + "Some text here. " * 20 + "</p>"
    page = f"<article>{long}<p class='share-price'>The price rose.</p><div class='social-history'>Old times.</div></article>"
    assert html_text.main_text(page).endswith("here. The price rose. Old times.")
    assert html_text.main_text("<div class='search-page'><article><h1>T</h1><p>Only text.</p></article></div>") == "T Only text."
    teaser = "<article><h2>Teaser</h2><p>Read this too.</p></article>"
    assert html_text.main_text(f"<article><h1>A</h1>{long}</article>{teaser}").endswith("Some text here.")


def article_of(html):
    """The article's text in pages whose only markup inside it are paragraphs, headings and emphasis."""
    inside = re.search("<article>(.*)</article>", html or "", re.DOTALL)
    broken = re.sub("<(?!/?(b|i|a|em|strong)[ >])[^>]*>", " ", inside[1] if inside else "")
    return " ".join(unescape(re.sub("<[^>]*>", "", broken)).split())


def test_text_density_alone_finds_the_article(spark):
    pages = [r["html"] for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).collect()]
    want = [article_of(p) for p in pages]
    assert [html_text.main_text(p) for p in pages] == want
    alone = sum(html_text.main_text(p, hints=False) == w for p, w in zip(pages, want, strict=True))
    assert alone >= 0.9 * len(pages)


def test_deep_nesting_takes_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert html_text.main_text("<div><span>" * depth + "text" + "</i></section>" * depth) == "text"
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 20 * seconds(4_000) + 0.1


def test_no_pages_give_no_texts_and_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_main_text(none).count() == 0
    warc.write_archives(none, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, None, "y")], "page_id long, html string, main_text string")
    got = html_text.extract_main_text(pages)
    assert got.columns == ["page_id", "main_text", "main_text_"] and got.where("main_text_ = ''").count() == 1


def test_archives_give_back_every_page(spark, tmp_path):
    long, big = "<p>" + "é" * 60, os.urandom(9_000_000).hex()
    rows = [(3, "http://a/ b", long), (1, None, long), (2, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", ""), (7, "u", big)]
    location = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), location)
    got = {r["page_id"]: r for r in warc.read_archives(spark, location).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = 1 if html == long and page_id != 1 else None
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if first else ("response", None))
        assert row["payload"] == (None if first else data)


def test_archives_stay_below_their_size(spark, tmp_path):
    rows = [(i, "u", os.urandom(20 * (i % 40)).hex()) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1)
    warc.write_archives(pages, str(tmp_path / "small"), archive_bytes=64_000)
    sizes = [f.stat().st_size for f in (tmp_path / "small").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) <= 64_000
    got = warc.read_archives(spark, str(tmp_path / "small")).collect()
    assert sorted((r["page_id"], r["payload"].decode()) for r in got) == [(i, html) for i, _, html in rows]


def test_damaged_archives_are_noticed():
    record = warc._record(1, "u", "text", hashlib.sha256(b"text").hexdigest(), None)
    assert next(warc.read_records(gzip.compress(record)))["payload"] == b"text"
    # Deliberately damaged copies.
    for damaged in (record.replace(b"text\r", b"test\r"), record[:-1], b"nothing"):
        with pytest.raises(ValueError):
            list(warc.read_records(gzip.compress(damaged)))
    with pytest.raises(ValueError):
        list(warc.read_records(gzip.compress(record)[:-9]))


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(900, 8)).round(3)
    x[100:400] = x[100]
    odd = [(2000, None), (2010, [0.0] * 8), (2020, [float("nan")] + [1.0] * 7), (2030, [None] + [1.0] * 7), (2040, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, ids in found.items():
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(900), -scores))[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and neighbours.nearest_neighbours(vectors.where("vec_id < 0"), F.lit(True)).count() == 0
