"""The mix keeps to its targets, shards keep groups together, vectors and archives come back whole."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import embeddings, extraction, mixing, sharding, warc
from contrail.llm.dom import parse
from contrail.session import fresh_dir
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, prose(20 + i % 9, i), "large" if i < 900 else "small" if i < 990 else None) for i in range(1000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").cache()


def test_every_document_once_and_small_sources_twice(sources):
    drawn = mixing.mix_sources(sources).select("row.*", "tokens", "pass", "position").collect()
    times = defaultdict(int)
    for r in drawn:
        times[r.doc_id] += 1
        assert r.tokens == len(r.text.split()) + 1 and 0 <= r.position <= 1
    assert set(times) == set(range(1000)) and max(times.values()) == 2
    assert all(times[i] == 1 for i in range(900)) and all(times[i] == 2 for i in range(990, 1000))


def test_budget_and_entropy(sources):
    budget, target = 12_000, 0.8
    drawn = mixing.mix_sources(sources, budget=budget, target_entropy=target).groupBy("row.source").agg(F.sum("tokens").alias("n")).collect()
    used = sum(r.n for r in drawn)
    assert budget - 3 * 30 <= used <= budget
    assert abs(-sum(r.n / used * math.log(r.n / used) for r in drawn) - target) < 0.02


def test_odd_documents_are_mixed_whole(docs, no_docs):
    drawn = mixing.mix_sources(docs).select("row.*")
    assert drawn.columns == docs.columns and drawn.distinct().count() == docs.distinct().count()
    assert mixing.mix_sources(no_docs).count() == 0


def test_shards(docs, no_docs):
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == len(documents())
    text = {i: t or "" for i, t, _ in documents()}
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        if r.doc_id is not None:
            assert r.size == len(text[r.doc_id].encode()) + 1
            homes[text[r.doc_id]].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_of_many_texts_are_even(sources):
    loads = [r.n for r in sharding.assign_shards(sources).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * max(loads)


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 7)  # so that groups are cut into blocks
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 24))
    x[100:140] = x[0] + 0.05 * rng.standard_normal((40, 24))
    x[140:150] = x[1]
    x[200:230] = x[2] + 0.25 * rng.standard_normal((30, 24))
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("links", F.lit(1))
    found = {r.vec_id: r for r in embeddings.link_vectors(table).collect()}
    assert len(found) == len(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    mine = np.array([found[i].n_links for i in range(300)])
    assert (mine <= links).all() and mine.sum() >= 0.97 * links.sum()
    assert {found[i].component_id for i in range(100, 140)} == {0} and not found[120].kept and found[0].kept
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert embeddings.link_vectors(table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long_page, other = "<p>" + "ä long page " * 200, "<p>" + "b" * 1500
    rows = [(1, "http://a/1", long_page), (2, None, long_page), (9, "http://a/\r\n9", long_page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", other), (7, "u", other), (None, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    warc.register_warc(spark)
    folder = fresh_dir(spark, "archives")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    found = sorted((tuple(r) for r in warc.archived_pages(records).collect()), key=str)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = {long_page: 9, other: 7}.get(html)
        revisit = refers is not None and page != refers
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", refers if revisit else None))
    assert found == sorted(expected, key=str)
    only = records.filter("record_type = 'response' and payload_length > 1000")
    assert {bytes(r.payload).decode() for r in only.collect()} == {long_page, other}
    assert records.filter("record_id = '<urn:page:3>'").count() == 1


LAYOUT = """<html><head><title>T</title></head><body><div class="site-header"><a href="/">Home</a></div>
<div class="cookie-notice">We use cookies. <button>OK</button></div><div class="content"><h1>A title</h1>
<p>First  paragraph&nbsp;with a sentence,<br>and <b>more</b> words &amp; signs in it.<p>Second paragraph, which is not closed, and has a script.<script>var x = "<p>no</p>";</script>
<div class="comments"><p>A reader's comment, which is long enough to look like a paragraph.</p></div></div><footer>&copy; Someone</footer>"""


def test_page_text(spark):
    article = lambda i: f"<nav><a>{prose(2, i)}</a></nav><article><h1>{prose(5, i)}</h1><p>{prose(60, i + 500)}.</p></article><footer>{prose(6, i)}</footer>"
    rows = [(i, "u", article(i)) for i in range(80)] + [(100, "u", LAYOUT), (101, None, None), (102, "u", ""), (103, "u", "<<p <a"), (None, "u", article(3))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    found = {r.page_id: r for r in extraction.extract_pages(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i].text == f"{prose(5, i)} {prose(60, i + 500)}." for i in range(80))
    assert found[100].text == "A title First paragraph with a sentence, and more words & signs in it. Second paragraph, which is not closed, and has a script."
    assert (found[101].text, found[101].n_chars, found[102].text) == ("", 0, "")
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_blocks():
    page = parse("a<b>b</b> c<div>d <i>e</i><ul><li>f<li>g</ul></div>h<!-- <p>x</p> -->")
    assert [text for _, text in page.blocks] == ["ab c", "d e", "f", "g", "h"]
