"""Benchmark passages, repeated passages, token counts and toxicity against brute force on small rows."""

import os
import re

import pytest
import regex
from pyspark.sql import functions as F

from contrail.llm import decontamination, substrings, token_counts, toxicity
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_matches(text, items):
    words, hit, found = plain(text), set(), set()
    for item, benchmark in items:
        test = plain(benchmark)
        length = min(10, len(test))
        for i in range(len(test) - length + 1) if test else ():
            for j in range(len(words) - length + 1):
                if words[j : j + length] == test[i : i + length]:
                    hit.update(range(j, j + length))
                    found.add(item)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def benchmark():
    passage = prose(40, 1)
    return [(1, " ".join(passage.split()[5:30])), (12, passage.upper()), (3, "two, WORDS"), (4, None), (5, "—"), (6, prose(15, 999)), (None, passage)]


@pytest.mark.parametrize("block_bytes", [32 << 20, 100])
def test_benchmark_passages(spark, docs, benchmark, block_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = decontamination.find_contamination(docs.filter("doc_id is not null"), items).collect()
    assert len(rows) == len([i for i, _, _ in documents() if i is not None])  # repeated rows too
    found = {r.doc_id: (r.n_words, r.n_hit, {s.item_id for s in r.spans}) for r in rows}
    assert found == {i: slow_matches(t, [b for b in benchmark if b[0]]) for i, t, _ in documents() if i is not None}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} - {None} == {i for i, f in found.items() if not f[1]}


def test_documents_are_dropped_one_block_at_a_time(spark, docs, benchmark, monkeypatch):
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    assert len(list(decontamination._blocks(items))) > 1
    kept = decontamination.drop_contaminated(docs, items)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("of(text") == 1


def test_longest_match_is_one_span(benchmark):
    tests = decontamination.benchmark_suffixes([(1, prose(25, 7).encode())])
    (row,) = decontamination.match_shard([f"before, {prose(25, 7)} after".encode()], tests)
    assert row["spans"] == [{"item_id": 1, "start": 1, "length": 25}]


def test_no_benchmark_or_documents(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination_report(docs, none).filter("contaminated").count() == 0
    assert decontamination.contamination_report(no_docs, none).count() == 0


def test_repeated_passages(docs):
    rows = {r.doc_id: r for r in substrings.remove_repeated_spans(docs).collect()}
    first, texts = {}, sorted((i, t) for i, t in {(i, t) for i, t, _ in documents() if i is not None and t})
    for i, text in texts:
        words = text.encode().split()
        stay = [True] * len(words)
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j : j + 13]), i) < i:
                stay[j : j + 13] = [False] * 13
        kept = b" ".join(w for w, s in zip(words, stay) if s)
        assert (rows[i].n_words, rows[i].n_removed, bytes(rows[i].kept)) == (len(words), stay.count(False), kept)
    assert rows[50].n_words == 0 and rows[50].kept == b""


def test_spans_lead_to_their_source(docs):
    texts = {i: (t or "").split() for i, t, _ in documents()}
    spans = substrings.repeated_spans(docs).collect()
    assert spans
    for s in spans:
        assert texts[s.doc_id][s.start : s.start + s.length] == texts[s.source_id][s.source_start : s.source_start + s.length]


def test_only_words_equal_to_the_source_are_removed(spark):
    passage, other = prose(30, 1), prose(50, 2)
    rows = [(1, passage), (2, f"{prose(5, 3)} {passage}"), (2, other)]  # two texts share an id, and one of them repeats
    cut = substrings.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in cut) == sorted([(1, 0, passage), (2, 30, prose(5, 3)), (2, 0, other)])
    assert substrings._equal_runs(list("abcdefg"), list("abXdefg"), 3) == [(3, 7)]


def test_no_documents_have_no_repeats(no_docs):
    assert substrings.remove_repeated_spans(no_docs).count() == 0


def test_token_counts_equal_greedy_matching(spark, docs):
    vocabulary = [bytes([b]) for b in range(256)] + [b"ba", b"bab", b"babe", b" ba", b"abeb", b"ebib", b" same", "ü".encode(), b"dodo", b"odi"]
    counter = token_counts.LongestMatchCounter(vocabulary)

    def slow(text):
        n = 0
        for word in regex.findall(token_counts.PIECE_PATTERN, text or ""):
            data = word.encode()
            while data:
                data = data[max(len(v) for v in vocabulary if data.startswith(v)) :]
                n += 1
        return n

    rows = docs.select("text", token_counts.token_count(F.col("text"), counter).alias("n")).collect()
    assert all(r.n == slow(r.text) for r in rows)
    with pytest.raises(ValueError):
        token_counts.LongestMatchCounter([b"a"])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabularies")
def test_token_counts_of_a_table(spark, sf0001):
    assert token_counts.document_token_counts(spark, sf0001).filter("n_tokens > 0").count() > 0


def test_toxicity_of_held_out_documents(spark):
    # made up for the test: "vile" and words that begin with "grimb" mark toxic texts
    rows = [(i, prose(40, i) + (" vile grimb" + prose(1, i) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    rows += [(601, None, 0), (602, "", None), (603, prose(30000, 5), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(table.drop("toxic"), table.select("doc_id", "toxic")).join(table, "doc_id").collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    test = [r for r in scored if r.held_out]
    assert len(test) > 60 and sum(r.predicted == (r.toxic or 0) for r in test) >= 0.97 * len(test)


def test_toxicity_without_labels(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, none).filter("predicted = 1").count() == 0
    assert toxicity.score_documents(no_docs, none).count() == 0
    kept = toxicity.drop_toxic(docs, none)
    assert kept.columns == docs.columns and kept.count() == docs.count()
