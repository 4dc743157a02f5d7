"""Repeating passages, the prefix tree of conversations, and secrets, against plain code on small rows."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import periodic, secret_scan
from contrail.llm.conversations import end_digests, prefix_tree, turn
from tests.llm.rows import documents


def slow_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i, end = 0, len(words) - q
        while i < end:
            j = i
            while j < end and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12, 31])
def test_every_run_is_found(least):
    rng = random.Random(least)
    for letters in (1, 2, 3, 9):
        for _ in range(60):
            piece = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
            words = [rng.randrange(letters) for _ in range(rng.randint(0, 30))] + piece * rng.randint(1, 5) + piece[: rng.randint(0, len(piece))]
            words += [7] + piece * 2
            assert [tuple(r) for r in periodic.find_runs(np.array(words), least).tolist()] == slow_runs(words, least)


def test_one_word_said_very_often():
    assert periodic.find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert periodic.find_runs(np.zeros(0, np.int64)).tolist() == []


def test_runs_of_documents(spark, docs, no_docs):
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == len(documents())
    texts = {i: t for i, t, _ in documents()}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "") if r.doc_id is not None else None
        if r.doc_id == 57:
            assert [tuple(s) for s in r.runs] == [(0, 400, 1)] and r.text == "same"
        elif words is not None:
            assert (r.n_words, r.runs, r.text) == (len(words), [], " ".join(words))
    line = "buy it now while it is still cheap\n"  # made up
    text = spark.createDataFrame([(1, "first " + line * 3 + "last")], "doc_id long, text string")
    assert periodic.collapse_runs(text).first().text == "first buy it now while it is still cheap last"
    assert periodic.collapse_runs(no_docs).count() == 0


def test_prefix_tree(spark):
    talks = {1: ["a", "b"], 2: ["a"], 3: ["a", "b"], 4: ["a", "cc"], 5: [], 6: ["x", None], None: ["a"]}  # made up
    rows = [(i, [("user", t) for t in turns]) for i, turns in talks.items()]
    df = spark.createDataFrame(rows, "conv_id long, said array<struct<role: string, text: string>>").withColumn("key", F.lit("extra"))
    df = df.withColumn("turns", F.transform("said", lambda t: turn(t["role"], t["text"])))
    tree = prefix_tree(df)
    nodes = {(r.conv_id, r.depth): r for r in tree.nodes.collect()}
    root, a, ab = nodes[1, 0], nodes[1, 1], nodes[1, 2]
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens, root.parent_conv_id) == (6, 2, 3, 4, None)
    assert (a.n_convs, a.n_children, a.n_leaves, a.saved_tokens, a.parent_conv_id) == (4, 2, 2, 4, 1)
    assert (ab.n_convs, ab.n_children, ab.n_leaves, ab.saved_tokens) == (2, 0, 1, 1)
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (4, 2), (6, 1), (6, 2)}
    digests = {r.key: r.ends_sha256 for r in end_digests(tree.ends).collect()}
    assert digests[ab.key] == hashlib.sha256(b"1,3").hexdigest() and digests[root.key] == hashlib.sha256(b"5").hexdigest()
    assert prefix_tree(df.filter("false")).nodes.count() == 0


def test_ends_of_a_common_conversation(spark):
    ids = spark.range(1, 30_000, 7).select(F.col("id").alias("conv_id"), F.array(turn(F.lit("user"), F.lit("hi"))).alias("turns"))
    tree = prefix_tree(ids)
    assert tree.ends.agg(F.max(F.size("conv_ids"))).first()[0] <= 4096
    assert end_digests(tree.ends).first().ends_sha256 == hashlib.sha256(",".join(map(str, range(1, 30_000, 7))).encode()).hexdigest()


def slow_secrets(text):
    """(start, rank, end) of each secret, with every window counted afresh."""
    out = []
    for rank, form in enumerate(secret_scan.FORMS):
        pattern = re.compile(form.pattern)
        out += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if len(m[form.group]) >= form.least]
    for rank, c in enumerate(secret_scan.CLASSES, len(secret_scan.FORMS)):
        for m in re.finditer(f"[{c.characters}]{{{c.window},}}", text):
            spans = []
            for i in range(m.start(), m.end() - c.window + 1):
                window = text[i : i + c.window]
                entropy = -sum(window.count(x) / c.window * math.log2(window.count(x) / c.window) for x in set(window))
                if entropy >= c.bits:
                    if spans and i <= spans[-1][1]:
                        spans[-1][1] = i + c.window
                    else:
                        spans.append([i, i + c.window])
            out += [(a, rank, b) for a, b in spans if not any(re.search(p, text[a:b]) for p in secret_scan.ALLOWED)]
    kinds = [k.kind for k in (*secret_scan.FORMS, *secret_scan.CLASSES)]
    return [(kinds[rank], a, b) for a, rank, b in sorted(out)]


def test_secrets(spark):
    rng = random.Random(4)
    letters = secret_scan._SYMBOLS

    def noise(n, of=letters):
        return "".join(rng.choices(of, k=n))

    texts = [  # credentials made up for the test
        f"𝔘ni é password = '{noise(20, letters[:62])}' and token:short",
        "token=password:abcdefghijklmnop secret: token=abcdefghijkl",
        f"key AKIA{noise(16, letters[26:62])} or AKIASHORT, {noise(40, '0123456789abcdef')}",
        f"{noise(60)} {noise(33, '0123456789ABCDEF')} {'ab' * 40}{noise(50)}{'a' * 60}{noise(30)}",
        "a/long/path/of/plain/words/without-numbers 0123456789abcdef0123456789 " + "EXAMPLE" + noise(30),
        " ".join(f"api_key={noise(14, letters[:62])}" for _ in range(700)),
        noise(5000), "", None, "plain words only",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("extra"))
    found = secret_scan.find_secrets(df)
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert rows == {i: slow_secrets(t or "") for i, t in enumerate(texts)}
    assert {k for spans in rows.values() for k, _, _ in spans} == {"assign", "access", "hex", "random_base64", "random_hex"}
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert secret_scan.find_secrets(df.filter("false")).count() == 0
