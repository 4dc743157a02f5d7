"""Fingerprints against their definition, and groups against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from contrail.llm import simhash
from contrail.llm.components import connected_components
from tests.llm.rows import documents, prose


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links: np.ndarray, ids: list[int]) -> dict[int, int]:
    out = {}
    for i in np.argsort(ids):
        if ids[i] in out:
            continue
        todo = [i]
        while todo:
            j = todo.pop()
            if ids[j] not in out:
                out[ids[j]] = ids[i]
                todo += np.flatnonzero(links[j]).tolist()
    return out


def test_groups_equal_all_pairs(docs):
    rows = simhash.group_near_copies(docs).collect()
    assert len(rows) == len(documents())
    texts = [(i, slow_fingerprint(t)) for i, t, _ in documents()]
    assert sorted((str(r.doc_id), r.fingerprint) for r in rows) == sorted((str(i), f"{f:016x}") for i, f in texts)
    ids = [10**9 if i is None else i for i, _ in texts]
    links = np.array([[(a ^ b).bit_count() <= 2 for _, a in texts] for _, b in texts])
    expected = slow_components(links, ids)
    assert all(r.component_id == expected[r.doc_id] for r in rows if r.doc_id is not None)


@pytest.mark.parametrize("small_group", [2, 32])
def test_links_of_clustered_fingerprints(spark, small_group, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small_group)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for most in (0, 1, 2, 3):
        links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most)
        found = {r.node: r.component for r in connected_components(links).collect()}
        near = np.array([[((a ^ b) & (2**64 - 1)).bit_count() <= most for a in values] for b in values])
        assert {v: found.get(v, v) for v in values} == slow_components(near, values)


def test_parts_cover_every_distance():
    joint = np.outer(np.linspace(0.2, 0.8, 64), np.linspace(0.2, 0.8, 64)) * 1000
    for most in range(4):
        parts = simhash.plan_parts(1000, joint, most)
        assert sum(t + 1 for _, t in parts) == most + 1  # one part is within its threshold by the pigeonhole rule


def test_one_of_each_group_stays(docs):
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 20 in ids and not {21, 22, 23} & set(ids)
    assert ids.count(57) == 1 and ids.count(None) == 1  # one of the repeated rows; the null text without id is a copy of row 50


def test_rows_that_share_an_id_are_judged_apart(spark):
    first, second = prose(200, 5), prose(200, 6)
    rows = [(1, first), (5, first), (5, second), (5, second), (None, second), (None, prose(200, 7)), (None, prose(200, 7))]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [(1, first), (5, second), (None, prose(200, 7))])


def test_empty(no_docs):
    assert simhash.group_near_copies(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 200)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (5000, 5001), (7000, 7000), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {found[n] for n in nodes} == {min(nodes)} and found[5001] == 5000 and 7000 not in found
