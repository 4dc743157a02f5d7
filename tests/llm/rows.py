"""Small documents, made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu".split()


def prose(n: int, seed: int) -> str:
    """n made-up words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents() -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source): copies, near copies, shared passages, and odd rows."""
    passage, base = prose(40, 1), prose(300, 2)
    rows = [(i, prose(60 + 7 * i, 10 + i), f"s{i % 3}") for i in range(12)]
    rows += [(20 + i, base, "s0") for i in range(4)]  # copies
    rows += [(30 + i, base.replace(" ", f" extra{i} ", 1), "s1") for i in range(4)]  # near copies
    rows += [(40 + i, f"{prose(30, 50 + i)} {passage}\n{prose(20, 60 + i)}", "s2") for i in range(3)]
    rows += [(50, None, "s0"), (51, "", None), (52, " \t\n ", "s1"), (53, "one", "s2"), (54, "TWO words", "s1"), (55, "Ünï cödé — 漢字   x", None)]
    rows += [(56, prose(20000, 3), "s0"), (57, "same " * 400, "s0"), (57, "same " * 400, "s0"), (None, passage, "s1"), (None, None, None)]
    return rows


SCHEMA = "doc_id long, text string, source string"
#: Columns whose names operators use inside.
EXTRA = ("row", "rank", "fingerprint", "component_id", "spans", "share", "weight", "shard", "group", "score", "n_hit", "starts")
