"""Secrets left in texts: by the forms they are written in, and by how random they look.

Three forms are searched by pattern: values assigned to names such as password
or token, access keys, and long hexadecimal numbers. Other secrets show by the
entropy of their characters. A window slides over every long string of one
character class; the counts of its characters change by the one that enters and
the one that leaves, and the sum that gives the entropy changes with them.
Strings of an allow-list, such as placeholders and paths, are not reported.
All of it is done by DataFrame functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_columns


class Form(NamedTuple):
    """A way to write a secret: the given group of the pattern has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


class CharacterClass(NamedTuple):
    """Strings of these characters are secret where ``window`` of them have ``bits`` of entropy each."""

    kind: str
    characters: str
    window: int
    bits: float


FORMS = [
    Form("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]+", 0, 18),
    Form("hex", r"[0-9a-f]{16,}", 0, 16),
]
CLASSES = [
    CharacterClass("random_base64", "A-Za-z0-9+/_=-", 24, 4.0),
    CharacterClass("random_hex", "A-Fa-f0-9", 24, 3.2),
]
#: Random-looking strings that are no secrets.
ALLOWED = [
    r"(?i)example|sample|placeholder|changeme|xxxx",
    r"(?i)abcdefgh|01234567|qwertyui",
    r"^[0-9+/_=-]+$",  # numbers and dates
    r"^[A-Za-z]+([/_-]+[A-Za-z]+)+[/_-]*$",  # paths and words joined by hyphens
]
_SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
#: Place that stands for "no character yet" in a window that is not full.
_BLANK = len(_SYMBOLS) + 1
_ZERO = ord("0")
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running_sums(values: Column) -> Column:
    """The sum up to each element, block by block, so that no long array is copied for each element."""

    def continued(done: Column, block: Column) -> Column:
        carried = F.element_at(F.element_at(done, -1), -1)
        sums = F.aggregate(block, F.array(carried), lambda so_far, v: F.concat(so_far, F.array(F.element_at(so_far, -1) + v)))
        return F.concat(done, F.array(sums))

    def summed(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")), lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK)))
        sums = F.aggregate(blocks, F.array(F.array(F.lit(0).cast("long"))), continued)
        return F.flatten(F.transform(sums, lambda s: F.slice(s, F.lit(2), F.size(s))))

    return _let(values, summed)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start, end, value`` of every match, in code points; value is the text of ``group``."""
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(whole, gaps, lambda m, gap: F.struct(F.length(m).alias("own"), (F.length(m) + F.length(gap)).cast("long").alias("step")))

    def placed(parts: Column) -> Column:
        ends = _running_sums(F.transform(parts["sizes"], lambda s: s["step"]))
        spans = F.zip_with(parts["sizes"], ends, lambda s, end: F.struct((end - s["own"]).alias("start"), end.alias("end")))
        return F.zip_with(spans, parts["values"], lambda s, v: F.struct(s["start"].alias("start"), s["end"].alias("end"), v.alias("value")))

    # the text after the last match has no match of its own
    found = _let(F.struct(F.filter(sizes, lambda s: s["own"].isNotNull()).alias("sizes"), values.alias("values")), placed)
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def _random_spans(value: Column, window: int, bits: float) -> Column:
    """``first, last`` of every stretch of ``value`` that windows of high entropy cover.

    With counts c the entropy is log2(window) - sum(c log2 c) / window. The
    sums are kept as whole numbers, so they stay exact as the window moves.
    """
    scale = 1 << 20
    terms = [0, *(round(c * math.log2(c) * scale) for c in range(1, window + 2))]
    most = int(window * (math.log2(window) - bits) * scale)
    rises = F.array(*[F.lit(b - a).cast("long") for a, b in zip(terms, terms[1:])])
    blank_only = "0" * (_BLANK - 1) + chr(_ZERO + window)

    def count(state: Column, place: Column) -> Column:
        return F.ascii(F.substring(state["counts"], place, F.lit(1))) - _ZERO

    def move(state: Column, step: Column) -> Column:
        into, out, at, first, last = step["into"], step["out"], state["at"], state["first"], state["last"]
        more, less = count(state, into), count(state, out) - 1
        entered = F.overlay(state["counts"], F.char(more + 1 + _ZERO), into, F.lit(1))
        random = (at >= window) & (state["sum"] <= most)
        opens = random & ((first < 0) | (at - window > last))
        return F.struct(
            F.when(into == out, state["counts"]).otherwise(F.overlay(entered, F.char(less + _ZERO), out, F.lit(1))).alias("counts"),
            F.when(into == out, state["sum"]).otherwise(state["sum"] + F.get(rises, more) - F.get(rises, less)).alias("sum"),
            (at + 1).alias("at"),
            F.when(opens, at - window).otherwise(first).alias("first"),
            F.when(random, at).otherwise(last).alias("last"),
            F.when(opens & (first >= 0), F.concat(state["spans"], F.array(F.struct(first.alias("first"), last.alias("last"))))).otherwise(state["spans"]).alias("spans"),
        )

    def slide(places: Column) -> Column:
        blank = F.array(F.lit(_BLANK))
        leaving = F.slice(F.concat(F.array_repeat(F.lit(_BLANK), window), places), F.lit(1), F.size(places) + 1)
        # a last blank, because each step judges the window before it
        steps = F.zip_with(F.concat(places, blank), leaving, lambda into, out: F.struct(into.alias("into"), out.alias("out")))
        start = F.struct(
            F.lit(blank_only).alias("counts"), F.lit(terms[window]).cast("long").alias("sum"), F.lit(0).alias("at"), F.lit(-1).alias("first"), F.lit(-1).alias("last"),
            F.array().cast("array<struct<first: int, last: int>>").alias("spans"),
        )
        end = F.aggregate(steps, start, move)
        return _let(end, lambda s: F.when(s["first"] < 0, s["spans"]).otherwise(F.concat(s["spans"], F.array(F.struct(s["first"].alias("first"), s["last"].alias("last"))))))

    return _let(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_SYMBOLS), c)), slide)


def _span(rank: int, kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))


def _written_secrets(text: Column, rank: int, form: Form) -> Column:
    long_enough = F.filter(_matches(text, form.pattern, form.group), lambda m: F.length(m["value"]) >= form.least)
    return F.transform(long_enough, lambda m: _span(rank, form.kind, m["start"], m["end"]))


def _random_secrets(text: Column, rank: int, of: CharacterClass, allowed: list[str]) -> Column:
    def judged(match: Column) -> Column:
        spans = _random_spans(match["value"], of.window, of.bits)
        if allowed:
            spans = F.filter(spans, lambda s: ~F.substring(match["value"], s["first"] + 1, s["last"] - s["first"]).rlike("|".join(f"(?:{a})" for a in allowed)))
        return F.transform(spans, lambda s: _span(rank, of.kind, match["start"] + s["first"], match["start"] + s["last"]))

    return F.flatten(F.transform(_matches(text, f"[{of.characters}]{{{of.window},}}"), judged))


def find_secrets(docs: DataFrame, forms: list[Form] = FORMS, classes: list[CharacterClass] = CLASSES, allowed: list[str] = ALLOWED) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``: kind, start and end of each secret.

    Places count code points; the end is exclusive. Spans are in order of
    start, then kind as listed. Forms are searched from left to right without
    overlap; spans of different kinds may overlap. ``allowed`` holds patterns
    of random strings that are not reported; it does not touch the forms. Null
    and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_written_secrets(text, i, form) for i, form in enumerate(forms)]
    found += [_random_secrets(text, len(forms) + i, c, allowed) for i, c in enumerate(classes)]
    spans = F.array_sort(F.concat(*found))
    return docs.select("doc_id", F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each form a document holds, and where all of its secrets are."""
    found = find_secrets(read_columns(spark, root, "documents", "doc_id", "text"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(of_kind(f.kind)).cast("long").alias(f"n_{f.kind}") for f in FORMS]
    return found.select("doc_id", *counts, F.sha2(told(of_kind(*[f.kind for f in FORMS])), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
