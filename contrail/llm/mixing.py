"""Mix sources to target weights with a temperature, in DataFrame operations alone.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised. Bisection finds the
smallest exponent that keeps the mix within a limit: on how often a text
repeats, or on the entropy of the weights. Each source then runs through its
documents in random passes until its part of the token budget is used. The
last pass is cut in blocks: whole blocks are taken by their token sums, and
only the one block where the budget ends is ranked by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_columns, written

MAX_REPEATS = 2.0
SEED = 17
#: A pass is a random order of 2^63 places, cut into 2^12 blocks.
RANK_BITS, BLOCK_BITS = 63, 12
EXPONENT_STEPS = 24


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space, and one token that ends the text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def _weight(exponent: float) -> Column:
    """The unnormalised weight of a source with the column share."""
    return F.pow("share", F.lit(float(exponent)))


def repeats(exponent: float, budget: int | None) -> Column:
    """Aggregate: passes through the source that repeats most.

    Without a budget the mix is just long enough to hold every document once.
    """
    passes = _weight(exponent) / F.col("share")
    if budget is None:
        return F.max(passes) / F.min(passes)
    return F.max(passes) / F.sum(_weight(exponent)) * budget / F.max("all_tokens")


def entropy(exponent: float) -> Column:
    """Aggregate: entropy of the normalised weights in nats."""
    w = _weight(exponent)
    return F.log(F.sum(w)) - F.sum(w * F.log(w)) / F.sum(w)


def find_exponent(shares: DataFrame, limit: float, measure=repeats, **options) -> float:
    """The smallest exponent from 0 to 1 whose ``measure`` over ``shares`` is at most ``limit``; 1 if none is."""
    low, high = 0.0, 1.0
    if (shares.agg(measure(low, **options)).first()[0] or 0) <= limit:
        return low
    for _ in range(EXPONENT_STEPS):
        middle = (low + high) / 2
        if shares.agg(measure(middle, **options)).first()[0] <= limit:
            high = middle
        else:
            low = middle
    return high


def _rank(doc_id: Column) -> Column:
    """Place of a document in the random order of a pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 64 - RANK_BITS)


def _cut_last_pass(sized: DataFrame, blocks: DataFrame, quotas: DataFrame) -> DataFrame:
    """``source, cut``: the last place of the final pass that fits the source's remaining tokens."""
    so_far = Window.partitionBy("source").orderBy("block")
    ends = blocks.join(quotas.select("source", "rest"), "source").withColumn("through", F.sum("tokens").over(so_far))
    whole = ends.filter("through <= rest").groupBy("source").agg(((F.max("block") + 1) * 2 ** (RANK_BITS - BLOCK_BITS) - 1).alias("cut"))
    border = ends.filter("through > rest and through - tokens <= rest").select("source", "block", (F.col("rest") - F.col("through") + F.col("tokens")).alias("room"))
    ranked = sized.join(border, ["source", "block"])
    used = F.sum("tokens").over(Window.partitionBy("source").orderBy("rank"))
    part = ranked.withColumn("used", used).filter("used <= room").groupBy("source").agg(F.max("rank").alias("cut"))
    return whole.unionByName(part).groupBy("source").agg(F.max("cut").alias("cut"))


def plan_mixture(sized: DataFrame, budget: int | None = None, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """``source, share, weight, passes, whole_passes, cut`` for ``sized(source, rank, block, tokens)``.

    With ``target_entropy`` (in nats) the exponent brings the entropy of the
    weights down to it, else it is the smallest that keeps to ``max_repeats``.
    """
    blocks = written(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing_blocks")
    all_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).withColumn("all_tokens", F.lit(all_tokens))
    shares = written(totals.withColumn("share", F.col("tokens") / F.col("all_tokens")), "mixing_shares")
    if target_entropy is None:
        exponent = find_exponent(shares, max_repeats, budget=budget)
    else:
        exponent = find_exponent(shares, target_entropy, entropy)
    total, least = shares.agg(F.sum(_weight(exponent)), F.min(_weight(exponent) / F.col("share"))).first()
    weighted = shares.withColumn("weight", _weight(exponent) / F.lit(total or 1.0))
    per_pass = F.lit(budget) / F.col("all_tokens") if budget is not None else F.lit((total or 1.0) / (least or 1.0))
    quotas = weighted.withColumn("passes", F.round(F.col("weight") / F.col("share") * per_pass, 6))
    quotas = quotas.withColumn("whole_passes", F.floor("passes")).withColumn("rest", F.floor((F.col("passes") - F.col("whole_passes")) * F.col("tokens")))
    quotas = written(quotas.select("source", "share", "weight", "passes", "whole_passes", "rest"), "mixing_quotas")
    cuts = _cut_last_pass(sized, blocks, quotas)
    return written(quotas.join(cuts, "source", "left").drop("rest").fillna(-1, ["cut"]), "mixing_plan")


def mix_sources(docs: DataFrame, **target) -> DataFrame:
    """``row, tokens, pass, position`` of every drawing from ``docs(doc_id, text, source)``.

    ``row`` holds all columns of the document. Reading by position, which runs
    from 0 to 1, keeps every stretch of the mix near the target weights. Null
    sources are one source of their own; null and empty texts count one token;
    rows that repeat a doc_id are drawn together. For ``target`` see
    :func:`plan_mixture`; by default every document is drawn at least once and
    none more than twice.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null differs from every name
    rank = _rank(F.col("doc_id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), source.alias("source"), rank.alias("rank"), count_tokens(F.col("text")).alias("tokens"))
    sized = written(rows.select("source", "rank", F.shiftright("rank", RANK_BITS - BLOCK_BITS).alias("block"), "tokens"), "mixing_sizes")
    drawn = rows.join(plan_mixture(sized, **target), "source")
    times = F.col("whole_passes") + (F.col("rank") <= F.col("cut")).cast("long")
    drawn = drawn.filter(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    # every whole pass has an order of its own; the last one ends at the cut
    whole = F.shiftrightunsigned(F.xxhash64("rank", "pass"), 64 - RANK_BITS) / 2.0**RANK_BITS
    last = F.col("rank") / (F.col("cut") + 1.0) * (F.col("passes") - F.col("whole_passes"))
    place = F.when(F.col("pass") == F.col("whole_passes"), last).otherwise(whole)
    return drawn.select("row", "tokens", "pass", ((F.col("pass") + place) / F.col("passes")).alias("position"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed so that small sources appear up to twice."""
    mixed = mix_sources(read_columns(spark, root, "documents", "doc_id", "source", "text"))
    return mixed.select("row.doc_id", "row.source", "tokens", "pass", "position")
