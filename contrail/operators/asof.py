"""Nearest-in-time as-of join, expressed as an interval equi-join.

Spark has no public as-of join. Instead of ranking the (large) probe side per
key, every observation on the (small) right side is given the interval of
probe times it is nearest to:

    lo = max(t - tol, floor((prev + t) / 2) + 1)
    hi = min(t + tol, floor((t + next) / 2))

Intervals of one key are disjoint, and an exact midpoint belongs to the
earlier observation. Each interval is exploded into the fixed-width buckets it
touches, and the probe side is left-joined on (key, bucket) with
``probe BETWEEN lo AND hi``. Every probe row matches at most one observation,
so the join keeps the probe row count and needs no regrouping afterwards;
buckets spread a busy key over many join partitions.

``prev``/``next`` come from windows partitioned by (key, day) rather than by
key, with observations near a day edge copied into the neighbouring day, so no
window partition grows with the length of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.functions.clocks import seconds_since_epoch
from contrail.session import broadcast_if_small, cut_lineage

DAY = 86_400
MAX_EDGE_ROWS = 50_000
EDGE_COPIES = 64


def _neighbours_bounded(obs: DataFrame, key: str, reach: int) -> DataFrame:
    """Add ``_prev``/``_next`` (epoch seconds) within ``reach`` seconds, using day windows."""
    span = max(DAY, 2 * reach)
    home = F.floor(F.col("_t") / span)
    # Each observation's home day, plus halo copies for observations close to a day edge.
    rows = obs.select(
        "*",
        F.inline(
            F.array(
                F.struct(home.alias("_part"), F.lit(True).alias("_own"), F.lit(True).alias("_keep")),
                F.struct((home - 1).alias("_part"), F.lit(False).alias("_own"),
                         (F.col("_t") - home * span <= reach).alias("_keep")),
                F.struct((home + 1).alias("_part"), F.lit(False).alias("_own"),
                         ((home + 1) * span - F.col("_t") <= reach).alias("_keep")),
            )
        ),
    ).filter(F.col("_keep"))
    w = Window.partitionBy(key, "_part").orderBy("_t")
    return (
        rows.select("*", F.lag("_t").over(w).alias("_prev"), F.lead("_t").over(w).alias("_next"))
        .filter(F.col("_own"))
        .drop("_part", "_own", "_keep")
    )


def _neighbours_unbounded(obs: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("_t")
    return obs.withColumn("_prev", F.lag("_t").over(w)).withColumn("_next", F.lead("_t").over(w))


def ownership_intervals(
    right: DataFrame,
    key: str,
    time_col: str,
    tolerance_seconds: int | None,
    bucket_seconds: int,
) -> DataFrame:
    """Right rows (unique per key and time) with ``_lo``/``_hi`` and one row per ``_bucket``."""
    obs = right.withColumn("_t", seconds_since_epoch(F.col(time_col)))
    if tolerance_seconds is None:
        obs = _neighbours_unbounded(obs, key)
        lo = F.when(F.col("_prev").isNull(), F.col("_t")).otherwise(
            F.floor((F.col("_prev") + F.col("_t")) / 2) + 1
        )
        hi = F.when(F.col("_next").isNull(), F.col("_t")).otherwise(
            F.floor((F.col("_t") + F.col("_next")) / 2)
        )
    else:
        tol = int(tolerance_seconds)
        obs = _neighbours_bounded(obs, key, 2 * tol)
        lo = F.greatest(
            F.col("_t") - tol,
            F.coalesce(F.floor((F.col("_prev") + F.col("_t")) / 2) + 1, F.col("_t") - tol),
        )
        hi = F.least(
            F.col("_t") + tol,
            F.coalesce(F.floor((F.col("_t") + F.col("_next")) / 2), F.col("_t") + tol),
        )
    b = int(bucket_seconds)
    return (
        obs.withColumn("_lo", lo.cast("long"))
        .withColumn("_hi", hi.cast("long"))
        .withColumn(
            "_bucket",
            F.explode(F.sequence(F.floor(F.col("_lo") / b), F.floor(F.col("_hi") / b))),
        )
        .drop("_prev", "_next", "_t")
    )


def intervals_by_day(intervals: DataFrame, bucket_seconds: int) -> DataFrame:
    """``ownership_intervals`` with ``_iday``, the days since 1970 whose probes may fall into their bucket.

    A day's probes run from its midnight to the next one, both included.
    """
    per_day = DAY // int(bucket_seconds)
    day = F.floor(F.col("_bucket") / per_day)
    next_midnight = (F.pmod(F.col("_bucket"), F.lit(per_day)) == 0) & (F.col("_lo") <= F.col("_bucket") * int(bucket_seconds))
    return intervals.withColumn("_iday", F.explode(F.when(next_midnight, F.array(day - 1, day)).otherwise(F.array(day))))


def join_intervals(
    left: DataFrame,
    intervals: DataFrame,
    left_key: Column | str,
    probe: Column | str,
    right_key: str,
    renames: dict[str, str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Left-join probes to :func:`intervals_by_day` (built with a tolerance).

    ``renames`` maps interval payload columns to output names. Building the
    intervals once and joining them for several probe columns lets Spark
    reuse the same exchange for every join. Probes that are dealt out by their
    column ``_day`` stay where they are: the intervals come to them and are
    looked up by hash, so the probes are not sorted either.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    pr = F.col(probe) if isinstance(probe, str) else probe
    seconds = seconds_since_epoch(pr)
    probes = left.withColumns({"_lkey": lk, "_p": seconds, "_pb": F.floor(seconds / int(bucket_seconds))})
    side = intervals.withColumnRenamed(right_key, "_rkey").hint("shuffle_hash")
    cond = (
        (probes["_day"] == side["_iday"])
        & (probes["_lkey"] == side["_rkey"])
        & (probes["_pb"] == side["_bucket"])
        & probes["_p"].between(side["_lo"], side["_hi"])
    )
    joined = probes.join(side, cond, "left").withColumnsRenamed(renames)
    return joined.drop("_lkey", "_p", "_pb", *[c for c in side.columns if c not in renames])


def edge_observations(right: DataFrame, key: str, time_col: str, payload: list[str]) -> DataFrame:
    """One row per key: ``_first`` and ``_last``, its earliest and latest observation."""
    row = F.struct(time_col, *payload)
    return right.groupBy(F.col(key).alias("_ekey")).agg(
        F.min_by(row, time_col).alias("_first"), F.max_by(row, time_col).alias("_last")
    )


def join_edges(probes: DataFrame, edges: DataFrame) -> DataFrame:
    """Left-join probes (``_lkey``, ``_spread``) to the edges of their key.

    Many edges are not broadcast but copied, and each probe meets the copy that
    its ``_spread`` picks, so the probes of one key are dealt over many tasks.
    """
    edges = cut_lineage(edges)
    small = broadcast_if_small(edges, MAX_EDGE_ROWS)
    if small is not edges:
        return probes.join(small, probes["_lkey"] == small["_ekey"], "left").drop("_ekey")
    copies = edges.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(EDGE_COPIES - 1))))
    same = (probes["_lkey"] == copies["_ekey"]) & (F.pmod(probes["_spread"], F.lit(EDGE_COPIES)) == copies["_copy"])
    return probes.join(copies, same, "left").drop("_ekey", "_copy")


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    left_key: Column | str,
    probe: Column | str,
    right_key: str,
    right_time: str,
    payload: list[str],
    tolerance_seconds: int | None = 3 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Left as-of join: each left row gets the right row of the same key nearest ``probe``.

    ``right`` must hold one row per (``right_key``, ``right_time``). A tie
    between an earlier and a later observation goes to the earlier one. With
    a tolerance, observations further than it (inclusive bound) do not match.
    Without one, every probe of a key with data matches: a probe before the
    first or after the last observation gets that one. ``right`` is then read
    twice, so pass a stored table. Unmatched rows and null probes are kept with
    null payload columns. ``right_time`` and ``payload`` columns are appended
    under their own names.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    pr = F.col(probe) if isinstance(probe, str) else probe
    right = right.select(right_key, right_time, *payload)
    intervals = ownership_intervals(right, right_key, right_time, tolerance_seconds, bucket_seconds).withColumnRenamed(right_key, "_rkey")
    probes = left.withColumn("_lkey", lk).withColumn("_p", seconds_since_epoch(pr))
    bucket = F.floor(F.col("_p") / int(bucket_seconds))
    if tolerance_seconds is None:
        hashable = [c for c, kind in left.dtypes if "map<" not in kind]
        probes = join_edges(probes.withColumn("_spread", F.xxhash64(*hashable)), edge_observations(right, right_key, right_time, payload))
        edge = F.when(F.col("_p") < seconds_since_epoch(F.col(f"_first.{right_time}")), F.col("_first")).when(
            F.col("_p") > seconds_since_epoch(F.col(f"_last.{right_time}")), F.col("_last")
        )
        probes = probes.withColumn("_edge", edge).drop("_first", "_last")
        # Matched already: an empty bucket of their own keeps these rows from meeting in one task.
        bucket = F.when(F.col("_edge").isNull(), bucket).otherwise(F.col("_spread"))
    probes = probes.withColumn("_pb", bucket)
    cond = (
        (probes["_lkey"] == intervals["_rkey"])
        & (probes["_pb"] == intervals["_bucket"])
        & probes["_p"].between(intervals["_lo"], intervals["_hi"])
    )
    joined = probes.join(intervals, cond, "left")
    if tolerance_seconds is None:
        joined = joined.withColumns({c: F.coalesce(F.col(f"_edge.{c}"), F.col(c)) for c in [right_time, *payload]})
        # An edge observation's own nulls stay null: no interval holds a probe beyond the edges.
        joined = joined.drop("_edge", "_spread")
    return joined.drop("_lkey", "_p", "_pb", "_rkey", "_lo", "_hi", "_bucket")
