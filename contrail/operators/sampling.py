"""Reproducible, exact splits, folds, samples and row numbers, independent of partitioning.

Rows are ordered by a seeded 64-bit hash of their id (ties broken by the id),
so the choice is a fixed function of the input and the seed. Exact quotas
need positions in that order within each stratum; instead of one window per
stratum (a single task for the majority class), rows are grouped into
hash-range buckets. Per-bucket counts (a table bounded by strata x buckets)
give each bucket its starting position. Only buckets that straddle a quota or
fold boundary are ranked, with windows partitioned by (stratum, bucket).
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clocks import iso_date
from contrail.session import broadcast_if_small, cut_lineage

BUCKET_BITS = 12
MAX_OFFSET_ROWS = 200_000
SEED = 42


def seeded_hash(id_col: str, seed: int, salt: str) -> Column:
    """A uniform 64-bit key per id; different salts give independent orders."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(id_col))


def hash_bucket(key: Column, bits: int = BUCKET_BITS) -> Column:
    """Top ``bits`` of a signed 64-bit key: buckets ordered like the key itself."""
    return F.shiftright(key, 64 - bits)


def _running_sums(counts: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``_start``, the sum of ``_cnt`` before each row of its group, and ``_size``, the group's whole sum."""
    before = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_cnt").over(before), F.lit(0))
    return counts.withColumns({"_start": start, "_size": F.sum("_cnt").over(Window.partitionBy(*groups))})


def assign_by_position(
    df: DataFrame,
    strata: list[str],
    buckets: list[Column],
    order: list[Column],
    label: Callable[[Column, Column], Column],
    name: str,
    stratum_info: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = label(position, stratum_size) for each row.

    ``position`` is the 0-based rank of the row within its stratum in the
    order (buckets..., order...); buckets must be ordered consistently with
    ``order``. ``label`` must be non-decreasing in position. ``stratum_info``
    (one row per stratum, small) may add columns that ``label`` reads.
    """
    bcols = [f"_b{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(c) for b, c in zip(buckets, bcols)])
    offsets = cut_lineage(keyed.groupBy(*strata, *bcols).agg(F.count(F.lit(1)).alias("_cnt")))
    if len(bcols) > 1:
        # sum up the outer buckets first, so that no task holds all the inner ones
        outer = [*strata, *bcols[:-1]]
        sums = _running_sums(offsets.groupBy(*outer).agg(F.sum("_cnt").alias("_cnt")), strata, bcols[:-1])
        sums = sums.select(*outer, F.col("_start").alias("_outer"), F.col("_size").alias("_all"))
        offsets = _running_sums(offsets, outer, bcols[-1:]).join(sums, outer)
        offsets = offsets.withColumns({"_start": F.col("_start") + F.col("_outer"), "_size": F.col("_all")}).drop("_outer", "_all")
    else:
        offsets = _running_sums(offsets, strata, bcols)
    if stratum_info is not None:
        offsets = offsets.join(stratum_info, strata, "left")
    first = label(F.col("_start"), F.col("_size"))
    last = label(F.col("_start") + F.col("_cnt") - 1, F.col("_size"))
    offsets = offsets.withColumn("_first", first).withColumn("_uniform", first == last)
    offsets = broadcast_if_small(offsets, MAX_OFFSET_ROWS)
    joined = keyed.join(offsets, [*strata, *bcols])
    uniform = joined.filter(F.col("_uniform")).withColumn(name, F.col("_first"))
    rank = Window.partitionBy(*strata, *bcols).orderBy(*order)
    mixed = (
        joined.filter(~F.col("_uniform"))
        .withColumn("_pos", F.col("_start") + F.row_number().over(rank) - 1)
        .withColumn(name, label(F.col("_pos"), F.col("_size")))
        .drop("_pos")
    )
    helper = [*bcols, "_cnt", "_start", "_size", "_first", "_uniform"]
    if stratum_info is not None:
        helper += [c for c in stratum_info.columns if c not in strata]
    return uniform.unionByName(mixed).drop(*helper)


def _quota_table(df: DataFrame, strata: list[str], share_num: Column, share_den: Column, total: Column) -> DataFrame:
    """Largest-remainder quotas per stratum, in integer arithmetic.

    Each stratum of size ``_c`` is owed ``share_num / share_den`` rows
    (expressions over ``_c`` and ``_N``, the number of all rows). It gets the
    floor of that, and the strata with the largest remainders get one more
    each until the quotas add up to ``total``; so every quota is within one
    of what the stratum is owed.
    """
    return _quotas(df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_c")), strata, share_num, share_den, total)


def _quotas(sizes: DataFrame, strata: list[str], share_num: Column, share_den: Column, total: Column) -> DataFrame:
    """As :func:`_quota_table`, from the strata's sizes ``_c``."""
    sizes = sizes.withColumn("_N", F.sum("_c").over(Window.partitionBy()))
    sizes = sizes.withColumn("_num", share_num.cast("long")).withColumn("_den", share_den.cast("long"))
    sizes = sizes.withColumn("_base", F.floor(F.col("_num") / F.col("_den")).cast("long"))
    sizes = sizes.withColumn("_rem", F.col("_num") - F.col("_base") * F.col("_den"))
    short = total - F.sum("_base").over(Window.partitionBy())
    order = Window.orderBy((F.col("_rem") / F.col("_den")).desc(), *[F.col(s) for s in strata])
    extra = (F.row_number().over(order) <= short).cast("long")
    return sizes.withColumn("_quota", F.col("_base") + extra).select(*strata, "_quota")


def split_rule(
    df: DataFrame, stratum: str, id_col: str = "flight_id", test: Fraction = Fraction(1, 5), seed: int = SEED
) -> Column:
    """'test' for ceil(test x N) rows of ``df``, shared out among strata by largest remainder, else 'train'.

    Test rows are the first of their stratum in the order of the seeded hash, so
    the last of them decides for all others. The result reads only ``stratum``
    and ``id_col`` (unique in ``df``) and needs no join or shuffle of the rows
    it is applied to.
    """
    key = seeded_hash(id_col, seed, "split")
    keyed = df.select(F.col(stratum).alias("_s"), F.col(id_col).alias("_id"), key.alias("_key"), hash_bucket(key).alias("_b"))
    counts = cut_lineage(keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_cnt")))
    total = F.ceil(F.col("_N") * test.numerator / F.lit(test.denominator)).cast("long")
    sizes = counts.groupBy("_s").agg(F.sum("_cnt").alias("_c"))
    quotas = _quotas(sizes, ["_s"], F.col("_c") * test.numerator, F.lit(test.denominator), total)
    quotas = quotas.withColumnRenamed("_s", "_of")
    start = _running_sums(counts, ["_s"], ["_b"]).join(F.broadcast(quotas), F.col("_s").eqNullSafe(F.col("_of")))
    ends = start.filter((F.col("_start") < F.col("_quota")) & (F.col("_quota") <= F.col("_start") + F.col("_cnt")))
    ends = ends.select("_of", F.col("_b").alias("_end"), (F.col("_quota") - F.col("_start")).alias("_place"))
    inside = keyed.join(F.broadcast(ends), F.col("_s").eqNullSafe(F.col("_of")) & (F.col("_b") == F.col("_end")))
    place = F.row_number().over(Window.partitionBy("_s").orderBy("_key", "_id"))
    last = inside.withColumn("_at", place).filter(F.col("_at") == F.col("_place")).select("_s", "_key", "_id").collect()
    chosen = F.lit(False)
    for r in last:
        upto = (key < r["_key"]) | ((key == r["_key"]) & (F.col(id_col) <= F.lit(r["_id"])))
        chosen = chosen | (F.col(stratum).eqNullSafe(F.lit(r["_s"])) & upto)
    return F.when(chosen, F.lit("test")).otherwise(F.lit("train"))


def stratified_split(
    df: DataFrame, stratum: str, id_col: str = "flight_id", test: Fraction = Fraction(1, 5), seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' / 'test') by the :func:`split_rule` of the rows."""
    return df.withColumn("split", split_rule(df, stratum, id_col, test, seed))


def subsample(
    df: DataFrame, n: int, stratum: str | None, id_col: str = "flight_id", seed: int = SEED, salt: str = "sample"
) -> DataFrame:
    """All rows if there are at most ``n``; else exactly ``n`` rows, class shares kept when stratified."""
    strata = [stratum] if stratum else []
    work = df.withColumn("_one", F.lit(1)) if not strata else df
    strata = strata or ["_one"]
    take = F.least(F.lit(n).cast("long"), F.col("_N"))
    quotas = _quota_table(work, strata, F.col("_c") * take, F.col("_N"), take)
    key = seeded_hash(id_col, seed, salt)
    picked = assign_by_position(
        work.withColumn("_key", key),
        strata,
        [hash_bucket(F.col("_key"))],
        [F.col("_key"), F.col(id_col)],
        lambda pos, size: pos < F.col("_quota"),
        "_keep",
        stratum_info=quotas,
    )
    out = picked.filter("_keep").drop("_keep", "_key")
    return out.drop("_one") if "_one" in out.columns else out


def stratified_folds(
    df: DataFrame, stratum: Column, k: int = 10, id_col: str = "flight_id", seed: int = SEED, salt: str = "folds"
) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a stratum fold sizes differ by at most one."""
    key = seeded_hash(id_col, seed, salt)
    work = df.withColumn("_stratum", stratum).withColumn("_key", key)
    return assign_by_position(
        work,
        ["_stratum"],
        [hash_bucket(F.col("_key"))],
        [F.col("_key"), F.col(id_col)],
        lambda pos, size: F.floor(pos * k / size).cast("int"),
        "fold",
    ).drop("_stratum", "_key")


def temporal_split(df: DataFrame, year: int = 2024) -> DataFrame:
    """'train' for January-October, 'validation' for November, 'test' for December of ``year``."""
    day = iso_date(F.col("FlightDate"))
    in_year = F.year(day) == year
    m = F.month(day)
    split = (
        F.when(~in_year | day.isNull(), F.lit(None).cast("string"))
        .when(m <= 10, F.lit("train"))
        .when(m == 11, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("split", split)


def sequence_numbers(df: DataFrame, id_col: str = "flight_id", id_buckets: int = 4096) -> DataFrame:
    """Add ``seq`` = 1..N ordered by the parsed FlightDate (unparseable last), then by id.

    Buckets are (date, id range); the id range width comes from the id span,
    so one busy date is still ranked in many small partitions.
    """
    day = iso_date(F.col("FlightDate"))
    day_key = F.coalesce(F.datediff(day, F.lit("1970-01-01")), F.lit(2**31 - 1))
    span = df.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi"))
    work = df.withColumn("_day", day_key)
    bounds = span.first()
    lo = bounds["lo"] if bounds["lo"] is not None else 0
    hi = bounds["hi"] if bounds["hi"] is not None else 0
    width = max(1, (hi - lo + 1 + id_buckets - 1) // id_buckets)
    idb = F.floor((F.col(id_col) - F.lit(lo)) / F.lit(width))
    return assign_by_position(
        work,
        [],
        [F.col("_day"), idb],
        [F.col(id_col)],
        lambda pos, size: (pos + 1).cast("long"),
        "seq",
    ).drop("_day")
