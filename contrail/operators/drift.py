"""How far the rows that a model scores have moved from those it was trained on.

Both sides are reduced to counts per feature and value. The distance of a
numeric feature is the largest gap between the two shares of values up to x.
Between two served values only the training share moves, so the gap is largest
at a served value or just before it, and training counts are needed only there.
They are running sums, taken inside value ranges of similar size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.weather import nan_to_null
from contrail.session import stored


def feature_values(rows: DataFrame, numeric: list[str], text: list[str], keys: list[str]) -> DataFrame:
    """``keys, feature, number, word, n``: how often each value occurs; both are null for a missing one."""
    none = (F.lit(None).cast("double").alias("number"), F.lit(None).cast("string").alias("word"))
    numbers = [F.struct(F.lit(c).alias("feature"), (nan_to_null(F.col(c).cast("double")) + F.lit(0.0)).alias("number"), none[1]) for c in numeric]
    words = [F.struct(F.lit(c).alias("feature"), none[0], F.col(c).cast("string").alias("word")) for c in text]
    pairs = rows.select(*keys, F.explode(F.array(*numbers, *words)).alias("pair")).select(*keys, "pair.*")
    return pairs.groupBy(*keys, "feature", "number", "word").agg(F.count(F.lit(1)).alias("n"))


def _training_counts_at(served: DataFrame, training: DataFrame) -> DataFrame:
    """``feature, number, upto, below``: training values up to and below each served number."""
    both = training.select("feature", "number", "n").unionByName(served.select("feature", "number").distinct().withColumn("n", F.lit(0).cast("long")))
    both = both.filter("number is not null").groupBy("feature", "number").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    parts = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = stored(both.repartitionByRange(parts, "feature", "number").withColumn("range", F.spark_partition_id()), "value_ranges")
    so_far = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = both.groupBy("feature", "range").agg(F.sum("n").alias("all")).withColumn("before", F.coalesce(F.sum("all").over(so_far), F.lit(0)))
    inside = F.sum("n").over(Window.partitionBy("feature", "range").orderBy("number"))
    counts = both.withColumn("inside", inside).filter("least = 0").join(F.broadcast(offsets.drop("all")), ["feature", "range"])
    upto = F.col("before") + F.col("inside")
    return counts.select("feature", "number", upto.alias("upto"), (upto - F.col("n")).alias("below"))


def _summary(values: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Rows, known values, missing share and mean per feature."""
    known = F.col("number").isNotNull() | F.col("word").isNotNull()
    rows = values.groupBy(*keys, "feature").agg(
        F.sum("n").alias(f"{prefix}rows"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias(f"{prefix}known"),
        F.sum(F.col("number") * F.col("n")).alias("total"),
    )
    missing = 1 - F.col(f"{prefix}known") / F.col(f"{prefix}rows")
    mean = F.try_divide("total", F.col(f"{prefix}known").cast("double"))
    return rows.withColumns({f"{prefix}null_share": missing, f"{prefix}mean": mean}).drop("total")


def feature_drift(served: DataFrame, training: DataFrame, numeric: list[str], text: list[str], period: Column) -> DataFrame:
    """Per period of ``served`` and feature: rows, missing shares, means, and the distance of the distributions.

    ``drift`` runs from 0 (the same distribution) to 1 (nothing shared). It is
    null if either side has no value.
    """
    seen = stored(feature_values(served.withColumn("period", period), numeric, text, ["period"]), "served_values")
    known = stored(feature_values(training, numeric, text, []), "training_values")
    sides = _summary(seen, ["period"], "").join(F.broadcast(_summary(known, [], "train_")), "feature", "left")

    upto = F.sum("n").over(Window.partitionBy("period", "feature").orderBy("number"))
    numbers = seen.filter("number is not null").withColumn("served_upto", upto)
    numbers = numbers.join(_training_counts_at(numbers, known), ["feature", "number"]).join(sides, ["period", "feature"])

    def gap(own: Column, train: Column) -> Column:
        return F.abs(F.try_divide(own.cast("double"), F.col("known")) - F.try_divide(train.cast("double"), F.col("train_known")))

    widest = F.greatest(gap(F.col("served_upto"), F.col("upto")), gap(F.col("served_upto") - F.col("n"), F.col("below")))
    far = numbers.groupBy("period", "feature").agg(F.max(widest).alias("drift"))

    shares = known.filter("word is not null").select("feature", "word", F.col("n").alias("train_n"))
    words = seen.filter("word is not null").join(shares, ["feature", "word"], "left").join(sides, ["period", "feature"])
    train_share = F.coalesce("train_n", F.lit(0)) / F.nullif(F.col("train_known"), F.lit(0))
    # training values that were not served make up what is left of their shares
    apart = (F.sum(F.abs(F.col("n") / F.col("known") - train_share)) + 1 - F.sum(train_share)) / 2
    far = far.unionByName(words.groupBy("period", "feature").agg(apart.alias("drift")))
    return sides.join(far, ["period", "feature"], "left").select(
        "period", "feature", F.col("rows").alias("n"), "null_share", "train_null_share", F.col("mean").alias("served_mean"), "train_mean", "drift"
    )
