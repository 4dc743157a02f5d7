"""Scores turned into probabilities: the never-falling function of the score that fits the outcomes best.

Neighbouring scores whose outcomes fall are pooled until none do (isotonic
regression by pooling adjacent violators). That is done inside score ranges
first; a second pass pools the blocks that are left, far fewer than the scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 256


def pool(n: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """For each element, in order of score, the index of the first element of its block.

    A block ends where the share of positives rises. Shares are compared as
    whole numbers, so the blocks are exact.
    """
    blocks: list[list[int]] = []
    for i, (rows, hits) in enumerate(zip(n.tolist(), positives.tolist())):
        block = [i, rows, hits]
        while blocks and blocks[-1][2] * block[1] >= block[2] * blocks[-1][1]:
            first, rows, hits = blocks.pop()
            block = [first, rows + block[1], hits + block[2]]
        blocks.append(block)
    starts = [b[0] for b in blocks]
    return np.repeat(starts, np.diff([*starts, len(n)])).astype(np.int64)


def calibrate(scored: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    """``keys, score, n, observed_rate, calibrated`` per distinct score of each group.

    ``calibrated`` has the least sum of squared differences from the 0/1 labels
    among all functions that never fall with the score. Rows with a null or NaN
    score or a null label are left out.
    """
    s = F.col(score).cast("double")
    known = scored.filter(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    counts = known.groupBy(*keys, (s + F.lit(0.0)).alias("score")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))
    counts = counts.withColumn("range", F.least(F.greatest(F.floor(F.col("score") * RANGES), F.lit(-1)), F.lit(RANGES)))

    def pooled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score", ignore_index=True)
        return rows.assign(block=rows["score"].to_numpy()[pool(rows["n"].to_numpy(), rows["positives"].to_numpy())])

    def valued(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        whole = blocks.groupby(pool(blocks["n"].to_numpy(), blocks["positives"].to_numpy()))[["n", "positives"]].transform("sum")
        return blocks.assign(calibrated=whole["positives"] / whole["n"])[[*keys, "block", "calibrated"]]

    names = [f"{f.name} {f.dataType.simpleString()}" for f in counts.schema]
    blocked = counts.groupBy(*keys, "range").applyInPandas(pooled, ", ".join([*names, "block double"]))
    blocks = blocked.groupBy(*keys, "block").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    kinds = ", ".join([*(f"{k} {counts.schema[k].dataType.simpleString()}" for k in keys), "block double", "calibrated double"])
    values = blocks.groupBy(*keys).applyInPandas(valued, kinds)
    rate = (F.col("positives") / F.col("n")).alias("observed_rate")
    return blocked.join(values, [*keys, "block"]).select(*keys, "score", "n", rate, "calibrated")
