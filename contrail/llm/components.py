"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    return (
        both.filter("neighbour > node")
        .join(least, "node")
        .select(F.col("neighbour").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges(a, b)``: component is the smallest node reachable.

    Repeated edges are allowed; nodes linked only to themselves and edges with
    a null end are left out. Every round keeps at most as many edges as there
    were, so a component of any size stays spread over the cluster.
    """
    edges = written(
        edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "components",
    )
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")))
    before = None
    while True:
        now = edges.agg(state.alias("state")).first()["state"]
        if now == before or now[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = now
        edges = written(_small_star(_large_star(edges)), "components")
