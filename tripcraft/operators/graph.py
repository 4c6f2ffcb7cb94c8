"""Stationary share of taxi flow over the directed zone-to-zone trip graph.

A PageRank-style power iteration run as Spark joins and aggregations: each
step pushes every zone's rank along its weighted out-edges and sums the
arrivals per zone. Zones without outgoing trips spread their rank evenly over
all zones, added as explicit edges so one step is one join and one
aggregation. Every few steps the ranks are checkpointed to the shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAMPING = 0.85


def trip_graph(fact: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, w): trips from zone src to zone dst, same-zone trips included."""
    return (
        fact.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _step_table(edges: DataFrame) -> DataFrame:
    """Per source zone, the rows one iteration needs, so a step reads the rank vector once.

    ``kind`` 0: a weighted out-edge (dst, p = w / out-weight). ``kind`` 1: a
    zero-weight self row, so every zone appears in the next vector. ``kind`` 2:
    for a zone without out-edges, a row with a null dst that collects its rank
    into the dangling mass.
    """
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    linked = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"), F.lit(0).alias("kind"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    flagged = nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left").select(
        "node", F.col("dangling").isNull().alias("dangling")
    )
    keep = flagged.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(1).alias("kind"))
    mass = flagged.filter("dangling").select(
        F.col("node").alias("src"), F.lit(None).cast("long").alias("dst"), F.lit(1.0).alias("p"), F.lit(2).alias("kind")
    )
    return linked.unionByName(keep).unionByName(mass)


def _step(table: DataFrame, ranks: DataFrame, base: float, damping: float, n: int) -> DataFrame:
    """One power-iteration step: a join, one aggregation by zone and a window over zone rows."""
    flows = (
        table.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .groupBy("dst")
        .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
    )
    dangling_mass = F.max(F.when(F.col("dst").isNull(), F.col("inflow"))).over(Window.partitionBy())
    return (
        flows.withColumn("mass", F.coalesce(dangling_mass, F.lit(0.0)))
        .filter(F.col("dst").isNotNull())
        .select(
            F.col("dst").alias("node"),
            (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.col("mass") / F.lit(float(n)))).alias("rank"),
        )
    )


def zone_flow_rank(
    fact: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    steps_per_round: int = 4,
    max_rounds: int = 150,
) -> DataFrame:
    """Rank of every zone that appears at either end of a trip; ranks are positive and sum to 1.

    Iterates r = (1 - d) / n + d * (P^T r + dangling mass / n) until the largest
    relative change over a round of steps is below ``tolerance``; with
    contraction d per step the remaining error is then below
    tolerance * d^k / (1 - d^k) for k steps per round (about 1.1e-8 here). The
    rank vector has one row per zone; it is checkpointed after each short round, which keeps both the
    plan (planning time grows with its depth) and the lineage small.
    """
    edges = trip_graph(fact)
    table = _step_table(edges).checkpoint()
    n = table.filter(F.col("kind") == 1).count()
    if n == 0:
        return table.select(F.col("src").alias("location_id"), F.lit(None).cast("double").alias("rank")).limit(0)
    base = (1.0 - damping) / n
    ranks = table.filter(F.col("kind") == 1).select(F.col("src").alias("node"), F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_rounds):
        previous = ranks
        for _ in range(steps_per_round):
            ranks = _step(table, ranks, base, damping, n)
        ranks = ranks.checkpoint()
        change = (
            ranks.join(previous.select("node", F.col("rank").alias("prev")), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("d"))
            .first()["d"]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_rounds * steps_per_round} steps")
    return ranks.select(F.col("node").alias("location_id"), "rank")
