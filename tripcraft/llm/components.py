"""Groups of things linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.storage import remove, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component_id, for ``links`` (a, b).

    Each round moves every link of an id to the smallest id it is linked with,
    first the links to larger ids, then those to smaller ones, so that groups turn
    into stars around their smallest id in about as many rounds as the logarithm of
    their width. Each round is stored, and ends when it changes nothing.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        new = stored(small.where("a <> b").distinct(), "links")
        # Count and two sums tell whether the set of links is still the same.
        now = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        remove(edges)
        edges = new
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
