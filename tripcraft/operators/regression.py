"""Least-squares fare model for fare reasonableness checks.

fare = intercept + per_mile * miles + per_minute * minutes, fitted over all
fact rows. The normal equations need only first and second moments, so the
fit is one distributed aggregation (partial sums per task, merged in the
shuffle) followed by a closed-form 2x2 solve on centred moments, all as column
arithmetic: nothing but the one-row moment vector leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fare_linear_model(fact: DataFrame) -> DataFrame:
    """One row: intercept, per_mile, per_minute, rows used and r2 of the fit on the same rows."""
    y = F.col("fare_amount")
    a = F.col("trip_distance_miles")
    b = F.col("trip_duration_minutes")
    used = fact.filter(y.isNotNull() & a.isNotNull() & b.isNotNull())
    m = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(a).alias("sa"), F.sum(b).alias("sb"), F.sum(y).alias("sy"),
        F.sum(a * a).alias("saa"), F.sum(b * b).alias("sbb"), F.sum(a * b).alias("sab"),
        F.sum(a * y).alias("say"), F.sum(b * y).alias("sby"), F.sum(y * y).alias("syy"),
    )
    n = F.nullif(F.col("n").cast("double"), F.lit(0.0))
    caa = F.col("saa") - F.col("sa") * F.col("sa") / n
    cbb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cab = F.col("sab") - F.col("sa") * F.col("sb") / n
    cay = F.col("say") - F.col("sa") * F.col("sy") / n
    cby = F.col("sby") - F.col("sb") * F.col("sy") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    det = caa * cbb - cab * cab
    # Without spread, or with distance and duration in proportion, no single fit is best: the result is null.
    per_mile = F.try_divide(cay * cbb - cby * cab, det)
    per_minute = F.try_divide(cby * caa - cay * cab, det)
    solved = m.select(
        "*",
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        cay.alias("_cay"), cby.alias("_cby"), cyy.alias("_cyy"),
    )
    intercept = F.try_divide(F.col("sy") - F.col("per_mile") * F.col("sa") - F.col("per_minute") * F.col("sb"), F.col("n"))
    r2 = F.try_divide(F.col("per_mile") * F.col("_cay") + F.col("per_minute") * F.col("_cby"), F.col("_cyy"))
    return solved.select(
        intercept.alias("intercept"),
        "per_mile",
        "per_minute",
        F.col("n").cast("long").alias("rows"),
        r2.alias("r2"),
    )
