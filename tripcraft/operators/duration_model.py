"""How long a trip should take, from its zones, hour and day type, to find implausible durations.

Durations are compared as logarithms, so that errors are shares of the duration. A pair of zones that
few trips join says little by itself: its estimate starts from those of its two zones, and
moves to its own mean as trips come in. All means are taken from one table of sums per pair,
hour and day type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months whose trips the model never learns from, to measure it on.
HELD_OUT_MONTHS = (11, 12)

#: Trips that the estimate of the level above stands for.
PRIOR_TRIPS = 10

#: A duration is implausible when it is so many usual deviations away from the expected one.
MOST_DEVIATIONS = 5.0

TIME = ("pickup_hour", "is_weekend")
PAIR = ("pickup_location_id", "dropoff_location_id")


def _effect(cells: DataFrame, name: str, *keys: str) -> DataFrame:
    """The mean of what is ``left`` to explain per ``keys``, drawn towards 0 where trips are few."""
    return cells.groupBy(*keys).agg((F.sum("left") / (F.sum("trips") + PRIOR_TRIPS)).alias(name))


def _with(df: DataFrame, effect: DataFrame, *keys: str) -> DataFrame:
    """Join an effect, null keys included; keys that it lacks have none."""
    renamed = effect.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [df[key].eqNullSafe(renamed[f"_{key}"]) for key in keys]
    joined = df.join(renamed, same, "left").drop(*(f"_{key}" for key in keys))
    [name] = [c for c in effect.columns if c not in keys]
    return joined.withColumn(name, F.coalesce(name, F.lit(0.0)))


def trip_duration_model(fact: DataFrame, held_out_months: tuple[int, ...] = HELD_OUT_MONTHS) -> DataFrame:
    """Every trip of the fact with ``expected_minutes``, ``held_out`` and ``is_implausible``.

    Trips without a positive duration have no logarithm: they teach nothing and are implausible.
    ``usual_error`` is the median error on held-out trips, as a share of the duration (the same in every row; null if
    there are none).
    """
    minutes = F.when(F.col("trip_duration_minutes") > 0, F.col("trip_duration_minutes"))
    held_out = F.col("pickup_month").isin(*held_out_months)
    trips = fact.select("pickup_datetime", "dropoff_datetime", *PAIR, *TIME, "trip_duration_minutes", held_out.alias("held_out"), F.log(minutes).alias("log_minutes"))
    cells = trips.filter("not held_out and log_minutes is not null").groupBy(*PAIR, *TIME).agg(F.count(F.lit(1)).alias("trips"), F.sum("log_minutes").alias("left")).checkpoint()
    mean = cells.agg((F.sum("left") / F.sum("trips")).alias("mean"))
    left = cells.crossJoin(F.broadcast(mean)).withColumn("left", F.col("left") - F.col("mean") * F.col("trips")).drop("mean")
    effects: list[tuple[DataFrame, tuple[str, ...], str]] = []
    for name, keys in (("by_time", TIME), ("by_pickup", PAIR[:1]), ("by_dropoff", PAIR[1:]), ("by_pair", PAIR)):
        effect = _effect(left, name, *keys).checkpoint()
        effects.append((effect, keys, name))
        left = _with(left, effect, *keys).withColumn("left", F.col("left") - F.col(name) * F.col("trips")).drop(name)
    scored = trips.crossJoin(F.broadcast(mean))
    for effect, keys, _ in effects:
        scored = _with(scored, effect, *keys)
    expected: Column = F.col("mean")
    for _, _, name in effects:
        expected = expected + F.col(name)
    scored = scored.select(*trips.columns, expected.alias("expected"))
    off = F.abs(F.col("log_minutes") - F.col("expected"))
    # Medians, since a few trips run for days.
    spread = scored.agg(F.percentile_approx(F.when(~F.col("held_out"), off), 0.5).alias("spread"), F.percentile_approx(F.when(F.col("held_out"), off), 0.5).alias("error"))
    # The median deviation of a normal distribution is 0.6745 of its standard deviation.
    implausible = F.coalesce(off > MOST_DEVIATIONS * F.col("spread") / 0.6745, F.lit(True))
    return scored.crossJoin(F.broadcast(spread)).select(
        "pickup_datetime",
        "dropoff_datetime",
        *PAIR,
        "trip_duration_minutes",
        F.exp("expected").alias("expected_minutes"),
        implausible.alias("is_implausible"),
        "held_out",
        (F.exp("error") - 1).alias("usual_error"),
    )
