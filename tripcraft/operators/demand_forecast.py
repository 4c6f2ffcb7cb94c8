"""Trips to expect in each pickup zone and hour of the next week.

Most zones have only a trip or two an hour, too few to read a weekly pattern from one week.
So a zone's forecast is its recent number of trips a week, spread over the hours by its own
pattern of the past, which leans on that of all zones as far as it has few trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.timeparts import MICROS_PER_HOUR, from_wall_clock_hours, wall_clock_micros

WEEK_HOURS = 168

#: How much a week counts, compared with the week after it.
WEEK_WEIGHT = 0.93

#: Trips that the pattern of all zones stands for in a zone's own pattern.
SHARED_PATTERN_TRIPS = 200

#: Last weeks that are also forecast, each from those before it, to measure the error.
HELD_OUT_WEEKS = 4


def zone_hour_demand_forecast(fact: DataFrame, held_out_weeks: int = HELD_OUT_WEEKS) -> DataFrame:
    """Expected trips per pickup zone for each of the 168 hours after the last day with trips.

    Returns location_id, hour_start, expected_trips, and for each zone the mean absolute error over the
    held-out weeks: ``forecast_error``, and ``last_week_error`` of taking the same hour of
    the week before. Trips are counted once, by zone and hour; zones without a pickup have no
    rows, and trips without a pickup zone are left out.
    """
    hour = F.floor(wall_clock_micros("pickup_datetime") / MICROS_PER_HOUR).alias("hour")
    hourly = fact.filter(F.col("pickup_location_id").isNotNull()).groupBy(F.col("pickup_location_id").alias("location_id"), hour).agg(F.count(F.lit(1)).alias("trips"))
    # Weeks are counted back from the end of the last day, so that each is a whole one.
    end = hourly.agg(((F.floor(F.max("hour") / 24) + 1) * 24).alias("end"))
    back = F.col("end") - 1 - F.col("hour")
    counted = hourly.crossJoin(F.broadcast(end)).select("location_id", "end", F.floor(back / WEEK_HOURS).alias("week"), (WEEK_HOURS - 1 - back % WEEK_HOURS).alias("slot"), "trips")
    # A forecast made ``ago`` weeks before the end knows the weeks from then on back; it is for week ``ago - 1``.
    known = counted.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("week") + 1, F.lit(held_out_weeks)))).alias("ago"))
    age = F.col("week") - F.col("ago")
    weighted = F.when(age >= 0, F.col("trips") * F.pow(F.lit(WEEK_WEIGHT), age)).otherwise(0.0)
    slots = known.groupBy("location_id", "end", "ago", "slot").agg(
        F.sum(weighted).alias("past"), F.sum(F.when(age == 0, F.col("trips")).otherwise(0)).alias("last_week"), F.sum(F.when(age == -1, F.col("trips")).otherwise(0)).alias("actual")
    )
    pattern = slots.groupBy("ago", "slot").agg(F.sum("past").alias("all_past"))
    pattern = pattern.select("ago", "slot", (F.col("all_past") / F.sum("all_past").over(Window.partitionBy("ago"))).alias("share"))
    weeks = counted.agg(F.max("week").alias("oldest"))
    ago = F.explode(F.sequence(F.lit(0), F.lit(held_out_weeks))).alias("ago")
    grid = slots.groupBy("location_id", "end").agg(F.lit(0).alias("_")).select("location_id", "end", ago).select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    filled = grid.join(slots, ["location_id", "end", "ago", "slot"], "left").join(F.broadcast(pattern), ["ago", "slot"], "left").crossJoin(F.broadcast(weeks)).fillna(0, ["past", "last_week", "actual", "share"])
    zone_past = F.sum("past").over(Window.partitionBy("location_id", "ago"))
    # Weights of all weeks that the forecast knows, as a geometric sum.
    known_weeks = (1 - F.pow(F.lit(WEEK_WEIGHT), F.greatest(F.col("oldest") + 1 - F.col("ago"), F.lit(1)))) / (1 - WEEK_WEIGHT)
    own = (F.col("past") + F.col("share") * SHARED_PATTERN_TRIPS) / (zone_past + SHARED_PATTERN_TRIPS)
    expected = filled.select("location_id", "end", "ago", "slot", "last_week", "actual", (zone_past / known_weeks * own).alias("expected_trips"))
    zone = Window.partitionBy("location_id")
    held_out = F.col("ago") > 0
    judged = expected.select(
        "*",
        F.avg(F.when(held_out, F.abs(F.col("expected_trips") - F.col("actual")))).over(zone).alias("forecast_error"),
        F.avg(F.when(held_out, F.abs(F.col("last_week") - F.col("actual")))).over(zone).alias("last_week_error"),
    )
    return judged.filter(~held_out).select("location_id", from_wall_clock_hours("end + slot").alias("hour_start"), "expected_trips", "forecast_error", "last_week_error")
