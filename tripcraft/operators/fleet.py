"""How many taxis are in use, wanted and left over, by sweeping over pickups and dropoffs in time.

Counting what is under way at once needs events in order, but no task gets more of them than
those of one minute and zone: each minute is swept by itself, and the minutes'
totals are then carried forward. Equal instants are summed first, so that a taxi
that is dropped off when another leaves is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.measures import flag
from tripcraft.functions.rounding import cents, cents_to_amount, round_ratio
from tripcraft.functions.timeparts import MICROS_PER_HOUR, from_wall_clock_hours, wall_clock_micros, weekend_flag

MICROS_PER_MINUTE = 60_000_000


def highest_running_total(changes: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the highest sum of ``change`` up to and including any instant ``at`` (microseconds), as ``highest``."""
    instants = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    minute = F.floor(F.col("at") / MICROS_PER_MINUTE).alias("minute")
    within = Window.partitionBy(*keys, "minute").orderBy("at")
    swept = instants.select(*keys, minute, "at", "change").select(*keys, "minute", "change", F.sum("change").over(within).alias("so_far"))
    minutes = swept.groupBy(*keys, "minute").agg(F.max("so_far").alias("so_far"), F.sum("change").alias("change"))
    earlier = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select(*keys, (F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("so_far")).alias("total"))
    return carried.groupBy(*keys).agg(F.max("total").alias("highest"))


def fleet_in_use_by_hour(fact: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: the most trips at one instant, and the minutes that all spend in it.

    A trip is under way from its pickup up to, but not including, its dropoff. Hours after
    the year's end count too if a trip runs that long.
    """
    trips = fact.select(wall_clock_micros("pickup_datetime").alias("start"), wall_clock_micros("dropoff_datetime").alias("end")).filter("end > start")
    first = F.floor(F.col("start") / MICROS_PER_HOUR)
    last = F.floor((F.col("end") - 1) / MICROS_PER_HOUR)
    hours = trips.select("start", "end", F.explode(F.sequence(first, last)).alias("hour"))
    begin = F.col("hour") * MICROS_PER_HOUR
    spent = F.least(F.col("end"), begin + MICROS_PER_HOUR) - F.greatest(F.col("start"), begin)
    per_hour = hours.groupBy("hour").agg(F.count_if(F.col("start") < begin).alias("from_before"), F.sum(spent).alias("micros"))
    # A dropoff on the hour ends a trip of the hour before, which this hour never counted.
    events = trips.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    inside = events.filter((F.col("change") > 0) | (F.col("at") % MICROS_PER_HOUR != 0))
    risen = highest_running_total(inside.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR)), "hour")
    return per_hour.join(risen, "hour", "left").select(
        from_wall_clock_hours("hour").alias("hour_start"),
        (F.col("from_before") + F.greatest(F.coalesce("highest", F.lit(0)), F.lit(0))).alias("peak_trips"),
        round_ratio(F.col("micros"), F.lit(MICROS_PER_MINUTE), 2).alias("occupied_minutes"),
    )


def _both_ends(fact: DataFrame, *columns: Column) -> DataFrame:
    """One row per trip end with a zone: location_id, its time ``at``, whether it is a pickup, and ``columns``."""
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_datetime").alias("at"), F.lit(True).alias("is_pickup")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), F.col("dropoff_datetime").alias("at"), F.lit(False).alias("is_pickup")),
    )
    return fact.select(F.explode(ends).alias("e")).select("e.*").filter(F.col("location_id").isNotNull()).select("*", *columns)


def zone_fleet_balance(fact: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per zone, hour of day and day type; below 0 the zone loses taxis."""
    day_type = F.when(weekend_flag(F.dayofweek("at")), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    ends = _both_ends(fact, F.hour("at").cast("long").alias("hour"), day_type.alias("day_type"))
    counted = ends.groupBy("location_id", "hour", "day_type").agg(F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("dropoffs"))
    return counted.withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


def opening_fleet_by_zone(fact: DataFrame) -> DataFrame:
    """Taxis that must stand in each zone at midnight so that every pickup of the day finds one there.

    A taxi is free where and when it is dropped off, also for a pickup at that
    instant. Every date starts afresh. One row per zone and date with a pickup.
    """
    ends = _both_ends(fact, F.to_date("at").alias("service_date"))
    keys = ("location_id", "service_date")
    counted = ends.groupBy(*keys).agg(F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("dropoffs")).filter("pickups > 0")
    changes = ends.select(*keys, wall_clock_micros("at").alias("at"), F.when(F.col("is_pickup"), 1).otherwise(-1).alias("change"))
    short = highest_running_total(changes, *keys)
    return counted.join(short, list(keys)).select(*keys, "pickups", "dropoffs", F.greatest(F.col("highest"), F.lit(0)).alias("taxis_needed"))


def earnings_by_start_zone(fact: DataFrame, next_trips: int = 10) -> DataFrame:
    """What a taxi can expect to earn, and how long it drives, over its next trips from each pickup zone.

    In each zone it makes one of the trips picked up there, all equally likely, and goes on
    from where that ended; where nothing is picked up it stops. The trips are
    read once, for totals per pair of zones, which are stored; every further trip is a join with those.
    """
    routes = (
        fact.filter(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("total_amount"))).alias("revenue"), F.sum(cents(F.col("trip_duration_minutes"))).alias("minutes"))
        .checkpoint()
    )
    zones = routes.groupBy("pickup_location_id").agg(
        F.sum("n").alias("trips"), (cents_to_amount(F.sum("revenue")) / F.sum("n")).alias("first_revenue"), (cents_to_amount(F.sum("minutes")) / F.sum("n")).alias("first_minutes")
    )
    expected = zones.select("pickup_location_id", F.col("first_revenue").alias("revenue"), F.col("first_minutes").alias("minutes"))
    for _ in range(next_trips - 1):
        onward = expected.select(F.col("pickup_location_id").alias("dropoff_location_id"), F.col("revenue").alias("then_revenue"), F.col("minutes").alias("then_minutes"))
        later = routes.join(onward, "dropoff_location_id", "left").groupBy("pickup_location_id").agg(
            F.sum(F.col("n") * F.coalesce("then_revenue", F.lit(0.0))).alias("then_revenue"), F.sum(F.col("n") * F.coalesce("then_minutes", F.lit(0.0))).alias("then_minutes")
        )
        expected = zones.join(later, "pickup_location_id").select(
            "pickup_location_id",
            (F.col("first_revenue") + F.col("then_revenue") / F.col("trips")).alias("revenue"),
            (F.col("first_minutes") + F.col("then_minutes") / F.col("trips")).alias("minutes"),
        )
    return zones.join(expected, "pickup_location_id").select(
        "pickup_location_id",
        "trips",
        F.col("first_revenue").alias("first_trip_revenue"),
        F.col("revenue").alias("expected_revenue"),
        F.col("minutes").alias("expected_minutes"),
        F.when(flag(F.col("minutes") != 0), F.col("revenue") / F.col("minutes") * 60).alias("revenue_per_hour"),
    )
