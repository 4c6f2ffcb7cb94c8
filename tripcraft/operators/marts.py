"""The four KPI marts over the trip fact.

Marts group on ids first and attach zone labels afterwards through a
broadcast of the (small, one-row-per-id) zone dimension, so the big side never
shuffles for a join. Means are exact (see ``aggregates``). The global
quantities (share of all trips, maxima and mean over zones) are windows over
already-aggregated rows, whose count is bounded by the key domain
(hours x weekdays x months x zones, or zones), not by the trip count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG, PipelineConfig
from tripcraft.functions.measures import flag
from tripcraft.functions.rounding import round_amount, round_ratio
from tripcraft.operators.aggregates import (
    amount,
    cents_sum,
    mean_parts,
    mean_r2,
    mean_unrounded,
    pct_r,
    rollup_mean_parts,
    trip_count,
)
from tripcraft.operators.dimensions import zone_labels


# Means of the marts: prefix of their parts -> trip column.
MEASURES = {
    "trip": "total_amount",
    "rpm": "revenue_per_mile",
    "rph": "revenue_per_hour",
    "fare": "fare_amount",
    "tip": "tip_amount",
    "dist": "trip_distance_miles",
    "dur": "trip_duration_minutes",
}


def _sums(prefixes: Iterable[str]) -> list[Column]:
    return [c for p in prefixes for c in mean_parts(MEASURES[p], p)]


def _rolled_up_sums(prefixes: Iterable[str]) -> list[Column]:
    return [c for p in prefixes for c in rollup_mean_parts(p)]


def _rolled_up(*columns: str) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]


def _all_rows() -> Window:
    """A window over every row of an aggregated (key-bounded) frame."""
    return Window.partitionBy()


def _calendar_labels(dates: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(dates.select(F.col("date_id").alias("pickup_date"), *cols))


def _pickup_labels(zones: DataFrame, **renames: str) -> DataFrame:
    labels = zone_labels(zones).select(
        F.col("location_id").alias("pickup_location_id"),
        *[F.col(src).alias(dst) for src, dst in renames.items()],
    )
    return labels


def trip_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Exact sums and counts per pickup hour, weekday, month and pickup zone, with the calendar's labels.

    The demand, efficiency and zone marts can all be added up from them, so that one pass over
    the trips serves the three. Trips are grouped by the first date that has the same labels as
    theirs, which is shorter than the texts; these are attached to the groups.
    """
    names = ("day_name", "day_type", "month_name")
    # Without any label a date is the same as one that the calendar lacks.
    first_date = F.when(F.coalesce(*names).isNotNull(), F.min("date_id").over(Window.partitionBy(*names)))
    days = dates.select(F.col("date_id").alias("pickup_date"), first_date.alias("_day"), *names)
    return (
        fact.join(F.broadcast(days.select("pickup_date", "_day")), "pickup_date", "left")
        .groupBy("pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_location_id", "_day")
        .agg(
            trip_count(),
            *_sums(MEASURES),
            F.count_if("is_credit_card").alias("cc"),
            F.count_if("is_airport_pickup").alias("ap"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped"),
            cents_sum(_cbd_fee(), "fee_s"),
        )
        .join(F.broadcast(days.select("_day", *names).distinct()), "_day", "left")
        .drop("_day")
    )


def _cbd_fee() -> Column:
    return F.coalesce(F.col("cbd_congestion_fee"), F.lit(0.0))


def mart_hourly_demand(fact: DataFrame, dates: DataFrame, zones: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Demand and revenue per pickup hour, weekday, month and pickup zone, with share of all trips.

    ``totals``, here and in the other marts, are the stored or cached ``trip_totals`` of ``fact``,
    which is then not read again.
    """
    if totals is None:
        grouped = trip_totals(fact, dates).withColumn("_all_trips", F.sum("total_trips").over(_all_rows()))
    else:
        grouped = totals.crossJoin(F.broadcast(totals.agg(F.sum("total_trips").alias("_all_trips"))))
    labels = _pickup_labels(zones, zone_name="pickup_zone", borough="pickup_borough")
    return grouped.join(labels, "pickup_location_id", "left").select(
        "pickup_hour",
        "pickup_day_of_week",
        "day_name",
        "day_type",
        "pickup_month",
        "month_name",
        "pickup_location_id",
        "pickup_zone",
        "pickup_borough",
        "total_trips",
        amount("trip_s").alias("total_revenue"),
        mean_r2("trip").alias("avg_revenue_per_trip"),
        mean_r2("rph").alias("avg_revenue_per_hour"),
        mean_r2("dist").alias("avg_distance_miles"),
        mean_r2("dur").alias("avg_duration_minutes"),
        pct_r(F.col("total_trips"), F.col("_all_trips"), 4).alias("demand_pct_of_total"),
    )


def mart_revenue_efficiency(fact: DataFrame, dates: DataFrame, zones: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Revenue efficiency per pickup hour, month, day type and pickup borough.

    A trip whose zone has no dimension row falls in the null-borough group,
    apart from ``Unknown``.
    """
    measures = ("rph", "rpm", "trip", "tip", "dist", "dur")
    if totals is None:
        rows = fact.join(_calendar_labels(dates, "month_name", "day_type"), "pickup_date", "left")
        sums = [trip_count(), *_sums(measures), F.count_if(F.col("tip_amount") > 0).alias("tipped"), cents_sum(_cbd_fee(), "fee_s")]
    else:
        rows = totals
        sums = [*_rolled_up("total_trips", "tipped", "fee_s"), *_rolled_up_sums(measures)]
    return (
        rows.join(_pickup_labels(zones, borough="borough"), "pickup_location_id", "left")
        .groupBy("pickup_hour", "pickup_month", "month_name", "day_type", "borough")
        .agg(*sums)
        .select(
            "pickup_hour",
            "pickup_month",
            "month_name",
            "day_type",
            "borough",
            "total_trips",
            mean_r2("rph").alias("avg_revenue_per_hour"),
            mean_r2("rpm").alias("avg_revenue_per_mile"),
            mean_r2("trip").alias("avg_revenue_per_trip"),
            amount("trip_s").alias("total_revenue"),
            mean_r2("tip").alias("avg_tip"),
            pct_r(F.col("tipped"), F.col("total_trips"), 1).alias("pct_trips_with_tip"),
            mean_r2("dist").alias("avg_distance"),
            mean_r2("dur").alias("avg_duration_minutes"),
            round_ratio(F.col("fee_s"), F.col("total_trips"), 2, num_scale=2).alias("avg_cbd_fee"),
            amount("fee_s").alias("total_cbd_fees_collected"),
        )
    )


def route_stats(fact: DataFrame) -> DataFrame:
    """Exact per-route partial aggregates (directed pickup -> dropoff zone pairs)."""
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        trip_count(),
        *mean_parts("total_amount", "trip"),
        cents_sum("total_amount", "rev_s"),
        *mean_parts("revenue_per_mile", "rpm"),
        *mean_parts("trip_distance_miles", "dist"),
        *mean_parts("trip_duration_minutes", "dur"),
        *mean_parts("tip_amount", "tip"),
    )


def mart_route_analysis(fact: DataFrame, zones: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Statistics of every directed zone pair with at least ``route_min_trips`` trips."""
    labels = zone_labels(zones)
    pu = labels.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("zone_name").alias("pickup_zone"),
        F.col("borough").alias("pickup_borough"),
        F.col("is_airport").alias("_pu_airport"),
    )
    do = labels.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("zone_name").alias("dropoff_zone"),
        F.col("borough").alias("dropoff_borough"),
        F.col("is_airport").alias("_do_airport"),
    )
    return (
        route_stats(fact)
        .filter(F.col("total_trips") >= config.route_min_trips)
        .join(pu, "pickup_location_id", "left")
        .join(do, "dropoff_location_id", "left")
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "pickup_zone",
            "pickup_borough",
            "dropoff_zone",
            "dropoff_borough",
            flag(F.col("pickup_borough") == F.col("dropoff_borough")).alias("is_same_borough"),
            flag(F.col("_pu_airport") | F.col("_do_airport")).alias("is_airport_route"),
            "total_trips",
            mean_r2("trip").alias("avg_revenue_per_trip"),
            amount("rev_s").alias("total_revenue"),
            mean_r2("rpm").alias("avg_revenue_per_mile"),
            mean_r2("dist").alias("avg_distance_miles"),
            mean_r2("dur").alias("avg_duration_minutes"),
            mean_r2("tip").alias("avg_tip"),
        )
    )


def zone_hour_stats(fact: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Exact partial aggregates per pickup zone and pickup hour."""
    if totals is not None:
        return totals.groupBy("pickup_location_id", "pickup_hour").agg(F.sum("total_trips").alias("n"), *_rolled_up_sums(MEASURES), *_rolled_up("cc", "ap"))
    return fact.groupBy("pickup_location_id", "pickup_hour").agg(
        trip_count("n"),
        *_sums(MEASURES),
        F.count_if("is_credit_card").alias("cc"),
        F.count_if("is_airport_pickup").alias("ap"),
    )


def _peak_key():
    """Trips and hour packed in one long so that ``max`` picks the most trips, then the earliest hour.

    A plain long keeps the roll-up a hash aggregate (a struct maximum would force a sort aggregate).
    """
    return F.col("n") * 32 + (31 - F.col("pickup_hour"))


def _peak_columns():
    return [
        (F.lit(31) - F.col("_peak") % 32).cast("long").alias("peak_hour"),
        F.call_function("div", F.col("_peak"), F.lit(32)).alias("peak_hour_trips"),
    ]


def zone_stats(fact: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per pickup zone: exact sums and counts plus the peak hour, from one scan of the fact.

    The busiest hour comes from the same zone-and-hour partials (earliest hour
    on a tie), so the fact is read once for all zone measures.
    """
    return zone_hour_stats(fact, totals).groupBy("pickup_location_id").agg(
        F.sum("n").alias("total_trips"),
        *_rolled_up_sums(MEASURES),
        *_rolled_up("cc", "ap"),
        F.max(_peak_key()).alias("_peak"),
    ).select("*", *_peak_columns()).drop("_peak")


def efficiency_score(rpm_prefix: str = "rpm", rph_prefix: str = "rph") -> tuple:
    """(exact r2 efficiency score, unrounded double) of mean revenue per mile x per hour / 100."""
    big = "decimal(38,0)"
    num = F.col(f"{rpm_prefix}_s").cast(big) * F.col(f"{rph_prefix}_s").cast(big)
    den = F.col(f"{rpm_prefix}_n").cast(big) * F.col(f"{rph_prefix}_n").cast(big)
    exact = round_ratio(num, den, 2, num_scale=6)
    unrounded = mean_unrounded(rpm_prefix) * mean_unrounded(rph_prefix) / F.lit(100)
    return exact, unrounded


def mart_zone_kpis(fact: DataFrame, zones: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, totals: DataFrame | None = None) -> DataFrame:
    """Per pickup zone KPIs: volume, revenue, efficiency, fleet priority, peak load, utilization."""
    w_trips, w_rev, w_eff = config.fleet_weights
    score_exact, eff = efficiency_score()
    stats = zone_stats(fact, totals).select("*", eff.alias("_eff"), mean_unrounded("trip").alias("_mean_total"))
    max_n = F.max("total_trips").over(_all_rows())
    max_rev = F.max("_mean_total").over(_all_rows())
    max_eff = F.max("_eff").over(_all_rows())
    fleet = (
        F.col("total_trips") / max_n * w_trips
        + F.when(max_rev != 0, F.col("_mean_total") / max_rev) * w_rev
        + F.when(max_eff != 0, F.col("_eff") / max_eff) * w_eff
    ) * 100
    zones_with_trips = F.count(F.lit(1)).over(_all_rows())
    all_trips = F.sum("total_trips").over(_all_rows())
    labels = zone_labels(zones).select(
            F.col("location_id").alias("pickup_location_id"), "zone_name", "borough", "service_zone", "is_airport"
        )
    return (
        stats.select(
            "*",
            # Rounding to nine places first takes back what the sum of doubles is off, so that exact halves round up.
            round_amount(round_amount(fleet, 9), 1).alias("fleet_priority_score"),
            round_ratio(F.col("total_trips") * zones_with_trips, all_trips, 2).alias("zone_utilization_proxy"),
        )
        .join(labels, "pickup_location_id", "left")
        .select(
            F.col("pickup_location_id").alias("zone_id"),
            "zone_name",
            "borough",
            "service_zone",
            "is_airport",
            "total_trips",
            amount("trip_s").alias("total_revenue"),
            mean_r2("trip").alias("avg_revenue_per_trip"),
            mean_r2("rpm").alias("avg_revenue_per_mile"),
            mean_r2("rph").alias("avg_revenue_per_hour"),
            mean_r2("fare").alias("avg_fare"),
            mean_r2("tip").alias("avg_tip"),
            mean_r2("dist").alias("avg_distance_miles"),
            mean_r2("dur").alias("avg_duration_minutes"),
            pct_r(F.col("cc"), F.col("total_trips"), 1).alias("pct_credit_card"),
            pct_r(F.col("ap"), F.col("total_trips"), 1).alias("pct_airport_trips"),
            score_exact.alias("zone_efficiency_score"),
            "fleet_priority_score",
            round_ratio(F.col("peak_hour_trips") * 24, F.col("total_trips"), 2).alias("peak_load_factor"),
            "zone_utilization_proxy",
            "peak_hour",
        )
    )


def peak_hour_by_zone(fact: DataFrame) -> DataFrame:
    """Each pickup zone's busiest pickup hour and its trips (earliest hour on a tie)."""
    return (
        fact.groupBy("pickup_location_id", "pickup_hour")
        .agg(trip_count("n"))
        .groupBy("pickup_location_id")
        .agg(F.max(_peak_key()).alias("_peak"))
        .select("pickup_location_id", *_peak_columns())
    )


def order_by_volume(mart: DataFrame, *keys: str) -> DataFrame:
    """Rows by ``total_trips`` descending, then ``keys`` ascending, for reading a zone or route mart."""
    return mart.orderBy(F.desc("total_trips"), *[F.asc_nulls_first(k) for k in keys])


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending key order, nulls first (calendar, vendor, hour, weekday or month reports)."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])
