"""Business analyses over the fact table and the marts.

Every share and mean is exact (integer sums, exact rounding). Rankings with
"ties included" use ``rank``, which keeps every row whose value reaches the
k-th highest; they run over mart rows, whose count is bounded by zones or
routes, never by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG
from tripcraft.functions.rounding import cents, round_ratio
from tripcraft.operators.aggregates import amount, cents_sum, mean_parts, mean_r2, pct_r, trip_count
from tripcraft.operators.dimensions import zone_labels


def _all_rows() -> Window:
    """A window over every row of an aggregated (key-bounded) frame."""
    return Window.partitionBy()
_BIG = "decimal(38,0)"

WEEKDAY_COLUMNS: tuple[tuple[int, str], ...] = (
    (1, "sunday"), (2, "monday"), (3, "tuesday"), (4, "wednesday"), (5, "thursday"), (6, "friday"), (7, "saturday"),
)


def evening_peak_share(fact: DataFrame, hours: tuple[int, ...] = DEFAULT_CONFIG.evening_peak_hours) -> DataFrame:
    """Trips picked up in the peak hours, all trips, and the peak share in percent (2 places)."""
    return fact.agg(
        F.count_if(F.col("pickup_hour").isin(*hours)).alias("peak_trips"),
        trip_count(),
    ).select("peak_trips", "total_trips", pct_r(F.col("peak_trips"), F.col("total_trips"), 2).alias("peak_share_pct"))


def borough_share_and_premium(fact: DataFrame, zones: DataFrame, reference_borough: str = "Manhattan") -> DataFrame:
    """Per pickup borough: share of trips, mean revenue per mile and its premium over ``reference_borough``.

    Unmatched zones form a null-borough group. The premium compares unrounded
    means exactly: (mean_b / mean_ref - 1) * 100, rounded to 1 place.
    """
    labels = zone_labels(zones).select(F.col("location_id").alias("pickup_location_id"), "borough")
    by_borough = (
        fact.join(labels, "pickup_location_id", "left")
        .groupBy("borough")
        .agg(trip_count(), *mean_parts("revenue_per_mile", "rpm"))
    )
    is_ref = F.col("borough") == reference_borough
    ref_s = F.max(F.when(is_ref, F.col("rpm_s"))).over(_all_rows()).cast(_BIG)
    ref_n = F.max(F.when(is_ref, F.col("rpm_n"))).over(_all_rows()).cast(_BIG)
    s, n = F.col("rpm_s").cast(_BIG), F.col("rpm_n").cast(_BIG)
    premium = F.when((n > 0) & (ref_n > 0), round_ratio((s * ref_n - ref_s * n) * 100, ref_s * n, 1))
    return by_borough.select(
        "borough",
        "total_trips",
        pct_r(F.col("total_trips"), F.sum("total_trips").over(_all_rows()), 2).alias("pct_of_trips"),
        mean_r2("rpm").alias("avg_revenue_per_mile"),
        premium.alias("premium_vs_manhattan_pct"),
    )


def airport_vs_citywide_revenue(fact: DataFrame) -> DataFrame:
    """Mean revenue per trip of airport pickups against the citywide mean, and their ratio."""
    total = cents(F.col("total_amount"))
    airport = F.col("is_airport_pickup")
    agg = fact.agg(
        F.count_if(airport).alias("airport_trips"),
        F.sum(F.when(airport, total)).alias("a_s"),
        F.count(F.when(airport, total)).alias("a_n"),
        F.sum(total).alias("c_s"),
        F.count(total).alias("c_n"),
    )
    ratio = round_ratio(
        F.col("a_s").cast(_BIG) * F.col("c_n").cast(_BIG),
        F.col("a_n").cast(_BIG) * F.col("c_s").cast(_BIG),
        2,
    )
    return agg.select(
        "airport_trips",
        round_ratio(F.col("a_s"), F.col("a_n"), 2, num_scale=2).alias("airport_avg_revenue_per_trip"),
        round_ratio(F.col("c_s"), F.col("c_n"), 2, num_scale=2).alias("citywide_avg_revenue_per_trip"),
        F.when(F.col("a_n") > 0, ratio).alias("airport_multiple"),
    )


def hour_by_weekday_heatmap(fact: DataFrame, spark: SparkSession) -> DataFrame:
    """Trips per pickup hour (rows 0-23) and weekday (columns sunday..saturday), zeros filled."""
    counts = fact.groupBy("pickup_hour").agg(
        *[F.count_if(F.col("pickup_day_of_week") == d).alias(name) for d, name in WEEKDAY_COLUMNS]
    )
    hours = spark.range(24).select(F.col("id").alias("pickup_hour"))
    return hours.join(F.broadcast(counts), "pickup_hour", "left").select(
        "pickup_hour", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for _, name in WEEKDAY_COLUMNS]
    )


def weekday_weekend_hourly_curve(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Average trips per calendar day for each pickup hour, on weekdays and on weekend days (48 rows)."""
    days = dates.groupBy("day_type").agg(F.count(F.lit(1)).alias("days"))
    grid = days.select("day_type", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        F.col("h").cast("long").alias("pickup_hour"), "day_type", "days"
    )
    trips = (
        fact.join(F.broadcast(dates.select(F.col("date_id").alias("pickup_date"), "day_type")), "pickup_date")
        .groupBy("pickup_hour", "day_type")
        .agg(trip_count("trips"))
    )
    return grid.join(trips, ["pickup_hour", "day_type"], "left").select(
        "pickup_hour",
        "day_type",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        "days",
        round_ratio(F.coalesce("trips", F.lit(0)), F.col("days"), 2).alias("avg_trips_per_day"),
    )


def _top_by_rank(df: DataFrame, column: str, k: int, descending: bool = True) -> DataFrame:
    order = F.desc(column) if descending else F.asc(column)
    return df.withColumn("_rank", F.rank().over(Window.orderBy(order))).filter(F.col("_rank") <= k).drop("_rank")


def top_zone_revenue_share(zone_kpis: DataFrame, zone_revenue: DataFrame, k: int = 10) -> DataFrame:
    """Share of all revenue earned in the zones with the ``k`` highest fleet priority scores (ties included).

    ``zone_revenue`` holds exact revenue cents per pickup zone (``zone_id``,
    ``rev_s``), covering every fact row; the top zones are found among mart
    rows with a score.
    """
    top = _top_by_rank(zone_kpis.filter(F.col("fleet_priority_score").isNotNull()), "fleet_priority_score", k).select(
        "zone_id", F.lit(True).alias("_top")
    )
    flagged = zone_revenue.join(F.broadcast(top), "zone_id", "left")
    agg = flagged.agg(
        F.count_if(F.col("_top")).alias("zones_counted"),
        F.coalesce(F.sum(F.when(F.col("_top"), F.col("rev_s"))), F.lit(0)).alias("top_s"),
        F.coalesce(F.sum("rev_s"), F.lit(0)).alias("all_s"),
    )
    return agg.select(
        "zones_counted",
        amount("top_s").alias("top_revenue"),
        amount("all_s").alias("total_revenue"),
        round_ratio(F.col("top_s") * 100, F.col("all_s"), 1).alias("revenue_share_pct"),
    )


def best_and_worst_zones(zone_kpis: DataFrame, k: int = 5) -> DataFrame:
    """Zones with the ``k`` highest and ``k`` lowest efficiency scores, ties included."""
    scored = zone_kpis.filter(F.col("zone_efficiency_score").isNotNull()).select(
        "zone_id", "zone_name", "borough", "total_trips", "zone_efficiency_score"
    )
    best = _top_by_rank(scored, "zone_efficiency_score", k, True).select(F.lit("best").alias("side"), "*")
    worst = _top_by_rank(scored, "zone_efficiency_score", k, False).select(F.lit("worst").alias("side"), "*")
    return best.unionByName(worst)


def top_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """The busiest frequent routes: every route reaching the ``k``-th highest trip count."""
    return _top_by_rank(routes, "total_trips", k).select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "total_trips", "avg_revenue_per_trip", "is_airport_route"
    )


def daily_trip_series(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips and revenue for every calendar day, days without trips shown as zero."""
    daily = fact.groupBy(F.col("pickup_date").alias("date_id")).agg(trip_count("trips"), cents_sum("total_amount", "rev_s"))
    return dates.select("date_id", "day_type").join(daily, "date_id", "left").select(
        "date_id",
        "day_type",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        (F.coalesce("rev_s", F.lit(0)) / 100).alias("revenue"),
    )


def monthly_revenue_summary(fact: DataFrame, year: int = DEFAULT_CONFIG.year) -> DataFrame:
    """Trips, revenue, mean revenue per trip and congestion fees per pickup month."""
    fee = F.coalesce(F.col("cbd_congestion_fee"), F.lit(0.0))
    return (
        fact.groupBy("pickup_month")
        .agg(trip_count(), cents_sum("total_amount", "rev_s"), *mean_parts("total_amount", "trip"), cents_sum(fee, "fee_s"))
        .select(
            "pickup_month",
            F.date_format(F.make_date(F.lit(year), F.col("pickup_month").cast("int"), F.lit(1)), "MMMM").alias("month_name"),
            "total_trips",
            amount("rev_s").alias("total_revenue"),
            mean_r2("trip").alias("avg_revenue_per_trip"),
            amount("fee_s").alias("total_cbd_fees"),
        )
    )


def cbd_fee_impact(fact: DataFrame) -> DataFrame:
    """Trips charged the central business district fee against trips not charged."""
    fee = F.col("cbd_congestion_fee")
    group = F.when(fee > 0, F.lit("charged")).otherwise(F.lit("not_charged")).alias("fee_group")
    return (
        fact.groupBy(group)
        .agg(
            trip_count("trips"),
            cents_sum(F.coalesce(fee, F.lit(0.0)), "fee_s"),
            *mean_parts("trip_duration_minutes", "dur"),
            *mean_parts("total_amount", "trip"),
        )
        .select(
            "fee_group",
            "trips",
            amount("fee_s").alias("total_fees"),
            mean_r2("dur").alias("avg_duration_minutes"),
            mean_r2("trip").alias("avg_revenue_per_trip"),
        )
    )


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_routes(fact: DataFrame) -> DataFrame:
    """Per pickup zone: exact trips and an approximate count of distinct dropoff zones."""
    return fact.groupBy("pickup_location_id").agg(
        trip_count("trips"),
        F.approx_count_distinct("dropoff_location_id", DISTINCT_RSD).cast("long").alias("distinct_dropoffs"),
    )


QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles_by_zone(fact: DataFrame) -> DataFrame:
    """Per pickup zone: approximate median and 90th percentile fare, and median revenue per mile."""
    return fact.groupBy("pickup_location_id").agg(
        trip_count("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_fare"),
        F.percentile_approx("revenue_per_mile", 0.5, QUANTILE_ACCURACY).alias("rpm_p50"),
    ).select(
        "pickup_location_id", "trips", F.col("_fare")[0].alias("fare_p50"), F.col("_fare")[1].alias("fare_p90"), "rpm_p50"
    )


def _down_to_here() -> Window:
    """From the busiest row to this one, rows with equal trips included (mart rows, bounded by zones or routes)."""
    return Window.orderBy(F.desc("total_trips")).rangeBetween(Window.unboundedPreceding, Window.currentRow)


def zones_by_volume(zone_kpis: DataFrame) -> DataFrame:
    """All zones, busiest first, with the share of trips and revenue held by the zones down to each."""
    revenue = cents(F.col("total_revenue"))
    return zone_kpis.select(
        F.rank().over(Window.orderBy(F.desc("total_trips"))).cast("long").alias("position"),
        "zone_id",
        "zone_name",
        "borough",
        "total_trips",
        "total_revenue",
        pct_r(F.sum("total_trips").over(_down_to_here()), F.sum("total_trips").over(_all_rows()), 2).alias("cumulative_trips_pct"),
        pct_r(F.sum(revenue).over(_down_to_here()), F.sum(revenue).over(_all_rows()), 2).alias("cumulative_revenue_pct"),
    ).orderBy("position")


def routes_by_volume(routes: DataFrame, fact: DataFrame) -> DataFrame:
    """All frequent routes, busiest first, with the share of all trips held by the routes down to each."""
    return routes.crossJoin(F.broadcast(fact.agg(F.count(F.lit(1)).alias("all_trips")))).select(
        F.rank().over(Window.orderBy(F.desc("total_trips"))).cast("long").alias("position"),
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "total_revenue",
        pct_r(F.sum("total_trips").over(_down_to_here()), F.col("all_trips"), 2).alias("cumulative_trips_pct"),
    ).orderBy("position")
