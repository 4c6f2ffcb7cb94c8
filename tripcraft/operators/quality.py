"""Data-quality checks over the built models.

Row checks return the offending rows: no rows means the check passes.
Column checks run as one aggregation per model (every null count of a model
in a single scan) and report a table of failures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.config import ACCEPTED_BOROUGHS, DEFAULT_CONFIG, PipelineConfig
from tripcraft.functions.rounding import cents

# Columns each model must fill, in report order.
NOT_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_zones", ("location_id", "borough", "zone_name")),
    ("stg_trips", ("pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_location_id", "fare_amount", "total_amount", "trip_distance_miles")),
    ("dim_zone", ("location_id", "zone_name", "borough", "is_airport")),
    ("dim_date", ("date_id", "month_name", "day_type", "quarter")),
    ("fact_trips", ("pickup_location_id", "dropoff_location_id", "pickup_date", "total_amount", "fare_amount", "trip_distance_miles", "is_airport_pickup", "is_credit_card", "is_weekend")),
    ("mart_hourly_demand", ("pickup_hour", "total_trips", "demand_pct_of_total")),
    ("mart_zone_kpis", ("zone_id", "total_trips", "fleet_priority_score", "peak_load_factor", "zone_utilization_proxy", "peak_hour")),
    ("mart_revenue_efficiency", ("pickup_hour", "total_revenue", "avg_revenue_per_trip")),
    ("mart_route_analysis", ("pickup_location_id", "dropoff_location_id", "total_trips", "is_airport_route", "avg_revenue_per_trip")),
)

# (model, key column) pairs whose key must be unique.
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("stg_zones", "location_id"),
    ("dim_zone", "location_id"),
    ("dim_date", "date_id"),
    ("mart_zone_kpis", "zone_id"),
)

# (model, column, accepted values).
ACCEPTED_VALUES: tuple[tuple[str, str, tuple], ...] = (
    ("stg_zones", "borough", ACCEPTED_BOROUGHS),
    ("dim_date", "day_type", ("Weekday", "Weekend")),
    ("dim_date", "quarter", (1, 2, 3, 4)),
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def not_null_counts(model: str, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(model, column_name, failures) for each column, from one aggregation over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures").select(
        F.lit(model).alias("model"), "column_name", F.col("failures").cast("long").alias("failures")
    )


def check_not_null_columns(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column across the models, with a pass flag."""
    parts = [not_null_counts(m, models[m], cols) for m, cols in NOT_NULL_COLUMNS]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def _key_value(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyyMMdd").cast("long")
    return c.cast("long")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique_keys(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of the models whose key must be unique (dates as yyyymmdd)."""
    parts = []
    for model, column in UNIQUE_KEYS:
        df = models[model]
        dtype = dict(df.dtypes)[column]
        parts.append(
            check_unique(df, column).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                _key_value(F.col(column), dtype).alias("value"),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact comparison), with row counts."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_accepted_values_all(models: dict[str, DataFrame]) -> DataFrame:
    parts = [
        check_accepted_values(models[m], col, vals).select(F.lit(m).alias("model"), F.lit(col).alias("column_name"), "value", "rows")
        for m, col, vals in ACCEPTED_VALUES
    ]
    return reduce(DataFrame.unionByName, parts)


def check_no_negative_duration(fact: DataFrame) -> DataFrame:
    """Fact trips with a negative duration."""
    return fact.filter(F.col("trip_duration_minutes") < 0).select(
        "pickup_datetime", "dropoff_datetime", "pickup_location_id", "trip_duration_minutes"
    )


def check_revenue_per_mile_cap(fact: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact trips of at least the minimum miles earning above the cap, or below 0, per mile."""
    rpm = F.col("revenue_per_mile")
    return fact.filter(
        (F.col("trip_distance_miles") >= config.revenue_per_mile_min_miles)
        & ((rpm > config.revenue_per_mile_cap) | (rpm < 0))
    ).select("pickup_datetime", "pickup_location_id", "total_amount", "trip_distance_miles", "revenue_per_mile")


def check_total_covers_fare(fact: DataFrame) -> DataFrame:
    """Fact trips whose total is below the fare, with the (unrounded) difference."""
    return fact.filter(F.col("total_amount") < F.col("fare_amount")).select(
        "pickup_datetime",
        "pickup_location_id",
        "fare_amount",
        "total_amount",
        (F.col("total_amount") - F.col("fare_amount")).alias("difference"),
    )


def airport_revenue_comparison(fact: DataFrame) -> DataFrame:
    """Unrounded mean total of airport pickups and of all other pickups; no row if a side is empty."""
    total = cents(F.col("total_amount"))
    airport = F.col("is_airport_pickup")
    agg = fact.agg(
        F.sum(F.when(airport, total)).alias("a_s"),
        F.count(F.when(airport, total)).alias("a_n"),
        F.sum(F.when(~airport, total)).alias("o_s"),
        F.count(F.when(~airport, total)).alias("o_n"),
    )
    return agg.filter((F.col("a_n") > 0) & (F.col("o_n") > 0)).select(
        (F.col("a_s") / F.col("a_n") / 100).alias("airport_avg"),
        (F.col("o_s") / F.col("o_n") / 100).alias("non_airport_avg"),
    )


def check_airport_premium(fact: DataFrame) -> DataFrame:
    """The comparison row when airport pickups do not earn more per trip; no row means pass."""
    return airport_revenue_comparison(fact).filter(F.col("airport_avg") <= F.col("non_airport_avg"))


def count_row(df: DataFrame, name: str) -> DataFrame:
    """One row (name, rows) counting ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")


def sum_row(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row (name, rows) summing ``column`` of ``df`` (0 over no rows)."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("rows")).select(F.lit(name).alias("name"), "rows")


def check_layer_reconciliation(
    raw: DataFrame,
    staged: DataFrame,
    fact: DataFrame,
    rejected: DataFrame,
    hourly: DataFrame,
    efficiency: DataFrame,
    zone_kpis: DataFrame,
) -> DataFrame:
    """Trip counts that must agree across layers, one row per check with both counts.

    Each count is a one-row aggregate; they are stacked and pivoted into
    (left, right) pairs, so no join is needed.
    """
    counts = reduce(
        DataFrame.unionByName,
        [
            count_row(raw, "raw"),
            count_row(staged, "staged"),
            count_row(fact, "fact"),
            count_row(rejected, "rejected"),
            sum_row(hourly, "total_trips", "hourly"),
            sum_row(efficiency, "total_trips", "efficiency"),
            sum_row(zone_kpis, "total_trips", "zone_kpis"),
        ],
    )
    pairs = [
        ("fact_vs_staged", ["fact"], ["staged"]),
        ("hourly_demand_total", ["hourly"], ["fact"]),
        ("revenue_efficiency_total", ["efficiency"], ["fact"]),
        ("zone_kpis_total", ["zone_kpis"], ["fact"]),
        ("raw_vs_clean", ["staged", "rejected"], ["raw"]),
    ]
    stacked = reduce(
        DataFrame.unionByName,
        [
            counts.filter(F.col("name").isin(*names)).select(F.lit(check).alias("check_name"), F.lit(side).alias("side"), "rows")
            for check, left, right in pairs
            for side, names in (("left", left), ("right", right))
        ],
    )
    return (
        stacked.groupBy("check_name")
        .agg(
            F.sum(F.when(F.col("side") == "left", F.col("rows"))).cast("long").alias("left_count"),
            F.sum(F.when(F.col("side") == "right", F.col("rows"))).cast("long").alias("right_count"),
        )
        .withColumn("passed", F.col("left_count") == F.col("right_count"))
    )


def _fact_test_counts(fact: DataFrame, config: PipelineConfig) -> DataFrame:
    """Every fact-level test in one aggregation over the fact: null counts and business-rule failures."""
    fact_columns = dict(NOT_NULL_COLUMNS)["fact_trips"]
    rpm = F.col("revenue_per_mile")
    total = cents(F.col("total_amount"))
    airport = F.col("is_airport_pickup")
    counts = fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in fact_columns],
        F.count_if(F.col("trip_duration_minutes") < 0).alias("assert_no_negative_duration"),
        F.count_if(
            (F.col("trip_distance_miles") >= config.revenue_per_mile_min_miles)
            & ((rpm > config.revenue_per_mile_cap) | (rpm < 0))
        ).alias("assert_revenue_per_mile_cap"),
        F.count_if(F.col("total_amount") < F.col("fare_amount")).alias("assert_total_amount_gte_fare"),
        F.sum(F.when(airport, total)).alias("a_s"),
        F.count(F.when(airport, total)).alias("a_n"),
        F.sum(F.when(~airport, total)).alias("o_s"),
        F.count(F.when(~airport, total)).alias("o_n"),
    )
    premium_fails = F.when(
        (F.col("a_n") > 0) & (F.col("o_n") > 0)
        & (F.col("a_s") / F.col("a_n") / 100 <= F.col("o_s") / F.col("o_n") / 100),
        F.lit(1),
    ).otherwise(F.lit(0))
    stacked = [
        F.struct(F.lit("not_null").alias("test"), F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("failures"))
        for c in fact_columns
    ] + [
        F.struct(F.lit(name).alias("test"), F.lit(None).cast("string").alias("column_name"), F.col(name).alias("failures"))
        for name in ("assert_no_negative_duration", "assert_revenue_per_mile_cap", "assert_total_amount_gte_fare")
    ] + [
        F.struct(F.lit("assert_airport_revenue_premium").alias("test"), F.lit(None).cast("string").alias("column_name"), premium_fails.cast("long").alias("failures"))
    ]
    return counts.select(F.explode(F.array(*stacked)).alias("t")).select(
        F.lit("fact_trips").alias("model"), "t.test", "t.column_name", F.col("t.failures").cast("long").alias("failures")
    )


def data_test_report(models: dict[str, DataFrame], config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """All 55 data tests in one table: model, test, column, failures, passed.

    Generic tests: not_null (44), unique (4; failures = repeated key values),
    accepted_values (3; failures = rows with a value outside the list). Business
    rules (4; failures = offending rows). Each model is aggregated once for its
    null counts; the fact's nulls and all four business rules share one scan.
    """
    not_null = reduce(
        DataFrame.unionByName,
        [
            not_null_counts(m, models[m], cols).select("model", F.lit("not_null").alias("test"), "column_name", "failures")
            for m, cols in NOT_NULL_COLUMNS
            if m != "fact_trips"
        ],
    )
    unique_parts = []
    for model, column in UNIQUE_KEYS:
        dup = check_unique(models[model], column)
        unique_parts.append(
            dup.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit("unique").alias("test"), F.lit(column).alias("column_name"), "failures"
            )
        )
    accepted_parts = []
    for model, column, values in ACCEPTED_VALUES:
        bad = check_accepted_values(models[model], column, values)
        accepted_parts.append(
            bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(model).alias("model"), F.lit("accepted_values").alias("test"), F.lit(column).alias("column_name"), "failures"
            )
        )
    fact_part = _fact_test_counts(models["fact_trips"], config)
    report = reduce(DataFrame.unionByName, [not_null, fact_part, *unique_parts, *accepted_parts])
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)


def check_foreign_keys(fact: DataFrame, zones: DataFrame, dates: DataFrame) -> DataFrame:
    """Zone ids and dates of the fact without a row in their dimension, with the trips and revenue concerned.

    Trips are summed per key first, in one pass, so only distinct keys meet the dimensions.
    """
    columns = {"pickup_location_id": (zones, "location_id"), "dropoff_location_id": (zones, "location_id"), "pickup_date": (dates, "date_id")}
    keys = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in columns))
    used = (
        fact.select("total_amount", F.explode(keys).alias("k"))
        .filter(F.col("k.value").isNotNull())
        .groupBy("k.column_name", "k.value")
        .agg(F.count(F.lit(1)).alias("trips"), (F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)) / 100).alias("revenue"))
    )
    known = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("column_name"), F.col(key).cast("string").alias("value")) for name, (df, key) in columns.items()])
    return used.join(known, ["column_name", "value"], "left_anti")
