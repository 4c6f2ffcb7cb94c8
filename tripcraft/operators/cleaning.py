"""The eight trip cleaning rules and the staged trip table.

Rules test raw, unrounded values. A rule whose compared value is null fails,
so each rule column is a non-null boolean. Rule 1 is a timestamp range rather
than ``year(pickup) = y`` so that it reaches the Parquet scan as a filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG, MONEY_COLUMNS, PipelineConfig
from tripcraft.functions.measures import flag
from tripcraft.functions.rounding import round_amount
from tripcraft.functions.timeparts import duration_minutes, weekend_flag

# Rule number -> rule name, in the order rules are tested.
RULE_NAMES: tuple[tuple[int, str], ...] = (
    (1, "year"),
    (2, "positive_fare"),
    (3, "positive_distance"),
    (4, "dropoff_after_pickup"),
    (5, "fare_cap"),
    (6, "distance_cap"),
    (7, "total_covers_fare"),
    (8, "revenue_per_mile"),
)
KEPT_RULE_NAME = "kept"
ALL_RULES: tuple[int, ...] = tuple(n for n, _ in RULE_NAMES)
BASIC_RULES: tuple[int, ...] = (1, 2, 3, 4, 5, 6)


def _wall_clock(moment: dt.datetime) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def rule_pickup_year(year: int) -> Column:
    """Pickup falls in ``year``; written as a range so the scan can skip row groups."""
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= _wall_clock(dt.datetime(year, 1, 1))) & (pickup < _wall_clock(dt.datetime(year + 1, 1, 1)))


def rule_positive_fare() -> Column:
    return F.col("fare_amount") > 0


def rule_positive_distance() -> Column:
    return F.col("trip_distance") > 0


def rule_dropoff_after_pickup() -> Column:
    return F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")


def rule_fare_cap(cap: float) -> Column:
    return F.col("fare_amount") <= cap


def rule_distance_cap(cap: float) -> Column:
    return F.col("trip_distance") <= cap


def rule_total_covers_fare() -> Column:
    total = F.col("total_amount")
    # NaN, a missing amount, compares as larger than any fare.
    return (total >= F.col("fare_amount")) & ~F.isnan(total)


def rule_revenue_per_mile(cap: float, min_miles: float) -> Column:
    """Trips of at least ``min_miles`` may not earn more than ``cap`` per mile; shorter ones are exempt."""
    dist = F.col("trip_distance")
    return ~((dist >= min_miles) & (F.try_divide(F.col("total_amount"), dist) > cap))


def rule_predicates(config: PipelineConfig = DEFAULT_CONFIG) -> dict[int, Column]:
    """Rule number -> predicate on raw values; null when a compared value is null."""
    return {
        1: rule_pickup_year(config.year),
        2: rule_positive_fare(),
        3: rule_positive_distance(),
        4: rule_dropoff_after_pickup(),
        5: rule_fare_cap(config.fare_cap),
        6: rule_distance_cap(config.distance_cap),
        7: rule_total_covers_fare(),
        8: rule_revenue_per_mile(config.revenue_per_mile_cap, config.revenue_per_mile_min_miles),
    }


def rule_columns(config: PipelineConfig = DEFAULT_CONFIG) -> dict[int, Column]:
    """Rule number -> non-null boolean, true when the row passes (a null compared value fails)."""
    return {n: flag(c) for n, c in rule_predicates(config).items()}


def passes_rules(rules: tuple[int, ...], config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Conjunction of the rules as a filter condition.

    Plain predicates are used because a filter drops rows whose condition is
    null, which is exactly "a null compared value fails"; kept unwrapped, the
    comparisons reach the Parquet scan as pushed filters.
    """
    preds = rule_predicates(config)
    cond = preds[rules[0]]
    for n in rules[1:]:
        cond = cond & preds[n]
    return cond


def first_failed_rule(rules: tuple[int, ...] = ALL_RULES, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Number of the first rule the row fails, 0 when it passes them all."""
    cols = rule_columns(config)
    expr = F.lit(0)
    for n in reversed(rules):
        expr = F.when(~cols[n], F.lit(n)).otherwise(expr)
    return expr.cast("long")


def failed_rule_names(rules: tuple[int, ...] = ALL_RULES, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Names of every rule the row fails, in rule order."""
    cols = rule_columns(config)
    names = dict(RULE_NAMES)
    tagged = F.array(*[F.when(~cols[n], F.lit(names[n])) for n in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def standardize_trips(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rename to snake case, type, round money and distance to cents, add time parts and flags.

    Amounts that are NaN are missing, so they become null.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    dow = F.dayofweek(pickup).cast("long")
    money = {staged: F.nanvl(round_amount(F.col(raw_name)), F.lit(None)).alias(staged) for raw_name, staged in MONEY_COLUMNS}
    return raw.select(
        F.col("VendorID").cast("long").alias("vendor_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.to_date(pickup).alias("pickup_date"),
        F.hour(pickup).cast("long").alias("pickup_hour"),
        dow.alias("pickup_day_of_week"),
        F.month(pickup).cast("long").alias("pickup_month"),
        F.year(pickup).cast("long").alias("pickup_year"),
        duration_minutes(pickup, dropoff).alias("trip_duration_minutes"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        round_amount(F.col("trip_distance")).alias("trip_distance_miles"),
        F.col("RatecodeID").cast("long").alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        F.col("PULocationID").cast("long").alias("pickup_location_id"),
        F.col("DOLocationID").cast("long").alias("dropoff_location_id"),
        F.col("payment_type").cast("long").alias("payment_type"),
        money["fare_amount"],
        money["extra"],
        money["mta_tax"],
        money["tip_amount"],
        money["tolls_amount"],
        money["improvement_surcharge"],
        money["total_amount"],
        money["congestion_surcharge"],
        money["airport_fee"],
        money["cbd_congestion_fee"],
        flag(F.col("PULocationID").isin(*config.airport_zone_ids)).alias("is_airport_pickup"),
        flag(F.col("payment_type") == 1).alias("is_credit_card"),
        weekend_flag(dow).alias("is_weekend"),
    )


def stage_trips(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG, rules: tuple[int, ...] = ALL_RULES) -> DataFrame:
    """Cleaned, standardized trips: rows passing every rule in ``rules``; repeated rows stay."""
    return standardize_trips(raw.filter(passes_rules(rules, config)), config)


def stage_trips_basic(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged trips under the first six rules only (no total or revenue-per-mile rule)."""
    return stage_trips(raw, config, BASIC_RULES)


def rejected_trips(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows failing at least one rule, with every failed rule name and the first one.

    Together with ``stage_trips`` this partitions the raw rows: a row is either
    here or staged.
    """
    names = F.create_map(*[x for n, name in RULE_NAMES for x in (F.lit(n), F.lit(name))])
    first = first_failed_rule(ALL_RULES, config)
    return (
        raw.withColumn("_first", first)
        .filter(F.col("_first") > 0)
        .withColumn("failed_rules", failed_rule_names(ALL_RULES, config))
        .withColumn("first_failed_rule", F.element_at(names, F.col("_first")))
        .drop("_first")
    )


def cleaning_rule_drops(raw: DataFrame, rule_table: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows charged to the first rule they fail (rule 0: kept), every rule present.

    ``rule_table`` holds the nine (rule, rule_name) rows; see ``rule_table``.
    """
    counts = raw.groupBy(first_failed_rule(ALL_RULES, config).alias("rule")).agg(F.count(F.lit(1)).alias("trips"))
    return (
        rule_table.join(F.broadcast(counts), "rule", "left")
        .select("rule", "rule_name", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
    )


def rule_table(spark) -> DataFrame:
    """The nine rule rows: 0 for kept rows, then rules 1 to 8 with their names."""
    rows = [(0, KEPT_RULE_NAME)] + [(n, name) for n, name in RULE_NAMES]
    return spark.createDataFrame(rows, "rule long, rule_name string")
