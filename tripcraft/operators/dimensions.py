"""Zone and calendar dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG, PipelineConfig
from tripcraft.functions.measures import flag
from tripcraft.functions.timeparts import week_of_year, weekend_flag


def stage_zones(raw_zones: DataFrame, fill: str | None = DEFAULT_CONFIG.zone_fill) -> DataFrame:
    """Zones with an id, renamed; a missing borough or zone name becomes ``fill``.

    ``fill=None`` keeps nulls. Text is never trimmed or re-cased; repeated rows stay.
    """
    borough = F.col("Borough")
    zone = F.col("Zone")
    if fill is not None:
        borough = F.coalesce(borough, F.lit(fill))
        zone = F.coalesce(zone, F.lit(fill))
    return raw_zones.filter(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("long").alias("location_id"),
        borough.alias("borough"),
        zone.alias("zone_name"),
        F.col("service_zone"),
    )


def stage_zones_unfilled(raw_zones: DataFrame) -> DataFrame:
    """Zones with an id, renamed, nothing filled."""
    return stage_zones(raw_zones, fill=None)


def dim_zone(staged_zones: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zone dimension: one row per staged zone row, with ``is_airport`` for the airport ids."""
    return staged_zones.select(
        "location_id",
        "zone_name",
        "borough",
        "service_zone",
        flag(F.col("location_id").isin(*config.airport_zone_ids)).alias("is_airport"),
    )


def zone_labels(zones: DataFrame) -> DataFrame:
    """One dimension row per ``location_id``, so that label joins never multiply trips.

    A published lookup should hold each id once (the unique-key test checks
    it). If an id repeats, the row first in (zone_name, borough, service_zone)
    order, nulls first, labels it.
    """
    order = Window.partitionBy("location_id").orderBy(
        F.col("zone_name").asc_nulls_first(),
        F.col("borough").asc_nulls_first(),
        F.col("service_zone").asc_nulls_first(),
    )
    return (
        zones.filter(F.col("location_id").isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as ``date_id``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_id")
    )


def dim_date(spark: SparkSession, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar of the service year: parts, English names, week number and day type."""
    d = F.col("date_id")
    dow = F.dayofweek(d).cast("long")
    weekend = weekend_flag(dow)
    spine = date_spine(spark, dt.date(config.year, 1, 1), dt.date(config.year, 12, 31))
    return spine.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.quarter(d).cast("long").alias("quarter"),
        week_of_year(d).alias("week_of_year"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        weekend.alias("is_weekend"),
        F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
    )
