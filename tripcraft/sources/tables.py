"""Access to the landed input tables by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
LANDED_FILES = "landed_files"
ZONE_LOOKUP = "zone_lookup"
CARD_PAYMENTS = "card_payments"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
