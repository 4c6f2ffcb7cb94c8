"""Loads of the publisher's own files: monthly trip files and the zone lookup, as downloaded to a folder.

They fill the same raw tables as landed deliveries, so that everything built from those
works alike. Published rows have no ``file_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripcraft.config import DEFAULT_CONFIG, REQUIRED_TRIP_COLUMNS
from tripcraft.plans.ingestion import RAW_PARTITIONS, RAW_TRIPS, RAW_ZONES, replace_months
from tripcraft.plans.warehouse import RAW, Warehouse
from tripcraft.sources.files import read_trip_months, read_zone_csv
from tripcraft.sources.trips import RAW_TRIP_COLUMNS, add_partition_column

LOG = logging.getLogger("tripcraft.published")

ZONE_FILE = "taxi_zone_lookup.csv"


@dataclass
class PublishedLoad:
    """The stored raw trips, rows loaded by this run, and why a month was skipped, by month."""

    table: DataFrame
    rows_loaded: int
    skipped: dict[int, str]


def load_published_files(
    warehouse: Warehouse, folder: str, year: int = DEFAULT_CONFIG.year, months: Iterable[int] = DEFAULT_CONFIG.months, full_reset: bool = False
) -> PublishedLoad:
    """Load the chosen months' published files from ``folder`` into the raw trip table.

    Each file's columns are checked before any row is read. A month without a file, or whose file lacks a
    column, is skipped and reported, and keeps the rows it had; any other error stops the
    load before the table changes. All other months are written at once, each
    replacing its earlier rows, so loading again changes nothing. With ``full_reset``
    the table holds these months alone.
    """
    trips, skipped = read_trip_months(warehouse.spark, folder, year, months)
    for month, reason in sorted(skipped.items()):
        LOG.warning("skipped %d-%02d: %s", year, month, reason)
    loaded = sorted({int(month) for month in months} - set(skipped))
    raw = add_partition_column(trips).withColumn("file_id", F.lit(None).cast("long")).select(*RAW_TRIP_COLUMNS, "pickup_date", F.col("source_month").alias("load_month"))
    if full_reset or not warehouse.exists(RAW, RAW_TRIPS):
        warehouse.write(raw.limit(0), RAW, RAW_TRIPS, partition_by=RAW_PARTITIONS, read_back=False)
    rows = replace_months(warehouse, raw, [f"{year}-{month:02d}" for month in loaded]) if loaded else 0
    LOG.info("loaded %d rows of months %s", rows, loaded)
    table = warehouse.spark.read.schema(raw.schema).parquet(warehouse.path(RAW, RAW_TRIPS))
    return PublishedLoad(table.select(*REQUIRED_TRIP_COLUMNS, "pickup_date"), rows, skipped)


def load_published_zones(warehouse: Warehouse, folder: str) -> tuple[DataFrame, int]:
    """Replace the raw zone table with the published CSV in ``folder``; return it and the rows loaded.

    A file that is missing, or that doesn't have the published columns and types, stops the load and
    leaves the earlier table as it was.
    """
    seen = Observation("published_zones")
    zones = read_zone_csv(warehouse.spark, f"{folder.rstrip('/')}/{ZONE_FILE}").observe(seen, F.count(F.lit(1)).alias("rows"))
    stored = warehouse.write(zones, RAW, RAW_ZONES)
    LOG.info("loaded %d zone rows", seen.get["rows"])
    return stored, int(seen.get["rows"])
