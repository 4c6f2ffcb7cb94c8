"""Ingestion jobs: landed files and zone lookup to the raw tables.

The raw trip table is partitioned by ``load_month`` (the month of the file
that delivered the rows) and then ``pickup_date``. Loading a month replaces
exactly that month's partitions through dynamic partition overwrite, so rows
of other months' files are never touched even when their pickup date falls in
the reloaded month. A rerun or a resumed load never duplicates rows: until
the write commits, the previous version stays in place, and partitions the
new file no longer covers are emptied afterwards.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import RAW, STATE, Warehouse
from tripcraft.sources import landed, trips

LOG = logging.getLogger("tripcraft.ingestion")

RAW_TRIPS = "trip_records"
RAW_ZONES = "zone_lookup"
LOAD_STATUS = "load_status"
REJECTED_FILES = "rejected_files"
RELOADED_DATES = "reloaded_dates"
RAW_PARTITIONS = ("load_month", "pickup_date")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class LoadResult:
    table: DataFrame
    status: DataFrame
    rows_loaded: int
    table_rows: int


def rows_per_file(trip_rows: DataFrame) -> DataFrame:
    return trip_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))


def month_status(models: TripModels, rows: DataFrame | None = None) -> DataFrame:
    """Per chosen month: current file, loaded/failed/missing, rejected files, rows loaded, table rows.

    Row counts come from one aggregation of trip rows per current file id, so
    the months are counted without being loaded. A load that has counted its
    rows gives them as ``rows`` (see ``rows_per_file``), and no trip is read.
    """
    spark = models.spark
    months = spark.range(1, 13).select(F.col("id").alias("month")).filter(F.col("month").isin(list(models.config.months)))
    in_year = landed.with_file_month_number(models.validated_files).filter(F.col("in_year"))
    per_month = in_year.groupBy("month").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_distinct(F.when(~F.col("is_valid"), F.col("file_id"))).alias("rejected_files"),
    )
    current = models.current_files.select("month", "file_id")
    if rows is None:
        rows = rows_per_file(trips.select_file_rows(models.trip_records, models.current_file_ids))
    status = (
        months.join(F.broadcast(per_month), "month", "left")
        .join(F.broadcast(current), "month", "left")
        .join(F.broadcast(rows), "file_id", "left")
        .select(
            "month",
            "file_id",
            F.when(F.col("file_id").isNotNull(), F.lit("loaded"))
            .when(F.coalesce("landed", F.lit(0)) > 0, F.lit("failed"))
            .otherwise(F.lit("missing"))
            .alias("status"),
            F.coalesce("rejected_files", F.lit(0)).cast("long").alias("rejected_files"),
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        )
    )
    return status.withColumn("table_rows", F.sum("rows_loaded").over(Window.partitionBy()).cast("long"))


def _partition_key(month: F.Column, date: F.Column) -> F.Column:
    return F.concat_ws("|", month, F.coalesce(date.cast("string"), F.lit(NULL_PARTITION)))


def _existing_partitions(warehouse: Warehouse, load_months: list[str], table: str = RAW_TRIPS) -> set[str]:
    """Partition keys already stored for the given months, from the folder listing alone."""
    keys = set()
    for month in load_months:
        for child in warehouse.partition_values(RAW, table, f"load_month={month}"):
            keys.add(f"{month}|{child.split('=', 1)[1]}")
    return keys


def _empty_partitions(warehouse: Warehouse, layer: str, table: str, keys: set[str], names: tuple[str, ...]) -> None:
    """Replace stored partitions the new data no longer covers with empty ones."""
    schema = warehouse.read(layer, table).drop(*names).schema
    empty = warehouse.spark.createDataFrame([], schema)
    for key in sorted(keys):
        sub = "/".join(f"{n}={v}" for n, v in zip(names, key.split("|")))
        empty.write.mode("overwrite").parquet(f"{warehouse.path(layer, table)}/{sub}")


def replace_months(
    warehouse: Warehouse, rows: DataFrame, load_months: list[str], table: str = RAW_TRIPS
) -> int:
    """Replace every stored partition of ``load_months`` with ``rows`` (which carry ``load_month``).

    One distributed write with dynamic partition overwrite; partitions of those
    months that ``rows`` no longer cover are emptied afterwards. The touched
    pickup dates (before and after) are recorded for incremental refreshes.
    Returns the number of rows written.
    """
    spark = warehouse.spark
    before = _existing_partitions(warehouse, load_months, table)
    seen = Observation(f"load_{table}")
    # Only the distinct partitions are turned into text, not those of every row.
    partitions = F.collect_set(F.struct("load_month", "pickup_date"))
    observed = rows.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.transform(partitions, lambda p: _partition_key(p["load_month"], p["pickup_date"])).alias("parts"),
    )
    # Spark reports no metrics for a plan without rows.
    metrics = {"rows": 0, "parts": []}
    if not rows.isEmpty():
        warehouse.write(observed, RAW, table, partition_by=RAW_PARTITIONS, replace_partitions=True, read_back=False)
        metrics = seen.get
    written = set(metrics["parts"])
    stale = before - written
    if stale:
        _empty_partitions(warehouse, RAW, table, stale, RAW_PARTITIONS)
    touched = sorted(before | written)
    if touched:
        touched_df = spark.createDataFrame([tuple(k.split("|")) for k in touched], "load_month string, d string").select(
            "load_month", F.when(F.col("d") != NULL_PARTITION, F.col("d")).cast("date").alias("pickup_date")
        )
        warehouse.write(touched_df, STATE, f"{RELOADED_DATES}_{table}", partition_by=("load_month",), replace_partitions=True, read_back=False)
    return int(metrics["rows"])


def with_load_month(raw: DataFrame, files: list) -> DataFrame:
    """Tag raw rows with the month of their delivering file (``files``: rows with file_id, file_month)."""
    if not files:
        return raw.withColumn("load_month", F.lit(None).cast("string"))
    month_of = F.create_map(*[x for r in files for x in (F.lit(int(r.file_id)), F.lit(r.file_month))])
    return raw.withColumn("load_month", F.element_at(month_of, F.col("file_id")))


def load_trip_months(
    models: TripModels, warehouse: Warehouse, months: list[int] | None = None, full_reset: bool = False
) -> LoadResult:
    """Load the chosen months' current files into the raw trip table.

    Files are validated from the manifest before any row is read; invalid files
    are recorded in the rejected-file table and skipped. Each chosen month's rows
    are replaced as a whole, so a month without a valid file ends up empty.
    With ``full_reset`` the whole raw table is replaced by the chosen months
    (other months' rows are dropped). Returns the stored table, the month
    status and the row counts, which are also logged.
    """
    chosen = [int(m) for m in (models.config.months if months is None else months)]
    current = models.current_files.filter(F.col("month").isin(chosen)).select("file_id", "file_month").collect()
    ids = sorted(int(r.file_id) for r in current)
    load_months = [f"{models.config.year}-{month:02d}" for month in sorted(set(chosen))]

    warehouse.write(
        models.validated_files.filter(~F.col("is_valid")).select("file_id", "file_name", "file_month", "landed_at", "missing_columns"),
        STATE,
        REJECTED_FILES,
        read_back=False,
    )
    rejected = models.validated_files.filter(~F.col("is_valid")).select("file_name", "missing_columns").collect()
    for r in rejected:
        LOG.warning("rejected %s: missing %s", r.file_name, list(r.missing_columns))
    raw = with_load_month(trips.raw_trip_table(models.trip_records, ids), current)
    if full_reset or not warehouse.exists(RAW, RAW_TRIPS):
        warehouse.write(raw if full_reset else raw.limit(0), RAW, RAW_TRIPS, partition_by=RAW_PARTITIONS, read_back=False)
    rows_loaded = None if full_reset else replace_months(warehouse, raw, load_months)
    names = [*trips.RAW_TRIP_COLUMNS, "pickup_date"]
    table = warehouse.spark.read.schema(raw.schema).parquet(warehouse.path(RAW, RAW_TRIPS)).select(*names)
    # One row per loaded month, as each has one current file.
    counted = rows_per_file(table)
    per_file = counted.collect()
    table_rows = sum(row["rows_loaded"] for row in per_file)
    rows_loaded = table_rows if rows_loaded is None else rows_loaded

    status = month_status(models, models.spark.createDataFrame(per_file, counted.schema)).filter(F.col("month").isin(chosen)).withColumn("table_rows", F.lit(table_rows).cast("long"))
    warehouse.write(status.withColumn("status_month", F.col("month")), STATE, LOAD_STATUS, partition_by=("status_month",), replace_partitions=True, read_back=False)
    LOG.info("loaded %d rows for months %s; raw table has %d rows", rows_loaded, load_months, table_rows)
    return LoadResult(table, status, rows_loaded, table_rows)


def raw_table(warehouse: Warehouse, table: str = RAW_TRIPS) -> DataFrame:
    """The stored raw trip table: the landed columns plus ``pickup_date``."""
    return warehouse.read(RAW, table).select(*trips.RAW_TRIP_COLUMNS, "pickup_date")


def reload_trip_month(models: TripModels, warehouse: Warehouse, month: int) -> LoadResult:
    """Load one month again (or resume an interrupted load), replacing only that month's rows."""
    return load_trip_months(models, warehouse, [month])


def reloaded_dates(warehouse: Warehouse, load_month: str) -> DataFrame:
    """Pickup dates whose raw rows the last load of ``load_month`` may have changed."""
    return warehouse.read(STATE, f"{RELOADED_DATES}_{RAW_TRIPS}").filter(F.col("load_month") == load_month).select("pickup_date")


def load_zone_lookup(models: TripModels, warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Replace the raw zone table with the published lookup; return it and the rows loaded."""
    seen = Observation("zone_load")
    stored = warehouse.write(models.raw_zones.observe(seen, F.count(F.lit(1)).alias("rows")), RAW, RAW_ZONES)
    rows = int(seen.get["rows"])
    LOG.info("loaded %d zone rows", rows)
    return stored, rows


def run_ingestion(models: TripModels, warehouse: Warehouse, months: list[int] | None = None, skip_zones: bool = False) -> DataFrame:
    """Load zones (unless skipped), then the chosen months; return each month's outcome.

    A zone-load failure stops the run before any month loads; a month whose
    files all fail validation is reported as failed and the others still load.
    """
    if not skip_zones:
        load_zone_lookup(models, warehouse)
    return load_trip_months(models, warehouse, months).status
