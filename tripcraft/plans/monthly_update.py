"""A month that was delivered again, taken through all stored tables in one job."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.operators import quality
from tripcraft.operators.comparison import count_changes
from tripcraft.plans import ingestion, refresh
from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import CORE, MART, QUALITY, RAW, STAGING, STATE, Warehouse

LOG = logging.getLogger(__name__)

TEST_REPORT = "data_tests"
#: What the report calls the raw trips.
RAW_NAME = "raw_taxi_trips"
MARTS = tuple(name for name, layer in refresh.STORED_MODELS.items() if layer == MART)


def run_monthly_update(models: TripModels, warehouse: Warehouse, month: int) -> DataFrame:
    """Load ``month``'s current file, bring every stored model up to date, test them, and return what changed.

    All models must be stored. Staged and fact trips change only on pickup dates of
    the old or the new delivery; the marts are built again. Returns table_name,
    rows_before, rows_after, rows_removed and rows_added; delivering file and peak
    hour are not compared. The data tests' results are stored, and failed ones logged.
    A job that stopped halfway can run again: the tables then end up the same, and
    the report holds the changes since the second start.
    """
    load_month = f"{models.config.year}-{month:02d}"
    tables = {ingestion.RAW_TRIPS: RAW, "stg_trips": STAGING, "fact_trips": CORE, **dict.fromkeys(MARTS, MART)}
    rows_before = {name: warehouse.read(layer, name).count() for name, layer in tables.items()}
    # A rewrite leaves the earlier version of a mart in place; of the other tables, the rows that may change are kept.
    before = {name: warehouse.read(MART, name) for name in MARTS}

    def part(name: str, rows: F.Column) -> DataFrame:
        return warehouse.read(tables[name], name).filter(rows)

    def keep(name: str, rows: F.Column) -> None:
        before[name] = warehouse.write(part(name, rows), STATE, f"{name}_before_update")

    touched = {ingestion.RAW_TRIPS: F.col("load_month") == load_month}
    keep(ingestion.RAW_TRIPS, touched[ingestion.RAW_TRIPS])
    ingestion.reload_trip_month(models, warehouse, month)
    dates = [row["pickup_date"] for row in ingestion.reloaded_dates(warehouse, load_month).distinct().collect() if row["pickup_date"]]
    for name in ("stg_trips", "fact_trips"):
        touched[name] = F.col("pickup_date").isin(dates)
        keep(name, touched[name])
    refresh.refresh_fact_for_month(warehouse, month, models.config)
    refresh.refresh_all_layers(warehouse.spark, warehouse, "mart", models.config)

    tests = warehouse.write(quality.data_test_report(refresh.stored_models(warehouse, models.config), models.config), QUALITY, TEST_REPORT)
    for failed in tests.filter(~F.col("passed")).collect():
        LOG.warning("data test failed: %s %s %s, %d rows", failed["model"], failed["test"], failed["column_name"], failed["failures"])

    changes = []
    for name, layer in tables.items():
        after = part(name, touched[name]) if name in touched else warehouse.read(layer, name)
        changed = count_changes(before[name], after, leave_out=("file_id", "peak_hour"))
        rows = F.lit(rows_before[name]).cast("bigint")
        changes.append(changed.select(F.lit(RAW_NAME if layer == RAW else name).alias("table_name"), rows.alias("rows_before"), (rows - F.col("rows_removed") + F.col("rows_added")).alias("rows_after"), "rows_removed", "rows_added"))
    # Stored, as later rewrites replace the versions that were compared.
    return warehouse.write(reduce(DataFrame.unionByName, changes), STATE, "monthly_update")
