"""Reloads, rewrites and streams in the cases where rows could get lost, stay or double. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from tripcraft.config import REQUIRED_TRIP_COLUMNS
from tripcraft.operators import cleaning
from tripcraft.plans import ingestion, refresh
from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import CORE, STAGING, Warehouse, shared_dir
from tripcraft.sources.landed import validate_landed_files

FILES = {1: ("2025-01", 1), 2: ("2025-02", 2), 3: ("2025-01", 3)}


def manifest(spark, *file_ids: int, invalid: int = 0):
    rows = [
        (k, f"yellow_tripdata_{FILES[k][0]}.parquet", FILES[k][0], dt.datetime(2025, 3, FILES[k][1]), [] if k == invalid else list(REQUIRED_TRIP_COLUMNS), 1, "made-up")
        for k in file_ids
    ]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, file_month string, landed_at timestamp_ntz, column_names array<string>, size_bytes bigint, source_url string")


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/test-{uuid.uuid4().hex}")


def models(spark, rows, files):
    made = TripModels(spark, "unused", manifest=files)
    made.__dict__["trip_records"] = rows
    return made


def test_failed_rewrite_leaves_the_table_as_it_was(spark, warehouse):
    warehouse.write(spark.range(5), CORE, "numbers")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.write(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("bigint"))), CORE, "numbers")
    assert warehouse.read(CORE, "numbers").count() == 5


def test_a_stop_before_the_switch_leaves_the_old_table(spark, warehouse, monkeypatch):
    warehouse.write(spark.range(5), CORE, "numbers")

    def stop(*args):
        raise KeyboardInterrupt("made to stop")

    monkeypatch.setattr(warehouse, "_make_current", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.write(spark.range(9), CORE, "numbers")
    again = Warehouse(spark, warehouse.root)
    assert again.read(CORE, "numbers").count() == 5
    assert again.write(spark.range(7), CORE, "numbers").count() == again.read(CORE, "numbers").count() == 7


def test_many_rewrites_keep_one_earlier_version(spark, warehouse):
    for n in range(1, 11):
        stored = Warehouse(spark, warehouse.root).write(spark.range(n), CORE, "numbers")
        assert stored.count() == n
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{warehouse.folder(CORE, 'numbers')}/{{first,second}}")
    assert rows.count() == 9 + 10


def test_a_table_can_be_rewritten_from_itself(spark, warehouse):
    warehouse.write(spark.range(5), CORE, "numbers")
    assert warehouse.write(warehouse.read(CORE, "numbers").filter("id > 2"), CORE, "numbers").count() == 2


def test_partitioned_table_without_rows(spark, warehouse):
    stored = warehouse.write(spark.range(0).withColumn("day", F.current_date()), CORE, "days", partition_by=("day",))
    assert stored.columns == ["id", "day"]
    assert stored.count() == 0


def land(rows, folder: str, name: str) -> None:
    rows.coalesce(1).write.parquet(f"{folder}/{name}")


def test_models_by_pickup_date_are_written_without_a_shuffle(spark, sf001):
    """The raw trips are stored by date already, so one stage reads, cleans and writes them."""
    warehouse = Warehouse(spark, f"{Warehouse.for_inputs(spark, sf001).root}/in-place-{uuid.uuid4().hex[:8]}")
    models = TripModels(spark, sf001)
    ingestion.load_trip_months(models, warehouse, full_reset=True)
    staged = cleaning.stage_trips(ingestion.raw_table(warehouse))
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "store staged trips")
    refresh._store(warehouse, STAGING, "stg_trips", staged, ("pickup_date",))
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("", "")
    assert len(stages) == 1
    stored = warehouse.read(STAGING, "stg_trips").select(*staged.columns)
    assert stored.exceptAll(models.stg_trips).count() == 0 == models.stg_trips.exceptAll(stored).count()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
