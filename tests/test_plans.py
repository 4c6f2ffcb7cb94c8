"""Physical-plan properties: filters reach the scan, dimensions are broadcast, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest
from tripcraft.operators import dimensions, marts
from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import CORE, Warehouse
from tripcraft.session import settings


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def models(spark, sf001):
    return TripModels(spark, sf001)


def test_cleaning_filters_reach_the_scan(models):
    plan = _plan(models.stg_trips)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed, plan
    text = " ".join(pushed)
    for fragment in ("In(file_id", "GreaterThanOrEqual(tpep_pickup_datetime", "LessThan(tpep_pickup_datetime", "GreaterThan(fare_amount", "LessThanOrEqual(trip_distance"):
        assert fragment in text, fragment


def test_scan_reads_only_needed_columns(models):
    plan = _plan(marts.peak_hour_by_zone(models.fact_trips))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "passenger_count" not in schema and "store_and_fwd_flag" not in schema


@pytest.mark.parametrize("build", ["hourly", "efficiency", "routes", "zones"])
def test_marts_broadcast_dimensions_and_use_no_python(models, build):
    m = models
    df = {
        "hourly": lambda: marts.mart_hourly_demand(m.fact_trips, m.dim_date, m.dim_zone),
        "efficiency": lambda: marts.mart_revenue_efficiency(m.fact_trips, m.dim_date, m.dim_zone),
        "routes": lambda: marts.mart_route_analysis(m.fact_trips, m.dim_zone),
        "zones": lambda: marts.mart_zone_kpis(m.fact_trips, m.dim_zone),
    }[build]()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    trip_scans = [line for line in plan.splitlines() if line.startswith("Location:") and "trip_records" in line]
    assert len(trip_scans) == 1, "each mart reads the trip table once"


def test_tables_are_stored_by_code_that_the_jvm_compiles(spark, tmp_path, monkeypatch):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    numbers = spark.range(3).selectExpr("id", "id AS number")
    kind = type(numbers.write)
    parquet = kind.parquet

    def noted(self, *args, **kwargs):
        seen.append(spark.conf.get(limit))
        return parquet(self, *args, **kwargs)

    monkeypatch.setattr(kind, "parquet", noted)
    with settings(spark, {limit: "65535"}):
        Warehouse(spark, str(tmp_path)).write(numbers, CORE, "numbers")
        Warehouse(spark, str(tmp_path)).write(numbers, CORE, "by_number", ("id",), read_back=False)
        assert spark.conf.get(limit) == "65535"
    assert seen == ["8000", "8000"]
