"""Queries without DuckDB SQL, checked against brute-force versions, exact answers or their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.operators import analysis, graph, regression
from tripcraft.plans.models import TripModels
from tripcraft.plans.warehouse import  Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_flow_rank_matches_dense_power_iteration(spark, folder):
    fact = TripModels(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).fact_trips
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(fact).collect()}
    edges = graph.trip_graph(fact).collect()
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[index[e.src], index[e.dst]] += e.w
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has_out = out > 0
        flow += (r[has_out, None] * w[has_out] / out[has_out, None]).sum(axis=0)
        r_next = 0.15 / n + 0.85 * (flow + r[~has_out].sum() / n)
        if np.max(np.abs(r_next - r)) < 1e-16:
            r = r_next
            break
        r = r_next
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for z in nodes:
        assert got[z] > 0
        assert math.isclose(got[z], r[index[z]], rel_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fare_model_matches_least_squares(spark, folder):
    fact = TripModels(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).fact_trips
    [row] = regression.fare_linear_model(fact).collect()
    data = np.array([(r.trip_distance_miles, r.trip_duration_minutes, r.fare_amount) for r in fact.select("trip_distance_miles", "trip_duration_minutes", "fare_amount").collect()])
    x = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
    coef, *_ = np.linalg.lstsq(x, data[:, 2], rcond=None)
    residual = data[:, 2] - x @ coef
    r2 = 1 - (residual @ residual) / ((data[:, 2] - data[:, 2].mean()) @ (data[:, 2] - data[:, 2].mean()))
    assert row.rows == len(data)
    for got, want in zip((row.intercept, row.per_mile, row.per_minute, row.r2), (*coef, r2)):
        assert math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-9)


def _rank_ok(values, v, p, tolerance_fraction=0.01):
    """``v`` occurs in ``values`` and its rank range (ties share ranks) reaches the exact rank within the tolerance."""
    n = len(values)
    exact_rank = max(1, math.ceil(p * n))
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    slack = tolerance_fraction * n + 1
    return v in values and below + 1 - slack <= exact_rank <= at_or_below + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_quantiles_and_distinct_counts(spark, folder):
    fact = TripModels(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).fact_trips
    quant = {r.pickup_location_id: r for r in analysis.approx_fare_quantiles_by_zone(fact).collect()}
    distinct = {r.pickup_location_id: r for r in analysis.approx_distinct_routes(fact).collect()}
    by_zone: dict = {}
    for r in fact.select("pickup_location_id", "dropoff_location_id", "fare_amount", "revenue_per_mile").collect():
        by_zone.setdefault(r.pickup_location_id, []).append(r)
    assert set(quant) == set(by_zone) == set(distinct)
    for zone, rows in by_zone.items():
        fares = [r.fare_amount for r in rows]
        assert _rank_ok(fares, quant[zone].fare_p50, 0.5) and _rank_ok(fares, quant[zone].fare_p90, 0.9)
        rpm = [r.revenue_per_mile for r in rows if r.revenue_per_mile is not None]
        assert (quant[zone].rpm_p50 is None) == (not rpm)
        if rpm:
            assert _rank_ok(rpm, quant[zone].rpm_p50, 0.5)
        exact = len({r.dropoff_location_id for r in rows if r.dropoff_location_id is not None})
        assert math.floor(exact * 0.95) <= distinct[zone].distinct_dropoffs <= math.ceil(exact * 1.05)
        assert distinct[zone].trips == len(rows)


def test_validation_laws(spark, sf001):
    from tripcraft.sources.landed import validate_landed_files

    manifest = TripModels(spark, sf001).manifest
    extra = manifest.withColumn("column_names", F.concat("column_names", F.array(F.lit("brand_new"))))
    assert validate_landed_files(extra, 2025).filter(~F.col("is_valid")).count() == validate_landed_files(manifest, 2025).filter(~F.col("is_valid")).count()
    lowered = manifest.withColumn("column_names", F.transform("column_names", lambda c: F.when(c == "VendorID", F.lit("vendorid")).otherwise(c)))
    assert validate_landed_files(lowered, 2025).filter("is_valid").count() == 0


def test_full_reset_keeps_only_the_chosen_months(spark, sf001):
    from tripcraft.plans import ingestion

    models = TripModels(spark, sf001)
    base = Warehouse.for_inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{base.root}/reset-test")
    ingestion.load_trip_months(models, warehouse)
    result = ingestion.load_trip_months(models, warehouse, [3], full_reset=True)
    files = {r.file_id for r in result.table.select("file_id").distinct().collect()}
    assert files == {20250301}
    assert result.table_rows == result.rows_loaded


def test_zone_flow_rank_small_graph_with_dangling_zone(spark):
    """Made-up trips: 1->2 twice, 2->1, 2->2 (self-loop), 1->3; zone 3 has no outgoing trips; a null end is ignored."""
    rows = [(1, 2), (1, 2), (2, 1), (2, 2), (1, 3), (None, 1), (3, None)]
    fact = spark.createDataFrame(rows, "pickup_location_id long, dropoff_location_id long")
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(fact).collect()}
    n, d = 3, 0.85
    p = np.zeros((3, 3))
    p[0, 1], p[0, 2] = 2 / 3, 1 / 3
    p[1, 0], p[1, 1] = 0.5, 0.5
    # Zone 3 spreads its rank evenly; solve r = (1-d)/n + d (P^T r + r3/n) exactly.
    a = np.eye(3) - d * (p.T + np.outer(np.ones(3), [0, 0, 1]) / n)
    exact = np.linalg.solve(a, np.full(3, (1 - d) / n))
    assert set(got) == {1, 2, 3}
    for zone in (1, 2, 3):
        assert math.isclose(got[zone], exact[zone - 1], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_fare_model_without_a_single_best_fit(spark):
    schema = "fare_amount double, trip_distance_miles double, trip_duration_minutes double"
    for rows in ([], [(5.0, 1.0, 2.0)], [(5.0, 1.0, 2.0), (8.0, 2.0, 4.0), (12.0, 3.0, 6.0)]):
        [row] = regression.fare_linear_model(spark.createDataFrame(rows, schema)).collect()
        assert (row.rows, row.per_mile, row.per_minute, row.r2) == (len(rows), None, None, None)
