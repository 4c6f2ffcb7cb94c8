"""Prediction models on held-out data, against simpler guesses, and on odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tripcraft.operators import demand_forecast, duration_model, tip_model

PAYMENTS = "payment_id long, pickup_at timestamp_ntz, pickup_zone_id long, trip_distance double, fare_amount double, tip_amount double"
FACT = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, pickup_hour long, pickup_month long, is_weekend boolean, trip_duration_minutes double"


def test_tip_model_on_odd_payments(spark):
    """Made-up payments: missing values everywhere, voided ones, and none to learn from."""
    day = dt.datetime(2025, 3, 4, 9)
    rows = [(k, day, 1 + k % 2, 2.0, 10.0, 2.0 * (k % 2)) for k in range(40)]
    odd = [(100, None, None, None, None, None), (101, day, 9999, -5.0, 0.0, 0.0), (102, dt.datetime(2025, 12, 1), 1, 1e9, 5.0, None)]
    got = {r["payment_id"]: r for r in tip_model.tip_propensity(spark.createDataFrame(rows + odd, PAYMENTS)).collect()}
    assert len(got) == 43 and all(0 <= r["tip_probability"] <= 1 for r in got.values())
    assert got[1]["tip_probability"] > 0.8 and got[0]["tip_probability"] < 0.2
    assert got[102]["held_out"] and got[102]["tipped"] is None
    assert [r["tip_probability"] for r in tip_model.tip_propensity(spark.createDataFrame(odd, PAYMENTS)).collect()] == [None] * 3


def test_tip_model_scores_after_rows_were_observed(spark):
    """Made-up payments, in a session that has counted rows on their way, as every load does."""
    seen = Observation("tip_model_test")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = [(k, dt.datetime(2025, 3, 4, 9), 1 + k % 2, 2.0, 10.0, 2.0 * (k % 2)) for k in range(40)]
    unseen_zone = [(40, dt.datetime(2025, 3, 4, 9), 3_000_000_000, 2.0, 0.0, None)]
    got = {r["payment_id"]: r["tip_probability"] for r in tip_model.tip_propensity(spark.createDataFrame(rows + unseen_zone, PAYMENTS)).collect()}
    assert len(got) == 41 and got[0] < 0.2 < got[40] < 0.8 < got[1]


def test_forecast_follows_the_weekly_pattern(spark):
    """Made-up trips: zone 1 has ten trips every Monday at 8, zone 2 one every day at 20."""
    monday = dt.datetime(2025, 3, 3, 8)
    starts = [(1, monday + dt.timedelta(weeks=w)) for w in range(12) for _ in range(10)] + [(2, dt.datetime(2025, 3, 3, 20) + dt.timedelta(days=d)) for d in range(84)] + [(None, monday)]
    fact = spark.createDataFrame(starts, "pickup_location_id long, pickup_datetime timestamp_ntz")
    got = {(r["location_id"], r["hour_start"]): r["expected_trips"] for r in demand_forecast.zone_hour_demand_forecast(fact).collect()}
    assert len(got) == 2 * 168
    busiest = max(got, key=got.get)
    assert busiest == (1, monday + dt.timedelta(weeks=12))
    assert math.isclose(sum(v for (zone, _), v in got.items() if zone == 1), 10, rel_tol=1e-6)
    assert demand_forecast.zone_hour_demand_forecast(fact.limit(0)).count() == 0


def test_rare_pairs_lean_on_their_zones(spark):
    """Made-up trips: from zone 1 all take about 30 minutes; one pair has a single trip of 300."""
    rng = np.random.default_rng(8)
    day = dt.datetime(2025, 4, 2, 9)
    rows = [(day, day, zone, k % 7, 9, 4, False, base * float(np.exp(rng.normal(0, 0.1)))) for k in range(400) for zone, base in ((1, 30.0), (2, 10.0))]
    odd = [(day, day, 1, 99, 9, 4, False, 300.0), (day, day, None, None, None, None, None, 20.0), (day, day, 1, 1, 9, 12, False, 0.0), (day, day, 55, 56, 3, 12, True, 20.0)]
    got = duration_model.trip_duration_model(spark.createDataFrame(rows + odd, FACT)).collect()
    assert len(got) == len(rows) + len(odd)
    by_pair = {(r["pickup_location_id"], r["dropoff_location_id"]): r for r in got}
    assert 25 < by_pair[1, 99]["expected_minutes"] < 60 and by_pair[1, 99]["is_implausible"]
    assert 28 < by_pair[1, 3]["expected_minutes"] < 32 and 9 < by_pair[2, 3]["expected_minutes"] < 11
    assert [r["is_implausible"] for r in got if r["trip_duration_minutes"] == 0] == [True]
    assert duration_model.trip_duration_model(spark.createDataFrame([], FACT)).count() == 0
