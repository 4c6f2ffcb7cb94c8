"""Fleet sweeps on hand-made trips, expected earnings against a matrix, and the profile report against each profile."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from tripcraft.operators import  fleet
from tripcraft.plans.models import TripModels

SCHEMA = "pickup_location_id long, dropoff_location_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def trips(spark, *rows):
    """Made-up trips of (pickup zone, dropoff zone, start, end) on 31 December 2025; times past 24:00 are on the next day."""

    def at(clock: str) -> dt.datetime:
        hours, minutes, *seconds = map(float, clock.split(":"))
        return dt.datetime(2025, 12, 31) + dt.timedelta(hours=hours, minutes=minutes, seconds=sum(seconds))

    return spark.createDataFrame([(a, b, at(s), at(e)) for a, b, s, e in rows], SCHEMA)


def test_fleet_in_use(spark):
    made_up = trips(
        spark,
        (1, 2, "22:50", "23:00"),  # ends on the hour: not under way at 23:00
        (1, 2, "22:30", "24:30"),  # over midnight, into the next year
        (1, 2, "23:10", "23:20"),
        (1, 2, "23:20", "23:30:00.5"),  # begins as another ends
        (1, 2, "23:20", "23:30"),
    )
    got = {r["hour_start"].hour: (r["peak_trips"], r["occupied_minutes"]) for r in fleet.fleet_in_use_by_hour(made_up).collect()}
    assert got == {22: (2, 40.0), 23: (3, 90.01), 0: (1, 30.0)}


def test_opening_fleet(spark):
    made_up = trips(spark, (1, 2, "08:00", "08:30"), (1, 2, "08:10", "08:30"), (2, 1, "08:30", "09:00"), (1, None, "09:00", "24:10"), (None, 3, "10:00", "10:05"))
    got = {r["location_id"]: (r["pickups"], r["dropoffs"], r["taxis_needed"]) for r in fleet.opening_fleet_by_zone(made_up).collect()}
    assert got == {1: (3, 1, 2), 2: (1, 2, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_earnings_equal_a_matrix(spark, folder):
    trips_ = TripModels(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).fact_trips.select("pickup_location_id", "dropoff_location_id", "total_amount", "trip_duration_minutes").dropna()
    rows = trips_.collect()
    zones = sorted({r[0] for r in rows} | {r[1] for r in rows})
    place = {zone: k for k, zone in enumerate(zones)}
    moves, pay = np.zeros((len(zones), len(zones))), np.zeros((len(zones), 2))
    for start, end, *values in rows:
        moves[place[start], place[end]] += 1
        pay[place[start]] += values
    n = np.maximum(moves.sum(1), 1)[:, None]
    expected = np.zeros_like(pay)
    for _ in range(10):
        expected = pay / n + moves / n @ expected
    got = fleet.earnings_by_start_zone(trips_).collect()
    assert {r["pickup_location_id"] for r in got} == {r[0] for r in rows}
    for r in got:
        revenue, minutes = expected[place[r["pickup_location_id"]]]
        assert math.isclose(r["expected_revenue"], revenue, rel_tol=1e-9) and math.isclose(r["expected_minutes"], minutes, rel_tol=1e-9)
        assert math.isclose(r["revenue_per_hour"], revenue / minutes * 60, rel_tol=1e-9)
    for r in fleet.earnings_by_start_zone(trips_, next_trips=1).collect():
        assert r["expected_revenue"] == r["first_trip_revenue"]
