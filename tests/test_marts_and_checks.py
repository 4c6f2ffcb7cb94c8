"""Mart formulas and data-quality checks on made-up rows with hand-computed results."""

from __future__ import annotations

import datetime as dt

from tests.builders import zone_rows
from tripcraft.operators import  dimensions, quality
from tripcraft.sources.zones import read_zone_lookup

D = dt.datetime


def _trip(hour, zone=161, minutes=20, miles=4.0, total=28.0, **extra):
    start = D(2025, 1, 15, hour, 0, 0)
    row = {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes),
           "PULocationID": zone, "trip_distance": miles, "total_amount": total}
    row.update(extra)
    return row


def _zones(spark):
    raw = read_zone_lookup(zone_rows(spark, [(161, "Manhattan", "Midtown", "Yellow Zone"), (132, "Queens", "JFK Airport", "Airports"), (237, "Manhattan", "Upper East", "Yellow Zone")]))
    return dimensions.dim_zone(dimensions.stage_zones(raw))


def test_calendar(spark):
    dates = {r.date_id: r for r in dimensions.dim_date(spark).collect()}
    assert len(dates) == 365
    assert sum(1 for r in dates.values() if r.day_type == "Weekend") == 104
    assert dates[dt.date(2025, 1, 4)].week_of_year == 0
    assert dates[dt.date(2025, 1, 5)].week_of_year == 1
    assert dates[dt.date(2025, 12, 31)].week_of_year == 52
    assert dates[dt.date(2025, 1, 5)].day_name == "Sunday" and dates[dt.date(2025, 1, 5)].is_weekend


def test_zone_staging_reads_placeholders_as_missing(spark):
    raw = read_zone_lookup(zone_rows(spark, [(None, "Queens", "X", "Boro Zone"), (7, "N/A", "", "Boro Zone"), (8, "Queens ", "Y", None)]))
    rows = {r.location_id: r for r in dimensions.stage_zones(raw).collect()}
    assert set(rows) == {7, 8}
    assert (rows[7].borough, rows[7].zone_name) == ("Unknown", "Unknown")
    assert rows[8].borough == "Queens " and rows[8].service_zone is None
    unfilled = {r.location_id: r for r in dimensions.stage_zones_unfilled(raw).collect()}
    assert unfilled[7].borough is None


def test_duplicate_zone_and_bad_borough_fail_checks(spark):
    raw = read_zone_lookup(zone_rows(spark, [(5, "Queens", "A", None), (5, "Queens", "B", None), (6, "Atlantis", "C", None)]))
    staged = dimensions.stage_zones(raw)
    assert [(r.location_id, r.occurrences) for r in quality.check_unique(staged, "location_id").collect()] == [(5, 2)]
    assert [(r.value, r.rows) for r in quality.check_accepted_values(staged, "borough", ("Queens",)).collect()] == [("Atlantis", 1)]


def test_negative_duration_check_returns_only_negative(spark):
    f = spark.createDataFrame(
        [(D(2025, 1, 1, 8), D(2025, 1, 1, 7, 59), 1, -1.0), (D(2025, 1, 1, 8), D(2025, 1, 1, 8), 1, 0.0)],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id long, trip_duration_minutes double",
    )
    assert [r.trip_duration_minutes for r in quality.check_no_negative_duration(f).collect()] == [-1.0]
