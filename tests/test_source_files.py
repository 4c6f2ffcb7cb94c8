"""Readers for publisher files, on small made-up files written to a temporary folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tripcraft.config import REQUIRED_TRIP_COLUMNS
from tripcraft.sources.files import read_trip_months, read_zone_csv, trip_file_name, validate_schema


def _trip_file(spark, folder, year, month, code_type="long", rename=None, extra=False):
    values = {c: 1 for c in REQUIRED_TRIP_COLUMNS}
    values.update(tpep_pickup_datetime=dt.datetime(year, month, 2, 8), tpep_dropoff_datetime=dt.datetime(year, month, 2, 8, 20),
                  store_and_fwd_flag="N", trip_distance=2.5, fare_amount=12.5, total_amount=15.0, passenger_count=2.0 if code_type == "double" else 2)
    cols = list(REQUIRED_TRIP_COLUMNS) + (["ehail_fee"] if extra else [])
    if extra:
        values["ehail_fee"] = 0.0
    row = [values[c] for c in cols]
    df = spark.createDataFrame([row], cols)
    if rename:
        df = df.withColumnRenamed(*rename)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, trip_file_name(year, month)))


def test_months_with_drifting_types_union(spark):
    folder = tempfile.mkdtemp(prefix="trip-files-")
    _trip_file(spark, folder, 2025, 1, "long")
    _trip_file(spark, folder, 2025, 2, "double", extra=True)
    _trip_file(spark, folder, 2025, 3, rename=("Airport_fee", "airport_fee"))
    df, errors = read_trip_months(spark, folder, 2025, [1, 2, 3, 4])
    rows = df.collect()
    assert sorted(r.source_month for r in rows) == ["2025-01", "2025-02"]
    assert all(r.passenger_count == 2 for r in rows)
    assert dict(df.dtypes)["passenger_count"] == "bigint"
    assert set(errors) == {3, 4} and "Airport_fee" in errors[3]


def test_validate_schema_accepts_extras_and_rejects_case_changes(spark):
    df = spark.createDataFrame([[1] * 21], list(REQUIRED_TRIP_COLUMNS) + ["extra_col"])
    validate_schema(df)
    with pytest.raises(ValueError, match="Airport_fee"):
        validate_schema(df.withColumnRenamed("Airport_fee", "airport_fee"))


def test_zone_csv_placeholders(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n264,"Unknown","N/A","N/A"\n265,"","Outside ","N/A"\n,"Queens","Café Row",\n')
    rows = {r.LocationID: r for r in read_zone_csv(spark, path).collect()}
    assert rows[264].Zone is None and rows[264].service_zone is None
    assert rows[265].Borough is None and rows[265].Zone == "Outside "
    assert rows[None].Zone == "Café Row" and rows[None].service_zone is None
