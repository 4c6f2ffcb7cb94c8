"""Small made-up trip and zone rows for hand-computed tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Base trip (made up): Wednesday 2025-01-15 08:00-08:20, 4 miles, fare 20,
# tip 4, total 28, zone 161 -> 237, paid by card.
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 15, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 15, 8, 20, 0),
    "passenger_count": 1,
    "trip_distance": 4.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 161,
    "DOLocationID": 237,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 28.0,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
    "file_id": 20250101,
}


def zone_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw zone rows (LocationID, Borough, Zone, service_zone)."""
    return spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")
