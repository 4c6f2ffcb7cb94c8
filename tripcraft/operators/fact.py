"""The trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.measures import fare_plus_tip, revenue_per_hour, revenue_per_mile

FACT_COLUMNS: tuple[str, ...] = (
    "pickup_location_id", "dropoff_location_id", "pickup_date", "pickup_datetime",
    "dropoff_datetime", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_year",
    "trip_duration_minutes", "trip_distance_miles", "passenger_count", "rate_code_id",
    "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount", "extra",
    "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee", "fare_plus_tip", "revenue_per_mile", "revenue_per_hour",
    "is_airport_pickup", "is_credit_card", "is_weekend", "vendor_id",
)


def fact_trips(staged: DataFrame) -> DataFrame:
    """One row per staged trip, reordered, with per-trip revenue measures on staged values.

    ``fare_plus_tip`` counts a null tip as 0; ``revenue_per_mile`` and
    ``revenue_per_hour`` are null unless the distance or duration is positive.
    All three are exact to the cent. No join, no shuffle.
    """
    measures = {
        "fare_plus_tip": fare_plus_tip(F.col("fare_amount"), F.col("tip_amount")),
        "revenue_per_mile": revenue_per_mile(F.col("total_amount"), F.col("trip_distance_miles")),
        "revenue_per_hour": revenue_per_hour(F.col("total_amount"), F.col("trip_duration_minutes")),
    }
    return staged.select(*[measures[c].alias(c) if c in measures else F.col(c) for c in FACT_COLUMNS])
