"""Pipeline parameters, with the values the taxi pipeline uses by default."""

from __future__ import annotations

from dataclasses import dataclass

# The twenty columns every monthly trip file must carry, in trip-table order.
# Names compare case-sensitively.
REQUIRED_TRIP_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)

# Money columns of a trip, raw name -> staged name. All are rounded to cents
# when staged.
MONEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
    ("cbd_congestion_fee", "cbd_congestion_fee"),
)

# Borough values the zone data test accepts.
ACCEPTED_BOROUGHS: tuple[str, ...] = (
    "Manhattan",
    "Queens",
    "Brooklyn",
    "Bronx",
    "Staten Island",
    "EWR",
    "Unknown",
)

# Texts the published zone CSV uses for a missing value.
ZONE_NULL_TEXTS: tuple[str, ...] = ("N/A", "")


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of the cleaning rules and KPIs.

    ``year`` drives both the pickup-year cleaning rule and the calendar.
    """

    year: int = 2025
    months: tuple[int, ...] = tuple(range(1, 13))
    fare_cap: float = 500.0
    distance_cap: float = 100.0
    revenue_per_mile_cap: float = 200.0
    revenue_per_mile_min_miles: float = 0.5
    airport_zone_ids: tuple[int, ...] = (132, 138)  # JFK and LaGuardia; not Newark
    route_min_trips: int = 100
    fleet_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    zone_fill: str = "Unknown"
    evening_peak_hours: tuple[int, ...] = (17, 18)
    stream_lateness_days: int = 3


DEFAULT_CONFIG = PipelineConfig()
