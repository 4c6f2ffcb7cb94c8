"""The published zone lookup as the raw zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.config import ZONE_NULL_TEXTS

ZONE_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")


def read_zone_lookup(zone_lookup: DataFrame) -> DataFrame:
    """Raw zone rows with placeholder texts read as missing values.

    In ``Borough``, ``Zone`` and ``service_zone`` the exact texts ``N/A`` and the
    empty string become null, as a CSV reader treats them. Other texts are kept
    as given (no trimming or case change); rows and ids are kept as they are.
    """
    return zone_lookup.select(
        F.col("LocationID").cast("long").alias("LocationID"),
        *[
            F.when(~F.col(c).isin(*ZONE_NULL_TEXTS), F.col(c)).alias(c)
            for c in ZONE_TEXT_COLUMNS
        ],
    )
