"""Raw trip rows as the load job delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.config import REQUIRED_TRIP_COLUMNS

RAW_TRIP_COLUMNS: tuple[str, ...] = REQUIRED_TRIP_COLUMNS + ("file_id",)


def add_partition_column(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the calendar date of the pickup (null if the pickup is)."""
    return trips.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def select_file_rows(trips: DataFrame, file_ids: list[int]) -> DataFrame:
    """Rows delivered by the given files, all columns unchanged.

    The ids are a literal ``IN`` list, so the filter reaches the Parquet scan and
    row groups of other files are skipped.
    """
    return trips.select(*RAW_TRIP_COLUMNS).filter(F.col("file_id").isin(file_ids))


def raw_trip_table(trips: DataFrame, file_ids: list[int]) -> DataFrame:
    """The raw trip table for the given current files: their rows plus ``pickup_date``.

    Nothing is deduplicated or filtered beyond the file choice: repeated rows
    and pickups outside the month stay.
    """
    return add_partition_column(select_file_rows(trips, file_ids))
