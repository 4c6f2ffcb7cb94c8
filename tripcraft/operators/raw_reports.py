"""Reports on the raw trip table and the landed files: partition sizes, late rows, repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.sources.trips import RAW_TRIP_COLUMNS


def rows_per_pickup_date(raw: DataFrame) -> DataFrame:
    """Raw rows and distinct delivering files per pickup_date partition (null date included)."""
    return raw.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("file_id").alias("files")
    )


def late_row_report(raw: DataFrame, file_months: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month of the file that delivered them.

    ``file_months`` maps file_id to file_month (one row per file, small); a
    null pickup month counts as different.
    """
    pickup_month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (
        raw.join(file_months, "file_id")
        .withColumn("pickup_month", pickup_month)
        .filter(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("file_month")))
        .groupBy("file_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("tpep_pickup_datetime").alias("earliest_pickup"),
            F.max("tpep_pickup_datetime").alias("latest_pickup"),
        )
    )


def row_fingerprint(names: tuple[str, ...]) -> list[Column]:
    """128 bits that tell rows apart by all their columns; null equals null and nothing else.

    Even among 10^12 different rows, two with the same bits are not to be expected (about 1 in 10^15).
    """
    # Hashes pass over nulls, so the places of the nulls are hashed too.
    nulls = F.concat(*(F.when(F.col(name).isNull(), "1").otherwise("0") for name in names))
    return [F.xxhash64(F.lit(seed), nulls, *names).alias(f"fingerprint_{seed}") for seed in (1, 2)]


def duplicate_trip_report(trip_records: DataFrame) -> DataFrame:
    """Per landed file with exact repeated rows: rows, distinct rows, extra copies, largest group.

    Only each row's file and fingerprint are shuffled, not its columns. Both counts
    aggregate partially first, so a hot file or a much repeated row does not land
    whole on one task.
    """
    fingerprint = row_fingerprint(RAW_TRIP_COLUMNS)
    groups = trip_records.select("file_id", *fingerprint).groupBy("file_id", "fingerprint_1", "fingerprint_2").agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.groupBy("file_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").alias("largest_group"),
        )
        .select("file_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "largest_group")
        .filter(F.col("extra_copies") > 0)
    )
