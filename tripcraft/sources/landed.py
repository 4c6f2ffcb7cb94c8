"""The landed-file manifest: schema validation and choice of each month's current file.

Every monthly trip file is checked against the twenty required column names
before any of its rows is read. A month's current file is its latest valid
arrival; superseded and rejected files never reach the raw table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.config import REQUIRED_TRIP_COLUMNS

def _required_array() -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_TRIP_COLUMNS])


def validate_landed_files(manifest: DataFrame, year: int) -> DataFrame:
    """One row per distinct manifest row with its schema verdict.

    ``missing_columns`` lists required names absent from the file, in trip-table
    order; ``extra_columns`` lists the file's other names, in file order. Names
    compare exactly. ``in_year`` is true when ``file_month`` is a month of ``year``.
    """
    required = _required_array()
    names = F.col("column_names")
    return (
        manifest.select("file_id", "file_name", "file_month", "landed_at", "column_names")
        .distinct()
        .select(
            "file_id",
            "file_name",
            "file_month",
            "landed_at",
            F.filter(required, lambda c: ~F.array_contains(names, c)).alias("missing_columns"),
            F.filter(names, lambda c: ~F.array_contains(required, c)).alias("extra_columns"),
        )
        .withColumn("is_valid", F.size("missing_columns") == 0)
        .withColumn(
            "in_year",
            F.coalesce(F.col("file_month").rlike(rf"^{year}-(0[1-9]|1[0-2])$"), F.lit(False)),
        )
    )


def with_file_month_number(validated: DataFrame) -> DataFrame:
    """Add ``month``, the month number of ``file_month`` (null outside YYYY-MM)."""
    return validated.withColumn(
        "month",
        F.when(
            F.col("file_month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$"),
            F.substring("file_month", 6, 2).cast("long"),
        ),
    )


def current_files(validated: DataFrame, year: int, months: Iterable[int]) -> DataFrame:
    """The current file of each chosen month: its latest valid arrival.

    Equal arrival times go to the larger ``file_id``. Returns ``file_id``,
    ``file_month``, ``month`` and ``landed_at``, one row per month that has one.
    """
    months = [int(m) for m in months]
    latest = Window.partitionBy("file_month").orderBy(F.desc("landed_at"), F.desc("file_id"))
    return (
        with_file_month_number(validated)
        .filter(F.col("is_valid") & F.col("in_year") & F.col("month").isin(months))
        .withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select("file_id", "file_month", "month", "landed_at")
    )


def collect_file_ids(files: DataFrame) -> list[int]:
    """File ids of a manifest-derived frame, for a literal filter the Parquet scan pushes down.

    The frame has one row per chosen month at most.
    """
    return sorted({int(r.file_id) for r in files.select("file_id").collect()})


def file_months(manifest: DataFrame) -> DataFrame:
    """``file_id`` -> ``file_month``, one row per file id (manifest copies collapse)."""
    return manifest.select("file_id", "file_month").distinct()
