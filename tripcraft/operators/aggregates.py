"""Exact aggregate building blocks shared by the marts and analyses.

A mean is kept as (sum of cents, count of non-null values) until the end, so
partial aggregates can be rolled up across levels without loss and the final
rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcraft.functions.rounding import cents, round_ratio


def trip_count(name: str = "total_trips") -> Column:
    return F.count(F.lit(1)).alias(name)


def cents_sum(col: Column | str, name: str) -> Column:
    """Exact sum of a two-decimal column in cents (long); nulls skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(cents(c)).alias(name)


def mean_parts(col: str, prefix: str | None = None) -> list[Column]:
    """Sum of cents and non-null count of ``col``, as ``<prefix>_s`` and ``<prefix>_n``."""
    p = prefix or col
    return [cents_sum(col, f"{p}_s"), F.count(col).alias(f"{p}_n")]


def rollup_mean_parts(prefix: str) -> list[Column]:
    """Re-aggregate ``mean_parts`` of a finer grouping."""
    return [F.sum(f"{prefix}_s").alias(f"{prefix}_s"), F.sum(f"{prefix}_n").alias(f"{prefix}_n")]


def mean_r2(prefix: str) -> Column:
    """Mean from ``mean_parts`` rounded to cents, halves away from zero; null over no values."""
    return round_ratio(F.col(f"{prefix}_s"), F.col(f"{prefix}_n"), 2, num_scale=2)


def mean_unrounded(prefix: str) -> Column:
    """Mean from ``mean_parts`` as a double (sum / count / 100)."""
    return F.col(f"{prefix}_s") / F.col(f"{prefix}_n") / F.lit(100)


def amount(cents_col: str) -> Column:
    """A cents sum as an amount; exact because the sum is."""
    return F.col(cents_col) / F.lit(100)


def pct_r(part: Column, whole: Column, places: int = 1) -> Column:
    """``part * 100 / whole`` rounded to ``places``, exact."""
    return round_ratio(part * 100, whole, places)
