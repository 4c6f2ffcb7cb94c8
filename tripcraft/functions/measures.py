"""Per-trip revenue measures on staged (cent-rounded) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcraft.functions.rounding import cents, round_ratio


def fare_plus_tip(fare: Column, tip: Column) -> Column:
    """Fare plus tip, a null tip counting as 0, exact to the cent."""
    return (cents(fare) + F.coalesce(cents(tip), F.lit(0))) / F.lit(100)


def revenue_per_mile(total: Column, miles: Column) -> Column:
    """Total / miles rounded to cents; null unless miles > 0."""
    m = cents(miles)
    return F.when(m > 0, round_ratio(cents(total), m, 2))


def revenue_per_hour(total: Column, minutes: Column) -> Column:
    """Total / minutes * 60 rounded to cents; null unless minutes > 0."""
    m = cents(minutes)
    return F.when(m > 0, round_ratio(cents(total) * 60, m, 2))


def flag(condition: Column) -> Column:
    """A boolean that is false, not null, when its input is unknown."""
    return F.coalesce(condition, F.lit(False))
