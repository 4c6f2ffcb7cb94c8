"""How two versions of a table differ: column by column over a key, or as bags of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def compare_columns(original: DataFrame, current: DataFrame, keys: tuple[str, ...], leave_out: tuple[str, ...] = ()) -> DataFrame:
    """One row per column outside ``keys``: rows without a partner, pairs, pairs that differ and the largest change.

    Rows are paired on ``keys``, which must be unique in both versions; null equals
    null there and in the columns. ``largest_change`` is over pairs without a null,
    and null for columns that hold no numbers. Two empty versions give zeros.
    """
    columns = [f for f in current.schema if f.name not in (*keys, *leave_out)]
    values = F.struct(*(F.col(f.name) for f in columns))
    sides = [df.select(*(F.col(k).alias(f"{side}_{k}") for k in keys), values.alias(side)) for side, df in (("original", original), ("current", current))]
    same_key = reduce(lambda a, b: a & b, (F.col(f"original_{k}").eqNullSafe(F.col(f"current_{k}")) for k in keys))
    rows = sides[0].join(sides[1], same_key, "full")
    paired = F.col("original").isNotNull() & F.col("current").isNotNull()
    measures = []
    for n, field in enumerate(columns):
        old, new = F.col("original")[field.name], F.col("current")[field.name]
        change = F.max(F.abs(new.cast("double") - old.cast("double"))) if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        measures += [F.count_if(paired & ~old.eqNullSafe(new)).alias(f"changed_{n}"), change.alias(f"largest_{n}")]
    counts = rows.agg(
        F.count_if(F.col("current").isNull()).alias("original_only"), F.count_if(F.col("original").isNull()).alias("current_only"), F.count_if(paired).alias("paired_rows"), *measures
    )
    by_column = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.col(f"changed_{n}").alias("changed_rows"), F.col(f"largest_{n}").alias("largest_change")) for n, f in enumerate(columns)))
    return counts.select("original_only", "current_only", "paired_rows", F.explode(by_column).alias("c")).select(
        "c.column_name", "original_only", "current_only", "paired_rows", "c.changed_rows", "c.largest_change"
    )


def count_changes(before: DataFrame, after: DataFrame, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """One row with ``rows_removed`` and ``rows_added`` between two versions of a table, compared as bags of rows.

    A row that stands m times before and n times after is unchanged min(m, n) times; null equals null.
    """
    columns = [c for c in after.columns if c not in leave_out]
    both = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    kinds = both.groupBy(*columns).agg((F.sum("_after") - F.sum("_before")).alias("_gain"))
    removed, added = (F.coalesce(F.sum(F.greatest(gain, F.lit(0))), F.lit(0)) for gain in (-F.col("_gain"), F.col("_gain")))
    return kinds.agg(removed.alias("rows_removed"), added.alias("rows_added"))
