"""Exact decimal rounding on the JVM.

Amounts and distances are two-decimal quantities stored as doubles. Summing the
doubles makes results depend on row order, and rounding a floating-point mean
can land on the wrong side of a half cent. So measures are carried as integer
cents (``cents``), sums and counts are exact longs, and every rounded ratio is
computed by integer division with halves going away from zero
(``round_ratio``). Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(x: Column) -> Column:
    """A two-decimal amount as an exact count of hundredths (long).

    For a two-decimal value ``x * 100`` lies within 1e-9 of an integer, so the
    nearest integer (``rint``, a plain machine instruction) is exact; it avoids
    the decimal object that ``round`` allocates per value. NaN gives null.
    """
    return F.rint(x * 100).try_cast("long")


def round_amount(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    ``floor(|x| * scale + 0.5)`` with the sign restored: plain floating-point
    instructions, unlike ``round``, which builds a decimal object per value.
    """
    scale = 10**places
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def _integral_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, places: int = 2, num_scale: int = 0) -> Column:
    """Exactly round ``(num / 10**num_scale) / den`` to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` are integral columns (long, or decimal(38,0) for
    products of large sums). The result is null unless ``den`` is positive:
    every denominator here is a count or a positive quantity. The expression
    names each operand only a few times, which keeps generated code small
    enough for the JIT when many measures share one stage.
    """
    shift = places - num_scale
    n = num * F.lit(10**shift) if shift > 0 else num
    d = den * F.lit(10 ** (-shift)) if shift < 0 else den
    q = _integral_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q) / F.lit(10**places))


def cents_to_amount(c: Column) -> Column:
    """Exact cents back to a double amount."""
    return c / F.lit(100)
