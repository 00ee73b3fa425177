"""Money arithmetic: rounding to the cent and exact sums.

Every amount in the reports is rounded to two places the way NumPy rounds:
scale by 100, round half to even, scale back.  Sums of such amounts are taken
in whole cents, so they are exact, and do not depend on how rows are split
into partitions or on the order in which partial sums are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column | str) -> Column:
    """Round to 2 places, ties to even; ``+ 0.0`` turns a negative zero into 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 100) / 100 + F.lit(0.0)


# Amounts below this many cents are summed as integers: nine billion of them fit.
_INTEGER_CENTS = 1e9
_WIDE = "decimal(38,0)"


def cents(col: Column | str) -> Column:
    """An amount already rounded to the cent, as a whole number of cents; null
    when it has more than 38 digits or is not a finite number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 100).try_cast(_WIDE)


def from_cents(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(100.0)


def sum_cents(col: Column | str) -> Column:
    """Aggregate: exact sum in cents of a rounded amount, nulls counting as 0.

    Ordinary amounts are summed as integers.  The few of ten million or more go
    to a decimal sum, so that one mistyped line cannot overflow the total.
    """
    c = F.col(col) if isinstance(col, str) else col
    scaled = F.rint(c * 100)
    ordinary = F.abs(scaled) < _INTEGER_CENTS
    zero = F.lit(0).cast(_WIDE)
    return (F.coalesce(F.sum(F.when(ordinary, scaled.cast("long"))).cast(_WIDE), zero)
            + F.coalesce(F.sum(F.when(~ordinary, cents(c))), zero))


def money_sum(col: Column | str) -> Column:
    """Aggregate: exact sum of a rounded amount, back as a double; 0 for no rows."""
    return from_cents(sum_cents(col))


def margin_pct(gross: Column, cost: Column) -> Column:
    """``100 * (gross - cost) / gross``; null when gross is 0 or null."""
    return F.when(gross != 0, (gross - cost) / gross * 100)
