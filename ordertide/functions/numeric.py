"""Exact half-up rounding of ratios.

Spark's decimal division keeps only as many fractional digits as the
result precision allows, so ``round(a / b, p)`` can round twice.  These
helpers divide whole numbers (cents, counts) with integer arithmetic and
round half away from zero exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)


def to_cents(money: Column, scale: int = 2) -> Column:
    """Exact whole number of hundredths (for scale 2) of a decimal."""
    return (money * F.lit(10**scale)).cast(WHOLE)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as
    DECIMAL(38, places).  Both inputs must be whole numbers.  NULL when
    either is NULL or den is 0."""
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    scaled = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    q = F.floor(scaled / (F.abs(d) * F.lit(2)))
    # floor(x / y) on DECIMAL(38,0) inputs can still round the quotient, so
    # correct it with the exact remainder.
    q = q.cast(WHOLE)
    q = F.when(q * F.abs(d) * F.lit(2) > scaled, q - 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast(WHOLE) / F.lit(10**places)).cast(T.DecimalType(38, places))
    return F.when(d != 0, value)


def mean_half_up(total_cents: Column, count: Column, places: int, scale: int = 2) -> Column:
    """Mean of a money column from its total in hundredths and its count,
    rounded half away from zero."""
    return ratio_half_up(total_cents, count * F.lit(10**scale), places)
