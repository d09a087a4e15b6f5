"""Numeric expressions that use null as the only missing value.

Spark orders NaN above every number, so ``NaN >= 0`` is true, and a single NaN propagates through a
mean. Values therefore pass through ``finite`` before they are compared or aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def clip(number: Column, low: float, high: float) -> Column:
    """Clip to a range. Null and NaN return null, whereas ``least`` alone would return a bound."""
    return F.when(
        number <= math.inf, F.greatest(F.least(number, F.lit(high)), F.lit(low))
    )


def log1p(number: Column) -> Column:
    """Return ln(1 + x) if x is finite and greater than -1, otherwise null."""
    return F.log1p(finite(number))


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage. x/0 is infinity with the sign of x, and 0/0 is null."""
    num = finite(numerator)
    denom = finite(denominator)
    return F.when(denom != 0, num / denom * 100).when(
        (denom == 0) & (num != 0), F.signum(num) * math.inf
    )


def round_to_bits(number: Column, bits: int) -> Column:
    """Round to the nearest double with ``bits`` significant bits, using Veltkamp splitting.

    Order and sign are preserved. Values large enough to risk overflow are returned unchanged.
    """
    scaled = number * (2.0 ** (53 - bits) + 1)
    return F.when(F.abs(number) < 2.0**900, scaled - (scaled - number)).otherwise(
        number
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_non_constant(number: Column) -> Column:
    """Check whether a group's values vary. Avoids variance, which rounding can make nonzero."""
    return F.min(number) < F.max(number)


def sum_where(amount: Column, condition: Column) -> Column:
    """Sum ``amount`` over the rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
