"""Numeric column expressions: half-up averages, degree bands, guarded division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the ten degree bands used for degree reports.
DEFAULT_BUCKET_BOUNDS = (1, 2, 3, 4, 5, 6, 7, 9, 14)


def half_up_average(total: Column, count: Column) -> Column:
    """``floor(total / count + 0.5)`` as an integer, exactly: halves round toward +infinity.

    Computed as ``floor((2 * total + count) / (2 * count))`` in whole numbers: the
    remainder is taken off before dividing, because a decimal quotient is itself
    rounded to a few places. So -2.5 gives -2 and 2.5 gives 3, where Spark's
    ``round`` would send -2.5 to -3.
    """
    numerator = (F.lit(2) * total.cast("decimal(38,0)")) + count.cast("decimal(38,0)")
    denominator = F.lit(2) * count.cast("decimal(38,0)")
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")


def degree_bucket(degree: Column, bounds: Sequence[int] = DEFAULT_BUCKET_BOUNDS) -> Column:
    """The number of ``bounds`` strictly below ``degree``: 0 to ``len(bounds)``.

    Bands may be uneven, so this is a sum of comparisons rather than ``width_bucket``.
    """
    result = F.lit(0)
    for bound in sorted(bounds):
        result = result + F.when(degree > F.lit(bound), 1).otherwise(0)
    return result.cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 when the denominator is 0 or null."""
    return F.when(
        denominator.isNotNull() & (denominator != 0), numerator / denominator
    ).otherwise(F.lit(0.0))
