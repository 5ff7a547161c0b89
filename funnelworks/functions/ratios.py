"""Ratios and percentages that never fail on a zero divisor."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL on a NULL input or zero divisor.

    Both sides are turned into doubles first, so the mean of an exact decimal
    sum is ``double(sum) / double(count)``.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, unrounded double; NULL on zero divisor."""
    return F.try_divide((numerator * F.lit(100)).cast("double"), denominator.cast("double"))


def percent_2dp(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half-up to 2 places, computed in exact decimals."""
    exact = F.try_divide(
        numerator.cast("decimal(20,0)") * F.lit(Decimal(100)),
        denominator.cast("decimal(20,0)"),
    )
    return F.round(exact, 2).cast("double")


def mean(values: Column) -> Column:
    """Mean skipping NULLs, as double(exact sum) / double(count)."""
    return ratio(F.sum(values), F.count(values))
