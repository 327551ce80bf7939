"""Numeric helpers shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int) -> Column:
    """Round a non-negative double to ``digits`` places, halves away from zero.

    Spark's ``round`` and ``bround`` disagree with plain half-up on binary
    fractions such as 0.5625, so the scaling is spelled out.
    """
    scale = float(10**digits)
    return F.floor(value * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / max(den, 1) as a double, the guarded ratio used for precision and recall."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.when(~F.isnan(value), value)


def exact_mean_1dp(value: Column) -> Column:
    """Mean rounded to 1 decimal half up, summed as decimals.

    Summing decimals makes the result independent of the order in which
    partitions are combined, so ties round the same way on every run.  Values
    too large for that, infinite ones included, are averaged as doubles.
    """
    number = nan_to_null(value)
    as_dec = value.try_cast("decimal(24,6)")
    mean = F.sum(as_dec) / F.count(as_dec)
    too_large = F.max(F.abs(number)) >= F.lit(1e17)
    return F.when(too_large, F.round(F.avg(number), 1)).otherwise(F.round(mean, 1).cast("double"))
