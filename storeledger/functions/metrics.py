"""Arithmetic helpers for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.common import as_col


def safe_ratio(numerator, denominator, fill: float = 0.0) -> Column:
    """``numerator / denominator``, or ``fill`` when the denominator is 0, NaN or null.

    A negative denominator divides normally.
    """
    n, d = as_col(numerator), as_col(denominator)
    return F.when(d.isNull() | F.isnan(d) | (d == 0), F.lit(fill)).otherwise(n / d)


def to_percent(ratio) -> Column:
    """Ratio as a percentage rounded half-even to one decimal; -0.0 becomes 0.0.

    The scaling is done as ``(x * 100) * 10`` and rounded with ``rint`` so the
    result equals rounding the scaled double to one decimal.
    """
    return round_tenth(as_col(ratio) * 100)


def round_tenth(value) -> Column:
    """Round half-even to one decimal on the double, clearing the sign of zero."""
    return F.rint(as_col(value) * 10) / 10 + F.lit(0.0)


def exact_sum(c, scale: int = 6) -> Column:
    """Order-independent sum of doubles.

    Summing doubles directly depends on the order rows meet in a shuffle, so the
    same data could give a different last bit on every run. Summing as a
    decimal is associative, which makes the result reproducible. Digits after
    ``scale`` decimals are summed as a decimal of their own, unless they are only
    the error of a binary fraction. Values too large for a decimal (a mistyped
    ``1e33``, say) are summed apart as doubles instead of stopping the job. Whole
    numbers of up to nine digits, which most amounts are, are summed as integers.
    """
    value = as_col(c).cast("double")
    fits = F.abs(value) < 1e24
    whole = (F.abs(value) < 1e9) & (value == F.floor(value))
    units = F.sum(F.when(whole, value.cast("bigint"))).cast(f"decimal(38,{scale})")
    near = F.when(fits & ~whole, value).cast(f"decimal(38,{scale})")
    left = value - near.cast("double")
    fine = F.sum(F.when(F.abs(left) > F.abs(value) * 1e-14, left).cast("decimal(38,18)")).cast("double")
    parts = F.sum(near)
    exact = F.coalesce(parts + units, parts, units).cast("double") + F.coalesce(fine, F.lit(0.0))
    rest = F.sum(F.when(~fits, value))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)
