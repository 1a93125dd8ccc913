"""Percent changes, plus rounding and comparisons that tolerate floating-point error.

Differences are computed in the rates' exact decimal type, so the sign of a change is always
correct. Ratios and their sums use doubles, which are fast and cannot overflow here, but carry a
small rounding error that depends on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    log1p,
    raise_error,
    signum,
    try_divide,
    when,
)

# Relative tolerance for treating a double as exactly on a rounding or comparison boundary.
FLOAT_TOLERANCE = 1e-14

MOMENTUM_PLACES = 4
BEHAVIOR_PLACES = 5


def percent_of(numerator: Column, denominator: Column, strict: bool = False) -> Column:
    """Return the ratio as a percentage. Division by zero gives null, or fails if ``strict``."""
    ratio = try_divide(numerator.cast("double"), denominator.cast("double"))
    # Adding 0.0 normalises the -0.0 produced by an unchanged negative rate.
    percent = ratio * 100 + 0.0
    if not strict:
        return percent
    return when(
        denominator == 0, raise_error("percent change from a rate of 0")
    ).otherwise(percent)


def percent_change(new: Column, old: Column, strict: bool = False) -> Column:
    """Return the percent change from ``old`` to ``new``."""
    return percent_of(new - old, old, strict)


def signed_log(value: Column) -> Column:
    """Apply a signed ``log1p``, which is monotonic across negative, zero and positive values."""
    return signum(value) * log1p(F.abs(value))


def max_rounding_adjustment(scale: int) -> float:
    """Return the cap that keeps the pre-rounding adjustment negligible, even for large values."""
    return 10.0 ** -(scale + 3)


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero, including ties that fall just short from floating-point error."""
    max_adjustment = lit(max_rounding_adjustment(scale))
    return F.round(
        value
        + greatest(-max_adjustment, least(value * FLOAT_TOLERANCE, max_adjustment)),
        scale,
    )


def exceeds_with_tolerance(value: Column, threshold: Column) -> Column:
    """Return whether ``value`` exceeds a non-negative ``threshold`` by more than the tolerance."""
    return value > threshold * (1 + FLOAT_TOLERANCE)
