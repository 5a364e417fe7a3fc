"""Sums, ratios and rounding for monetary amounts stored as doubles.

The low-order bits of a floating-point sum depend on task completion order. These functions keep
that error from turning a zero into a valid divisor or changing how half a cent is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Totals with an absolute value below this are treated as zero.
ZERO_TOLERANCE = 1e-6


def snap_to_zero(amount: Column) -> Column:
    """Replace amounts within `ZERO_TOLERANCE` of zero with exactly zero."""
    return F.when(F.abs(amount) < ZERO_TOLERANCE, 0.0).otherwise(amount)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0))


def total_or_null(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if all of them are null."""
    return snap_to_zero(F.sum(amount))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as zero."""
    return coalesce_zero(total_or_null(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents, rounding half away from zero.

    Whole numbers add and compare exactly, so they are used for rankings and thresholds.
    """
    scaled = (F.abs(amount) + ZERO_TOLERANCE / 2) * 100
    # `rint` rounds half to even, and very large amounts lack the precision for the epsilon above to break the tie.
    rounded = F.rint(scaled)
    return F.signum(amount) * (rounded + (scaled - rounded == 0.5).cast("int")) + 0.0


def cents(amount: Column) -> Column:
    """Round an amount to two decimal places."""
    return to_cents(amount) / 100


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is within `ZERO_TOLERANCE` of zero."""
    return F.when(
        F.abs(denominator) >= ZERO_TOLERANCE, F.try_divide(numerator, denominator) + 0.0
    )
