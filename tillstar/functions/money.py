"""Monetary sums and ratios. Amounts stay decimal until division, so totals are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.rows import as_column
from tillstar.schema import MONEY, MONEY_TOTAL

MINOR_UNITS_PER_UNIT = 10**MONEY.scale


def as_total(amount: Column | str) -> Column:
    """Cast a summed amount to `MONEY_TOTAL`, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return as_total(F.sum(amount))


def to_minor_units(amount: Column | str) -> Column:
    """Convert an amount to minor units for fast, exact integer arithmetic."""
    return (as_column(amount) * F.lit(MINOR_UNITS_PER_UNIT).cast("long")).cast("long")


def from_minor_units(minor_units: Column | str) -> Column:
    """Convert minor units back to a decimal amount."""
    return (as_column(minor_units).cast("decimal(20,0)") / MINOR_UNITS_PER_UNIT).cast(
        MONEY
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def divide_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient for dashboard display, or 0 if the divisor is 0 or either operand is null."""
    return F.coalesce(safe_divide(dividend, divisor), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0.

    Rounds half away from zero to two decimal places. Decimal division already rounds its result, so integer
    division is used to avoid double rounding.
    """
    part, whole = as_column(part), as_column(whole)
    rounding_offset = F.when(part < 0, -F.abs(whole)).otherwise(F.abs(whole))
    return F.when(
        whole != 0, integer_divide(part * 20_000 + rounding_offset, whole * 2) / 100
    )
