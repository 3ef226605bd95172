"""Monetary aggregates and division helpers with explicit rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(18,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, returning null for empty or all-null input."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 for empty or all-null input."""
    return sum_or_zero(amount).cast(TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def divide_and_round(
    numerator: Column, denominator: Column, decimal_type: str
) -> Column:
    """Divide counts or amounts and round half up to the scale of `decimal_type`.

    Uses decimal division because floating-point error can round exact ties in either direction.
    """
    quotient = F.try_divide(numerator.cast(TOTAL_TYPE), denominator.cast(TOTAL_TYPE))
    return quotient.cast(decimal_type)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)
