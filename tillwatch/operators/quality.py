"""Data quality rules, evaluated in order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "quality_reason"


class DataQualityError(RuntimeError):
    """Raised when stored data fails a check that downstream jobs rely on."""


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule whose SQL condition is false or null; null if all pass."""
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in rules.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def accepted(classified: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return classified.where(F.col(REASON).isNull()).drop(REASON)


def rejected(classified: DataFrame) -> DataFrame:
    """Return the rows that fail a rule, with the rejection reason."""
    return classified.where(F.col(REASON).isNotNull())
