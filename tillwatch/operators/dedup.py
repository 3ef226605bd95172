"""Deduplicate rows by key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle. Each
task deduplicates locally first, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_cols`, treating nulls as lowest.

    The remaining columns break ties in schema order, so the result is deterministic regardless of
    input row order or duplicates.
    """
    return _first_per_key(df, keys, order_cols, F.desc)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key; the ascending counterpart of `latest_per_key`."""
    return _first_per_key(df, keys, order_cols, F.asc)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `count`."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def _first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    key_window = Window.partitionBy(*keys).orderBy(
        *map(direction, (*order_cols, *tiebreak_cols))
    )
    return (
        df.withColumn("_rank", F.row_number().over(key_window))
        .where("_rank = 1")
        .drop("_rank")
    )
