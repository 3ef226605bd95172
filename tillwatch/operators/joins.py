"""Joins that are robust to key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join to a dimension table that is unique on `join_key`, appending its non-key columns.

    No broadcast hint is set. Spark broadcasts the dimension if it is below the session's
    auto-broadcast threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE)
    splits skewed partitions across tasks.

    AQE can only split a skewed join when both sides come directly from a shuffle, and a dimension
    just grouped by the join key would reuse its existing partitioning. Joining on a computed copy
    of the key forces a separate shuffle.
    """
    lookup = dimension.selectExpr(
        f"* EXCEPT ({join_key})", f"greatest({join_key}, {join_key}) AS _lookup_key"
    )
    return df.join(lookup, F.expr(f"{join_key} = _lookup_key"), how).drop("_lookup_key")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row aggregates that have different columns into a single row."""
    combined = union_by_name(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
