"""Running totals and row numbers over groups that may be too large for one task.

A window function sorts each group in a single task. Here one shuffle range-partitions the rows,
each task sums its own partition, and only the subtotals are combined to compute offsets.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<value>` and `total_<value>` for non-null bigint columns.

    The former is the group's cumulative sum including the current row; the latter is the group
    total. `order_by` should leave no ties within a group.
    """

    def add_cumulative_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(value_cols, 0)
        for batch in batches:
            for name in value_cols:
                sums = pc.cumulative_sum_checked(batch[name], totals[name])
                totals[name], batch = sums[-1], batch.append_column(
                    f"_sum_{name}", sums
                )
            yield batch

    sorted_df = _range_partition_and_sort(df, order_by, group_cols)
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"_sum_{name} bigint" for name in value_cols)]
    )
    return _add_range_offsets(
        sorted_df.mapInArrow(add_cumulative_sums, schema),
        df.columns,
        value_cols,
        group_cols,
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in the given order."""
    sorted_df = _range_partition_and_sort(df, order_by, group_cols).selectExpr(
        "*", "1 AS _row", "_place AS _sum__row"
    )
    numbered = _add_range_offsets(sorted_df, df.columns, ["_row"], group_cols)
    return numbered.select(*df.columns, F.col("running__row").alias(output_col))


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column], group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_range` and a `_place` consecutive within it."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


def _add_range_offsets(
    df: DataFrame,
    columns: Sequence[str],
    value_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Convert each per-partition cumulative `_sum_<value>` into per-group running and total sums."""
    # Range boundaries are sampled, so materialize to give all readers the same partitioning.
    materialized = materialize(df, "ranges").withColumn(
        "_piece", F.struct(*group_cols, "_range")
    )
    subtotals = materialized.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in value_cols),
        *(
            F.expr(f"min_by(_sum_{name} - {name}, _place) AS _start_{name}")
            for name in value_cols
        ),
    )
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group_cols))
    preceding_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(name: str) -> Column:
        return F.zeroifnull(F.sum(name).over(preceding_window)) - F.col(
            f"_start_{name}"
        )

    offsets = subtotals.select(
        "_piece",
        *(compute_offset(name).alias(f"_offset_{name}") for name in value_cols),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )
    return materialized.join(materialize(offsets, "offsets"), "_piece").selectExpr(
        *columns,
        *(f"_sum_{name} + _offset_{name} AS running_{name}" for name in value_cols),
        *(f"total_{name}" for name in value_cols),
    )
