"""Row-level merges into stored tables. Each call commits one version and returns the table.

Only changed rows are written. The target is first filtered to the source keys, so as long as
Spark can broadcast those keys, the table is scanned but never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension
from tillwatch.sources.lake import Table


def upsert(table: Table, source: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Insert rows with a new key, and replace existing rows whose `sequence_col` is strictly lower.

    The source must have one row per key. The merge is idempotent.
    """
    source_versions = source.select(
        F.col(key).alias("_key"), F.col(sequence_col).alias("_stamp")
    )
    same_key = F.col(key) == F.col("_key")
    is_older = F.col(sequence_col) < F.col("_stamp")
    up_to_date = table.read().join(
        source_versions, same_key & ~is_older.eqNullSafe(True), "left_semi"
    )
    return table.change([key], source.join(up_to_date, key, "left_anti"))


def insert_if_absent(
    table: Table, source: DataFrame, keys: Sequence[str], notes: dict | None = None
) -> DataFrame:
    """Append the source rows whose keys are not yet in the table, using null-safe equality."""
    if table.exists():
        key = F.struct(*keys).alias("_key")
        existing = join_dimension(
            table.read().select(key), source.select(key).distinct(), "_key", "left_semi"
        )
        source = join_dimension(
            source.select("*", key), existing.distinct(), "_key", "left_anti"
        ).drop("_key")
    return table.append(source, "insert", notes)


def sync_rows(
    table: Table,
    existing: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    audit_cols: Mapping[str, Column],
    notes: dict | None = None,
) -> DataFrame:
    """Sync `existing`, a subset of the table, to match `desired`, which has one row per key.

    New and changed rows are written with `audit_cols` added. Unchanged rows keep their audit
    values, and rows of `existing` whose keys are missing from `desired` are deleted.
    """
    upserts = desired.subtract(existing.select(desired.columns)).withColumns(
        dict(audit_cols)
    )
    deleted_keys = existing.select(*keys).subtract(desired.select(*keys))
    return table.change(keys, upserts, deleted_keys, notes=notes)
