"""Change data capture (CDC): diff keyed table snapshots and rebuild state from a change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import sum_or_zero
from tillwatch.operators.dedup import latest_per_key

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def build_change_events(transitions: DataFrame) -> DataFrame:
    """Convert `before` and `after` structs (null if the row is absent) into change events.

    Each event has a `change_type`, the remaining input columns and the fields of one struct.
    Updates emit a preimage and a postimage; unchanged rows emit nothing.
    """
    before, after = F.col("before"), F.col("after")

    def build_event(change_type: str, image: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), image.alias("image"))

    events = (
        F.when(before.isNull(), F.array(build_event(INSERT, after)))
        .when(after.isNull(), F.array(build_event(DELETE, before)))
        .otherwise(
            F.array(build_event(PREIMAGE, before), build_event(POSTIMAGE, after))
        )
    )
    passthrough_cols = [
        name for name in transitions.columns if name not in ("before", "after")
    ]
    return (
        transitions.where(~before.eqNullSafe(after))
        .select(*passthrough_cols, F.inline(events))
        .select("change_type", *passthrough_cols, "image.*")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the change events between two snapshots of a table."""
    value_struct = F.struct(*(name for name in new_df.columns if name != key))
    before = old_df.select(key, value_struct.alias("before"))
    after = new_df.select(key, value_struct.alias("after"))
    return build_change_events(before.join(after, key, "full"))


def get_current_rows(change_log: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key by `commit_version`, excluding deleted keys."""
    changes = change_log.where(F.col("change_type") != PREIMAGE)
    return latest_per_key(changes, [key], ["commit_version"]).where(
        F.col("change_type") != DELETE
    )


def build_state_history(change_log: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history: each key's states, numbered from 1, with their version ranges.

    The log contains net changes, so each key's window has at most one row per commit.
    """
    key_window = Window.partitionBy(key).orderBy("commit_version")
    is_upsert = F.col("change_type") != DELETE
    value_cols = [
        name for name in change_log.columns if name not in (key, "commit_version")
    ]
    return (
        change_log.where(F.col("change_type") != PREIMAGE)
        .select(
            key,
            F.col("commit_version").alias("from_version"),
            F.lead("commit_version").over(key_window).alias("to_version"),
            F.count_if(is_upsert).over(key_window).cast("int").alias("state_number"),
            *value_cols,
        )
        .where(is_upsert)
        .drop("change_type")
    )


def count_row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the `only_left` and `only_right` row counts, including duplicates."""
    signed = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    net_counts = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_surplus"))
    return net_counts.agg(
        sum_or_zero(F.greatest("_surplus", F.lit(0))).alias("only_left"),
        sum_or_zero(F.greatest(-F.col("_surplus"), F.lit(0))).alias("only_right"),
    )
