"""Repair the replicas of a key-value store after they have diverged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.dedup import earliest_per_key, latest_per_key
from tillwatch.operators.joins import join_dimension
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw

REPAIRED = "kv_repaired_replicas"
DIVERGENCE = "kv_replica_divergence"


def resolve_last_write_wins(entries: DataFrame) -> DataFrame:
    """Return each key's highest version, breaking ties by lowest replica, then greatest value."""
    latest_per_replica = latest_per_key(
        entries, ["entry_key", "replica_name"], ["entry_version", "entry_value"]
    )
    # Bitwise NOT reverses the version order and, unlike negation, cannot overflow.
    with_sort_key = latest_per_replica.withColumn("age", F.bitwise_not("entry_version"))
    winners = earliest_per_key(with_sort_key, ["entry_key"], ["age", "replica_name"])
    return winners.select("entry_key", "entry_version", "entry_value")


def measure_divergence(entries: DataFrame) -> DataFrame:
    """Return each key's winning write with counts of current, stale and missing replicas."""
    versioned_value = F.struct("entry_version", "entry_value")
    winners = resolve_last_write_wins(entries).select(
        "entry_key", versioned_value.alias("winner")
    )
    replica_counts = (
        join_dimension(entries, winners, "entry_key")
        .groupBy("entry_key", "winner", "replica_name")
        .agg(F.bool_or(versioned_value == F.col("winner")).alias("is_current"))
        .groupBy("entry_key", "winner")
        .agg(F.count("*").alias("holders"), F.count_if("is_current").alias("current"))
    )
    total_replicas = entries.agg(F.count_distinct("replica_name")).scalar()
    return replica_counts.select(
        "entry_key",
        "winner.*",
        F.col("current").cast("int").alias("current_replicas"),
        (F.col("holders") - F.col("current")).cast("int").alias("stale_replicas"),
        (total_replicas - F.col("holders")).cast("int").alias("missing_replicas"),
    )


def repair_replicas(entries: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the repaired entries, with each key's winning write copied to every replica."""
    replica_names = entries.agg(F.collect_set("replica_name")).scalar()
    return winners.withColumn("replicas", replica_names).select(
        "entry_key",
        F.explode("replicas").alias("replica_name"),
        "entry_version",
        "entry_value",
    )


def replica_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile diverged replicas using last-write-wins, and write the repaired state."""
    lake = lake or Lake.scratch(spark)
    entries = read_raw(spark, data_dir, "replica_entries")
    report = lake.table(DIVERGENCE).replace(measure_divergence(entries))
    lake.table(REPAIRED).replace(repair_replicas(entries, report))
    return report
