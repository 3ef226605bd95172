"""Maintain the application's versioned customer table and capture its changes in a change log."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.changes import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    get_current_rows,
    count_row_differences,
    diff_snapshots,
    build_state_history,
)
from tillwatch.operators.joins import union_by_name
from tillwatch.plans.cdc.edits import (
    ATTRIBUTES,
    KEY,
    compute_changes_since,
    compute_net_changes,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw
from tillwatch.streaming.tables import StreamTable, Topic

log = logging.getLogger(__name__)

CUSTOMERS = "cdc_customers"
CHANGE_LOG = "cdc_change_log"
REBUILD_CHECK = "cdc_rebuild_check"

_CHANGE_SCHEMA = (
    "commit_version bigint, change_type string, customer_id bigint, "
    "country string, segment string, email string"
)


def get_change_topic(lake: Lake) -> Topic:
    """Return the customer table's change topic, with one batch per commit that changed it."""
    return Topic(lake, "cdc_customer_changes", _CHANGE_SCHEMA)


def apply_edits(lake: Lake, edits: DataFrame) -> DataFrame:
    """Commit a table version for each commit in `edits` that has not been applied yet.

    Change events are published before the corresponding version is committed, so an interrupted
    call is safe to retry. Returns the table.
    """
    table = lake.table(CUSTOMERS)
    topic = get_change_topic(lake)
    if table.exists():
        current = table.read()
        applied_version = table.last_note("commit_version")
        changes = compute_changes_since(current, applied_version, edits)
        edits = edits.where(F.col("commit_version") > applied_version)
    else:
        current = edits.select(KEY, *ATTRIBUTES).limit(0)
        changes = compute_net_changes(edits)

    topic.publish_all(changes, "commit_version")
    for (version,) in sorted(edits.select("commit_version").distinct().collect()):
        events = topic.read(version)
        change_type = F.col("change_type")
        notes = {"commit_version": version}
        upserts = events.where(change_type.isin(INSERT, POSTIMAGE)).select(
            KEY, *ATTRIBUTES
        )
        if table.exists():
            current = table.change(
                [KEY], upserts, events.where(change_type == DELETE), notes=notes
            )
        else:
            current = table.append(upserts, "merge", notes)
    return current


def capture_changes(lake: Lake) -> DataFrame:
    """Stream new change events into the change log and return the log."""
    change_log = StreamTable(lake, CHANGE_LOG, get_change_topic(lake).stream())
    change_log.catch_up()
    return change_log.read()


def summarize_versions(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Return event counts by type and the resulting row count for each commit, including no-ops."""
    versions = edits.select("commit_version").distinct()
    counts = (
        F.count_if(F.col("change_type") == change_type).alias(f"{change_type}s")
        for change_type in (INSERT, PREIMAGE, POSTIMAGE, DELETE)
    )
    net_inserts = F.sum(F.col("inserts") - F.col("deletes"))
    return (
        union_by_name([changes, versions])
        .groupBy("commit_version")
        .agg(*counts)
        .withColumn("table_rows", net_inserts.over(Window.orderBy("commit_version")))
    )


def cdc_apply_edits(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the application's inserts, updates and deletes to a versioned customer table."""
    return apply_edits(
        lake or Lake.scratch(spark), read_raw(spark, data_dir, "customer_edits")
    )


def cdc_change_feed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream every row-level change of the customer table into the change log."""
    lake = lake or Lake.scratch(spark)
    cdc_apply_edits(spark, data_dir, lake)
    capture_changes(lake)
    return capture_changes(lake)


def cdc_rebuild_from_log(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the customer table from the change log alone.

    Counts of rows found only in the rebuilt or the actual table are written to `cdc_rebuild_check`.
    """
    lake = lake or Lake.scratch(spark)
    actual = cdc_apply_edits(spark, data_dir, lake)
    rebuilt = get_current_rows(capture_changes(lake), KEY)
    differences = count_row_differences(rebuilt.select(*actual.columns), actual)
    report = lake.table(REBUILD_CHECK).replace(
        differences.toDF("only_rebuilt", "only_in_table")
    )
    log.info("Rebuilt the customer table from its log: %s", report.first().asDict())
    return rebuilt.selectExpr(
        KEY,
        *ATTRIBUTES,
        "commit_version AS last_version",
        "change_type AS last_change_type",
    )


def cdc_changes_since_first_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Diff the customer table against its first version to resync a replica that missed the feed."""
    lake = lake or Lake.scratch(spark)
    current = cdc_apply_edits(spark, data_dir, lake)
    table = lake.table(CUSTOMERS)
    return diff_snapshots(table.read(0) if table.exists() else current, current, KEY)


def cdc_changes_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commit's changes to the customer table and the resulting row count."""
    edits = read_raw(spark, data_dir, "customer_edits")
    return summarize_versions(compute_net_changes(edits), edits)


def cdc_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full state history of each customer, including deleted customers."""
    return build_state_history(
        compute_net_changes(read_raw(spark, data_dir, "customer_edits")), KEY
    )
