"""Compute net changes to the customer table from a log of insert, update and delete statements.

The statements are not replayed one by one. A commit's effect on a customer is determined by its
last delete, the first insert after that, and the last update of each column. Those are aggregates,
so a customer with any number of edits is reduced to one row per commit before sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.changes import build_change_events
from tillwatch.operators.joins import join_dimension

KEY = "customer_id"
ATTRIBUTES = ("country", "segment", "email")
CHANGE_COLUMNS = ("commit_version", "change_type", KEY, *ATTRIBUTES)


def compute_net_changes(edits: DataFrame) -> DataFrame:
    """Return the change events of each commit, starting from an empty table.

    Inserts of existing customers and updates or deletes of missing ones are ignored. In an update,
    null leaves a column unchanged. Edits that cancel out within a commit produce no event.
    """
    customer_window = Window.partitionBy(KEY).orderBy("commit_version")
    # Each delete starts a new generation (`life`) of the customer, which inherits no earlier state.
    generation_window = Window.partitionBy(KEY, "life").orderBy("commit_version")
    cumulative_edits = (
        _collapse_edits_per_commit(edits)
        .withColumn("life", F.count("deleted_at").over(customer_window))
        .select(
            KEY,
            "commit_version",
            F.min("inserted").over(generation_window).alias("inserted"),
            *(F.max(name).over(generation_window).alias(name) for name in ATTRIBUTES),
        )
    )
    latest_values = ", ".join(
        f"if({name}.at > inserted.at, {name}.value, inserted.{name}) AS {name}"
        for name in ATTRIBUTES
    )
    states = cumulative_edits.selectExpr(
        "commit_version",
        KEY,
        f"if(inserted IS NULL, NULL, struct({latest_values})) AS after",
    )
    transitions = states.withColumn("before", F.lag("after").over(customer_window))
    return build_change_events(transitions).select(*CHANGE_COLUMNS)


def compute_changes_since(
    snapshot: DataFrame, version: int, edits: DataFrame
) -> DataFrame:
    """Return the change events of commits after `version`, given the snapshot at that version."""
    is_later = F.col("commit_version") > version
    edited_keys = edits.where(is_later).select(KEY).distinct()
    seed_inserts = snapshot.join(edited_keys, KEY, "left_semi").selectExpr(
        "0L AS edit_id",
        f"{version}L AS commit_version",
        "'insert' AS edit_type",
        KEY,
        *ATTRIBUTES,
    )
    return compute_net_changes(seed_inserts.unionByName(edits.where(is_later))).where(
        is_later
    )


def _collapse_edits_per_commit(edits: DataFrame) -> DataFrame:
    """Reduce edits per customer and commit to the last delete and subsequent insert and updates."""
    keyed_edits = edits.selectExpr(
        "*",
        f"struct({KEY}, commit_version) AS target",
        "struct(commit_version, edit_id) AS at",
    )
    last_deletes = (
        keyed_edits.where("edit_type = 'delete'")
        .groupBy("target")
        .agg(F.max("edit_id").alias("deleted_at"))
    )
    last_updates = (
        f"max(struct(at, {name} AS value)) "
        f"FILTER (WHERE edit_type = 'update' AND {name} IS NOT NULL) AS {name}"
        for name in ATTRIBUTES
    )
    first_insert = (
        f"min(struct(at, {', '.join(ATTRIBUTES)})) FILTER (WHERE edit_type = 'insert')"
    )
    return (
        join_dimension(keyed_edits, last_deletes, "target")
        .where("deleted_at IS NULL OR edit_id >= deleted_at")
        .groupBy(KEY, "commit_version")
        .agg(
            F.max("deleted_at").alias("deleted_at"),
            F.expr(first_insert).alias("inserted"),
            *map(F.expr, last_updates),
        )
    )
