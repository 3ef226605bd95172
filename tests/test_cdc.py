"""Compare change data capture with a reference implementation that applies edits sequentially."""

import random

from tests.support import collect_sorted_rows, write_raw_tables
from tillwatch.operators.changes import get_current_rows
from tillwatch.plans.cdc.customer_table import (
    CUSTOMERS,
    REBUILD_CHECK,
    apply_edits,
    capture_changes,
    cdc_rebuild_from_log,
)
from tillwatch.plans.cdc.edits import ATTRIBUTES, KEY, compute_net_changes
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import SCHEMAS

NUM_COMMITS = 4


def random_edits() -> list[tuple]:
    rng = random.Random(5)
    operations = ["insert", "insert", "update", "update", "update", "delete", "other"]
    return [
        (edit_id, rng.randrange(NUM_COMMITS), rng.choice(operations), rng.randrange(60))
        + tuple(rng.choice(["a", "b", None]) for _ in ATTRIBUTES)
        for edit_id in range(900)
    ]


def expected_snapshot(edits: list[tuple], as_of_version: int) -> list[tuple]:
    snapshot = {}
    for _, version, operation, customer_id, *values in sorted(
        edits, key=lambda edit: (edit[1], edit[0])
    ):
        if version > as_of_version:
            break
        if operation == "insert":
            snapshot.setdefault(customer_id, values)
        elif operation == "delete":
            snapshot.pop(customer_id, None)
        elif operation == "update" and customer_id in snapshot:
            snapshot[customer_id] = [
                new or old for new, old in zip(values, snapshot[customer_id])
            ]
    return [(customer_id, *snapshot[customer_id]) for customer_id in sorted(snapshot)]


def test_incremental_and_replayed_edits_produce_expected_snapshots_and_change_log(
    spark, lake
):
    edits = random_edits()
    edits_df = create_literal_df(spark, edits + edits[:100], SCHEMAS["customer_edits"])
    apply_edits(lake, edits_df.where("commit_version < 2"))
    capture_changes(lake)
    for _ in range(2):
        apply_edits(lake, edits_df)
        change_log_df = capture_changes(lake)

    table = lake.table(CUSTOMERS)
    assert table.version_numbers() == list(range(NUM_COMMITS))
    for version in range(NUM_COMMITS):
        assert collect_sorted_rows(table.read(version)) == expected_snapshot(
            edits, version
        )
    assert collect_sorted_rows(change_log_df) == collect_sorted_rows(
        compute_net_changes(edits_df)
    )
    assert collect_sorted_rows(
        get_current_rows(change_log_df, KEY).select(KEY, *ATTRIBUTES)
    ) == expected_snapshot(edits, NUM_COMMITS)


def test_rebuild_check_counts_rows_with_unlogged_changes(spark, lake, tmp_path):
    edits = [(i, 0, "insert", i, "AR", "new", None) for i in range(3)]
    raw_dir = write_raw_tables(tmp_path / "raw", customer_edits=edits)
    cdc_rebuild_from_log(spark, raw_dir, lake)
    assert collect_sorted_rows(lake.table(REBUILD_CHECK).read()) == [(0, 0)]

    table = lake.table(CUSTOMERS)
    updated_df = table.read().where(f"{KEY} = 0").fillna("someone@mail.invalid")
    table.change(
        [KEY], updated_df, table.read().where(f"{KEY} = 1"), notes=table.version().notes
    )
    cdc_rebuild_from_log(spark, raw_dir, lake)
    assert collect_sorted_rows(lake.table(REBUILD_CHECK).read()) == [(2, 1)]
