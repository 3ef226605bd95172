"""Tests for the generic operators, checked against brute-force results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import records, collect_sorted_rows
from tillwatch.operators import components
from tillwatch.operators.changes import count_row_differences, diff_snapshots
from tillwatch.operators.dedup import earliest_per_key, latest_per_key
from tillwatch.operators.histogram import compute_histograms
from tillwatch.operators.ordering import with_row_number, with_running_totals
from tillwatch.operators.ring import HashRing, with_ring_nodes
from tillwatch.sources.literals import create_literal_df

# Spread a few hundred rows over several partitions, each with several Arrow batches.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def test_dedup_orders_nulls_lowest_and_breaks_ties_on_other_columns(spark):
    rows = [
        (1, None, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 2, None),
        (None, 1, "x"),
        (None, 1, "x"),
    ]
    df = create_literal_df(spark, rows, "key int, stamp int, name string")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["stamp"])) == [
        (None, 1, "x"),
        (1, 2, "b"),
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["key"], ["stamp"])) == [
        (None, 1, "x"),
        (1, None, "z"),
    ]


def test_running_totals_and_row_numbers_continue_across_partitions(spark, settings):
    settings(SMALL_PARTITION_CONF)
    rng = random.Random(1)
    names = ["large"] * 6 + ["small", "tiny", None]
    rows = [
        (rng.choice(names), position, rng.randint(-5, 5)) for position in range(900)
    ]
    df = create_literal_df(spark, rows, "name string, place int, value bigint")

    expected = {}
    for name in set(names):
        group = [row for row in reversed(rows) if row[0] == name]
        running_totals = list(itertools.accumulate(row[2] for row in group))
        for row_number, (row, running_total) in enumerate(
            zip(group, running_totals), start=1
        ):
            expected[row[1]] = (running_total, running_totals[-1], row_number)
    totals_df = with_running_totals(df, ["value"], [F.desc("place")], ["name"])
    numbered_df = with_row_number(totals_df, "number", [F.desc("place")], ["name"])
    assert {row[1]: row[3:] for row in collect_sorted_rows(numbered_df)} == expected


def test_histograms_keep_empty_bins_and_include_upper_bound(spark):
    df = create_literal_df(
        spark, [("a", x) for x in (0.0, 0.25, 1.0, None)], "name string, x double"
    )
    bins_df = compute_histograms(df, "name", "x", {"a": (0, 1), "unseen": (3, 3)}, 4)
    assert [row[-1] for row in collect_sorted_rows(bins_df)] == [1, 1, 0, 1, 0, 0, 0, 0]


def test_hash_ring_assigns_key_to_next_node(spark):
    rings = {"sparse": HashRing(3, 1), "dense": HashRing(4, 20)}
    boundaries = [
        token + offset
        for ring in rings.values()
        for token, _ in ring.points()
        for offset in (-1, 0)
    ]
    keys_df = create_literal_df(
        spark, [(token,) for token in [0, 2**32 - 1, *boundaries]], "at bigint"
    )
    assignments = records(with_ring_nodes(keys_df, "at", rings))

    assert len(assignments) == len(boundaries) + 2
    for row, (name, ring) in itertools.product(assignments, rings.items()):
        successors = [point for point in ring.points() if point[0] > row["at"]]
        assert row[name] == min(successors or ring.points())[1]


def _chain_edges() -> list[tuple[int, int]]:
    return [(node, node + 1) for node in range(1500)]


def _star_edges() -> list[tuple[int, int]]:
    return [(7, node) for node in range(500)] + [
        (node, 900) for node in range(600, 800)
    ]


def _random_edges() -> list[tuple[int, int]]:
    rng = random.Random(2)
    return [(rng.randrange(1500), rng.randrange(1500)) for _ in range(700)]


@pytest.mark.parametrize("shape", [_chain_edges, _star_edges, _random_edges, list])
def test_connected_components_match_brute_force(spark, settings, monkeypatch, shape):
    settings(SMALL_PARTITION_CONF)
    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 100)
    node_ids = [str(node) for node in range(1510)]
    edges = [(str(src), str(dst)) for src, dst in shape()]

    component_by_node = {node: {node} for node in node_ids}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    nodes_df = create_literal_df(spark, [(node,) for node in node_ids], "id string")
    edges_df = create_literal_df(spark, edges, "src string, dst string")
    expected = sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )
    assert (
        collect_sorted_rows(components.connected_components(nodes_df, edges_df))
        == expected
    )


def test_label_propagation_stops_at_max_iterations(spark):
    edges_df = create_literal_df(
        spark, itertools.pairwise("abcdef"), "src string, dst string"
    )
    assert collect_sorted_rows(
        components.count_label_propagation_changes(edges_df, 3)
    ) == [(1, 5), (2, 4), (3, 3)]


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df = create_literal_df(
        spark, [(1, None), (2, None), (3, "same")], "id int, name string"
    )
    new_df = create_literal_df(
        spark, [(2, "set"), (3, "same"), (4, None)], "id int, name string"
    )
    assert collect_sorted_rows(diff_snapshots(old_df, new_df, "id")) == [
        ("delete", 1, None),
        ("insert", 4, None),
        ("update_postimage", 2, "set"),
        ("update_preimage", 2, None),
    ]


def test_row_difference_counts_include_duplicates(spark):
    left_df = create_literal_df(spark, [(1,), (1,), (1,), (None,)], "id int")
    right_df = create_literal_df(spark, [(1,), (None,), (2,)], "id int")
    assert collect_sorted_rows(count_row_differences(left_df, right_df)) == [(2, 1)]
