"""Connected components of undirected graphs, given as `src`, `dst` edges between string IDs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.operators.kernels import coalesce_batches, find_component_roots
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import materialize, materialize_with_count

EDGES_PER_BLOCK = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` (the smallest `id` in the component) and `component_size` to each node.

    Uses iterative graph contraction. Each task finds the components of its local edges and labels
    each with one member, its root. When a node gets different roots in different tasks, edges
    between those roots form the next, smaller graph. Roots are chosen by hash, so even a long chain
    needs only a logarithmic number of iterations. No step requires all of a node's edges in a
    single partition.
    """
    levels: list[DataFrame] = []
    current_edges, edges_remaining = edges, True
    while edges_remaining:
        memberships = materialize(_find_local_components(current_edges), "memberships")
        parents = memberships.groupBy("id").agg(
            F.min(F.struct(F.xxhash64("root"), "root"))["root"].alias("parent")
        )
        levels.append(parents)
        root_conflicts = join_dimension(memberships, parents, "id").where(
            "root != parent"
        )
        current_edges, edges_remaining = materialize_with_count(
            root_conflicts.selectExpr("root AS src", "parent AS dst").distinct(),
            "links",
        )

    roots = levels.pop()
    for level in reversed(levels):
        ancestors = roots.selectExpr("id AS parent", "parent AS ancestor")
        roots = join_dimension(level, ancestors, "parent").selectExpr(
            "id", "nvl(ancestor, parent) AS parent"
        )
    nodes_with_roots = materialize(
        nodes.join(roots, "id", "left").withColumn(
            "parent", F.coalesce("parent", "id")
        ),
        "rooted",
    )
    components = nodes_with_roots.groupBy("parent").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return join_dimension(nodes_with_roots, components, "parent").select(
        *nodes.columns, "component", "component_size"
    )


def count_label_propagation_changes(edges: DataFrame, max_iterations: int) -> DataFrame:
    """Count the nodes whose label changes in each iteration of min-label propagation.

    Each node starts with its own ID and then takes the smallest label in its neighbourhood. The
    last row is the first iteration with no changes, or `max_iterations`.

    Edges are materialized once, in both directions. Each iteration reads them and one current label
    per node, and only nodes that changed in the previous iteration propagate their labels.
    """
    bidirectional_expr = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    bidirectional_edges = materialize(edges.selectExpr(bidirectional_expr), "links")
    candidates = bidirectional_edges.selectExpr(
        "dst AS id", "dst AS held", "src AS offered"
    )
    change_counts = []
    for iteration in range(1, max_iterations + 1):
        observation = Observation()
        labels = materialize(
            candidates.groupBy("id")
            .agg(F.min("held").alias("held"), F.min("offered").alias("offered"))
            .selectExpr(
                "id", "least(held, offered) AS label", "offered < held AS changed"
            )
            .observe(observation, F.count_if("changed").alias("changed")),
            "labels",
        )
        change_counts.append((iteration, observation.get["changed"]))
        if not observation.get["changed"]:
            break
        changed_labels = labels.where("changed").selectExpr(
            "id AS src", "label AS offered"
        )
        messages = join_dimension(
            bidirectional_edges, changed_labels, "src", "inner"
        ).selectExpr("dst AS id", "offered")
        candidates = union_by_name([labels.selectExpr("id", "label AS held"), messages])
    return create_literal_df(
        edges.sparkSession, change_counts, "iteration int, changed_nodes bigint"
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Find components within each block of edges, returning one `id`, `root` row per block node."""

    def find_block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, EDGES_PER_BLOCK):
            endpoints = pa.chunked_array(block["src"].chunks + block["dst"].chunks)
            encoded = (
                endpoints.cast(pa.large_string()).combine_chunks().dictionary_encode()
            )
            codes = encoded.indices.to_numpy()
            hashes = np.empty(len(encoded.dictionary), np.int64)
            hashes[codes] = np.concatenate([block["src_hash"], block["dst_hash"]])
            hash_order = np.argsort(hashes)
            ids = encoded.dictionary.take(hash_order)
            roots = find_component_roots(
                np.argsort(hash_order)[codes].reshape(2, -1), len(ids)
            )
            yield pa.record_batch({"id": ids, "root": ids.take(roots)})

    # Rebalancing co-locates a node's edges when they fit in one task and splits them otherwise.
    return (
        edges.select("src", "dst")
        .hint("rebalance", F.col("src"))
        .selectExpr(
            "src", "dst", "xxhash64(src) AS src_hash", "xxhash64(dst) AS dst_hash"
        )
        .mapInArrow(find_block_roots, "id string, root string")
    )
