"""Assign profile keys to storage nodes and measure the rebalancing cost of adding a node."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import percentage
from tillwatch.functions.hashing import partition_hash
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.ring import HashRing, with_ring_nodes
from tillwatch.plans.keyvalue.profiles import profile_key
from tillwatch.plans.medallion.dimensions import CUSTOMERS, get_customer_ids
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import read_raw

CLUSTER = HashRing(nodes=4, vnodes=100)

# Scenarios to compare, as (nodes before, nodes after, virtual nodes per node).
SCALE_OUT_SCENARIOS = ((4, 5, 1), (4, 5, 10), (4, 5, 100), (10, 11, 100))
_SCALE_OUT_COLUMNS = ("nodes_before", "nodes_after", "vnodes")


def assign_keys_to_nodes(keys: DataFrame, ring: HashRing = CLUSTER) -> DataFrame:
    """Return each `key` with its hash, its modulo and hash ring nodes, and their key counts."""
    hashed = _with_key_hash(keys).withColumn(
        "modulo_node", (F.col("key_hash") % ring.nodes).cast("int")
    )
    assignments = with_loads = with_ring_nodes(hashed, "key_hash", {"ring_node": ring})
    for method in ("modulo", "ring"):
        node_col = f"{method}_node"
        node_loads = assignments.groupBy(node_col).agg(
            F.count("*").alias(f"{method}_load")
        )
        with_loads = join_dimension(with_loads, F.broadcast(node_loads), node_col)
    return with_loads


def compute_rebalance_costs(
    keys: DataFrame, scenarios: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Compute each scenario's percentage of keys moved per method and its maximum ring node load.

    All scenarios are evaluated in one pass over the keys.
    """
    rings = {
        f"ring_{num_nodes}_{vnodes}": HashRing(num_nodes, vnodes)
        for *cluster_sizes, vnodes in scenarios
        for num_nodes in cluster_sizes
    }

    def build_move_struct(before: int, after: int, vnodes: int) -> Column:
        old_node_col = f"ring_{before}_{vnodes}"
        new_node_col = f"ring_{after}_{vnodes}"
        return F.expr(
            f"""struct({before} AS nodes_before, {after} AS nodes_after, {vnodes} AS vnodes,
                {new_node_col} AS node, {old_node_col} != {new_node_col} AS ring_moves,
                key_hash % {before} != key_hash % {after} AS modulo_moves)"""
        )

    node_stats = (
        with_ring_nodes(_with_key_hash(keys), "key_hash", rings)
        .select(
            F.inline(F.array(*(build_move_struct(*scenario) for scenario in scenarios)))
        )
        .groupBy(*_SCALE_OUT_COLUMNS, "node")
        .agg(
            F.count("*").alias("load"),
            F.count_if("modulo_moves").alias("modulo_moves"),
            F.count_if("ring_moves").alias("ring_moves"),
        )
    )
    total_keys = F.sum("load")
    costs = node_stats.groupBy(*_SCALE_OUT_COLUMNS).agg(
        total_keys.alias("key_count"),
        percentage(F.sum("modulo_moves"), total_keys).alias("moved_modulo_pct"),
        percentage(F.sum("ring_moves"), total_keys).alias("moved_ring_pct"),
        percentage(F.max("load"), total_keys).alias("max_ring_load_pct"),
    )
    scenarios_df = create_literal_df(
        keys.sparkSession, scenarios, ", ".join(f"{n} int" for n in _SCALE_OUT_COLUMNS)
    )
    return scenarios_df.join(costs, list(_SCALE_OUT_COLUMNS), "left").fillna(
        0, ["key_count"]
    )


def key_placement(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign profile keys to nodes by modulo and by consistent hashing, and report node loads."""
    return assign_keys_to_nodes(_load_profile_keys(spark, data_dir, lake))


def ring_rebalance(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Measure how many profile keys move when a node is added, and the resulting ring balance."""
    return compute_rebalance_costs(
        _load_profile_keys(spark, data_dir, lake), SCALE_OUT_SCENARIOS
    )


def _load_profile_keys(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    if lake and lake.holds(CUSTOMERS):
        return lake.table(CUSTOMERS).read().select(profile_key())
    return get_customer_ids(read_raw(spark, data_dir, "raw_customers")).select(
        profile_key()
    )


def _with_key_hash(keys: DataFrame) -> DataFrame:
    return keys.select("key", partition_hash("key").alias("key_hash"))
