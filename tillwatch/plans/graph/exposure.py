"""Find customers who are linked to flagged customers through shared devices.

Paths are never enumerated: a device with a million users would produce a trillion. Instead, each
edge has a boolean flag, and each hop checks whether another edge of the same node is flagged.
This takes only one count per node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension
from tillwatch.plans.graph.model import DeviceGraph
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize


def count_shared_devices(graph: DeviceGraph) -> DataFrame:
    """Count the devices each customer shares with another, flagged customer, omitting zeros."""
    return (
        _edges_near_flagged(graph)
        .where("shared_with_flagged")
        .groupBy(F.col("src").alias("id"), "flagged")
        .agg(F.count("*").alias("shared_devices"))
    )


def compute_two_hop_exposure(graph: DeviceGraph) -> DataFrame:
    """Return customers who share a device with another, flagged customer, with flag rates.

    `exposed_rate` is the flag rate among these customers; `base_rate` is the overall flag rate.
    """
    exposed = count_shared_devices(graph)
    flag_rate = F.avg(F.col("flagged").cast("int"))
    return exposed.withColumns(
        {
            "exposed_rate": exposed.agg(flag_rate).scalar(),
            "base_rate": graph.customers().agg(flag_rate).scalar(),
        }
    )


def compute_four_hop_reach(graph: DeviceGraph) -> DataFrame:
    """Return customers reachable via flagged customer -> device -> intermediary -> another device.

    A path cannot immediately backtrack along an edge, but it may end at its starting node.
    """
    relay_edges = _propagate_flag(
        _edges_near_flagged(graph), "shared_with_flagged", "src", "relays"
    )
    return (
        _propagate_flag(relay_edges, "relays", "dst", "reached")
        .groupBy(F.col("src").alias("id"), "flagged")
        .agg(
            F.bool_or("reached").alias("reached"),
            F.bool_or("shared_with_flagged").alias("also_two_hop"),
        )
        .where("reached")
        .drop("reached")
    )


def graph_two_hop_exposure(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find customers who share a device with a flagged customer, and compare flag rates."""
    return compute_two_hop_exposure(DeviceGraph.derive(spark, data_dir, lake))


def graph_four_hop_reach(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find customers linked to a flagged one through an intermediary and two different devices."""
    return compute_four_hop_reach(DeviceGraph.derive(spark, data_dir, lake))


def _edges_near_flagged(graph: DeviceGraph) -> DataFrame:
    flagged = graph.customers().where("flagged").selectExpr("id AS src", "flagged")
    edges = join_dimension(graph.edges.select("src", "dst"), flagged, "src").fillna(
        False, ["flagged"]
    )
    return _propagate_flag(edges, "flagged", "dst", "shared_with_flagged")


def _propagate_flag(
    edges: DataFrame, flag_col: str, node_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, true if another edge with the same `node_col` has `flag_col` set."""
    materialized = materialize(edges, "marked-edges")
    flag_counts = (
        materialized.where(flag_col).groupBy(node_col).agg(F.count("*").alias("marks"))
    )
    return join_dimension(materialized, flag_counts, node_col).selectExpr(
        *materialized.columns, f"nvl(marks, 0) > int({flag_col}) AS {output_col}"
    )
