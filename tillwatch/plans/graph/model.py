"""Build the customer-device property graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.plans.medallion.silver import Silver
from tillwatch.session import run_concurrently
from tillwatch.shop import MIN_ALERTS_TO_FLAG
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize

NODES = "graph_nodes"
EDGES = "graph_edges"

CUSTOMER_NODE = "'c:' || customer_id"
DEVICE_NODE = "'d:' || device_id"


@dataclass(frozen=True)
class DeviceGraph:
    """A bipartite graph of customers and the devices they used for purchases.

    A node has `id`, `label`, `country` and `flagged`. An edge has `src` (the customer), `dst` (the
    device), `tx_count` and `rel`.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_silver(cls, silver: Silver) -> DeviceGraph:
        """Link each customer to the devices they used, in one pass over the transactions.

        A purchase with a null device creates no edge, but its alert still counts towards `flagged`.
        """
        usage = materialize(
            silver.transactions.groupBy("customer_id", "device_id").agg(
                F.count("*").alias("tx_count"), F.sum("is_fraud").alias("alerts")
            ),
            "device-usage",
        )
        edges = usage.where("device_id IS NOT NULL").selectExpr(
            f"{CUSTOMER_NODE} AS src",
            f"{DEVICE_NODE} AS dst",
            "tx_count",
            "'USES' AS rel",
        )
        alert_counts = usage.groupBy("customer_id").agg(F.sum("alerts").alias("alerts"))
        customers = silver.customers.join(
            alert_counts, "customer_id", "left"
        ).selectExpr(
            f"{CUSTOMER_NODE} AS id",
            "'Customer' AS label",
            "country",
            f"nvl(alerts, 0) >= {MIN_ALERTS_TO_FLAG} AS flagged",
        )
        devices = edges.selectExpr(
            "dst AS id",
            "'Device' AS label",
            "string(NULL) AS country",
            "false AS flagged",
        )
        return cls(customers.unionByName(devices.distinct()), edges)

    @classmethod
    def derive(
        cls, spark: SparkSession, data_dir: str, lake: Lake | None
    ) -> DeviceGraph:
        """Build the graph from the lake's silver tables, falling back to the raw tables."""
        return cls.from_silver(Silver.load(spark, data_dir, lake))

    @classmethod
    def from_lake(cls, lake: Lake) -> DeviceGraph:
        """Read the stored node and edge tables."""
        return cls(*lake.require(NODES, EDGES))

    def store(self, lake: Lake) -> DeviceGraph:
        """Overwrite the node and edge tables, and return the stored graph."""
        writes = [
            lambda: lake.table(NODES).replace(self.nodes),
            lambda: lake.table(EDGES).replace(self.edges),
        ]
        return DeviceGraph(*run_concurrently(lake.spark, writes))

    def customers(self) -> DataFrame:
        """Return the customer nodes."""
        return self.nodes.where("label = 'Customer'")

    def degrees(self) -> DataFrame:
        """Return `id`, `label`, `degree` and `tx_count` for each node with at least one edge."""
        endpoints = self.edges.selectExpr(
            "stack(2, src, 'Customer', dst, 'Device') AS (id, label)", "tx_count"
        )
        return endpoints.groupBy("id", "label").agg(
            F.count("*").alias("degree"), F.sum("tx_count").alias("tx_count")
        )


def device_graph(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the customer-device graph, and return its nodes with their degrees."""
    graph = DeviceGraph.derive(spark, data_dir, lake).store(lake or Lake.scratch(spark))
    nodes_with_degrees = graph.nodes.join(graph.degrees(), ["id", "label"], "left")
    return nodes_with_degrees.fillna(0, ["degree", "tx_count"])


def graph_degree_distribution(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the degree distributions: customers per device and devices per customer."""
    degrees = DeviceGraph.derive(spark, data_dir, lake).degrees()
    return degrees.groupBy("label", "degree").agg(F.count("*").alias("node_count"))
