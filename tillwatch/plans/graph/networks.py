"""Analyze account networks, the connected components of the device graph."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import money_sum_or_zero, percentage, sum_or_zero
from tillwatch.functions.hashing import partition_hash
from tillwatch.operators.components import (
    connected_components,
    count_label_propagation_changes,
)
from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.plans.graph.model import CUSTOMER_NODE, DeviceGraph
from tillwatch.plans.medallion.gold import customer_risk
from tillwatch.plans.medallion.silver import Silver, get_chargeback_ids
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import read_raw

COMPONENTS = "graph_components"
MAX_PROPAGATION_ITERATIONS = 50


def count_components_by_size(components: DataFrame) -> DataFrame:
    """Return the component count and the minimum component id for each component size."""
    return (
        components.where("id = component")
        .groupBy("component_size")
        .agg(
            F.count("*").alias("components"),
            F.min("component").alias("first_component"),
        )
    )


def extract_largest_component(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges of the component with the most nodes, with customer country and flag."""
    largest = components.selectExpr(
        "min(struct(-component_size, component)).component"
    ).first()[0]
    members = components.where(F.col("component") == largest).withColumnRenamed(
        "id", "src"
    )
    return join_dimension(
        edges, members.where("label = 'Customer'"), "src", "inner"
    ).select("src", "dst", "component", "tx_count", "country", "flagged")


def compute_edge_cut(
    components: DataFrame, edges: DataFrame, num_machines: int = 4
) -> DataFrame:
    """Count nodes and cut edges per machine when partitioning by node id or by component.

    A cut edge is attributed to its customer's machine. Both endpoints share a component, so only
    partitioning by id can cut an edge, and detecting that requires no join.
    """

    def assign_machine(key_col: str) -> Column:
        return (partition_hash(key_col) % num_machines).cast("int")

    partition_keys = {"by_hash": "id", "by_component": "component"}
    placements = [
        expr
        for name, key_col in partition_keys.items()
        for expr in (F.lit(name), assign_machine(key_col))
    ]
    node_placements = components.select(
        F.explode(F.create_map(*placements)).alias("strategy", "machine"),
        F.lit(1).alias("node"),
    )
    edge_placements = edges.select(
        F.lit("by_hash").alias("strategy"),
        assign_machine("src").alias("machine"),
        (assign_machine("src") != assign_machine("dst")).alias("is_cut"),
    )
    all_machines = create_literal_df(
        edges.sparkSession,
        [
            (strategy, machine)
            for strategy in partition_keys
            for machine in range(num_machines)
        ],
        "strategy string, machine int",
    )
    total_cut_edges = F.sum("cut_edges").over(Window.partitionBy("strategy"))
    return (
        union_by_name([node_placements, edge_placements, all_machines])
        .groupBy("strategy", "machine")
        .agg(
            F.count("node").alias("node_count"), F.count_if("is_cut").alias("cut_edges")
        )
        .withColumn(
            "cut_pct", percentage(total_cut_edges, edges.agg(F.count("*")).scalar())
        )
    )


def build_fraud_cases(
    silver: Silver, components: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Aggregate size, risk, spend and chargebacks per component.

    Only components with two or more customers, at least one of them flagged, are included.
    """
    chargeback_totals = (
        silver.transactions.join(
            get_chargeback_ids(chargebacks), "transaction_id", "left_semi"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("chargebacks"),
            F.sum("amount").alias("chargeback_amount"),
        )
    )
    customer_metrics = customer_risk(silver).join(
        chargeback_totals, "customer_id", "left"
    )
    return (
        components.join(
            customer_metrics.withColumn("id", F.expr(CUSTOMER_NODE)), "id", "left"
        )
        .groupBy("component")
        .agg(
            F.expr("count_if(label = 'Customer') AS customers"),
            F.expr("count_if(label = 'Device') AS devices"),
            F.expr("count_if(flagged) AS flagged_customers"),
            F.expr("count_if(risk_level = 'high') AS high_risk_customers"),
            sum_or_zero("transaction_count").alias("transaction_count"),
            money_sum_or_zero("total_amount").alias("total_amount"),
            sum_or_zero("chargebacks").alias("chargebacks"),
            money_sum_or_zero("chargeback_amount").alias("chargeback_amount"),
        )
        .where("customers >= 2 AND flagged_customers >= 1")
    )


def graph_components(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group customers and devices into connected components and write the result."""
    graph = DeviceGraph.derive(spark, data_dir, lake)
    components = connected_components(graph.nodes.select("id"), graph.edges)
    return (lake or Lake.scratch(spark)).table(COMPONENTS).replace(components)


def graph_component_sizes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the size distribution of the connected components."""
    graph = DeviceGraph.derive(spark, data_dir, lake)
    return count_components_by_size(
        connected_components(graph.nodes.select("id"), graph.edges)
    )


def graph_label_convergence(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the number of label changes in each iteration of minimum-label propagation."""
    edges = DeviceGraph.derive(spark, data_dir, lake).edges
    return count_label_propagation_changes(edges, MAX_PROPAGATION_ITERATIONS)


def graph_largest_component(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract the largest connected component as a subgraph for investigation."""
    graph = DeviceGraph.derive(spark, data_dir, lake)
    return extract_largest_component(
        connected_components(graph.nodes, graph.edges), graph.edges
    )


def graph_partition_cut(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the edge cut and load of two graph partitioning strategies on four machines."""
    graph = DeviceGraph.derive(spark, data_dir, lake)
    return compute_edge_cut(
        connected_components(graph.nodes.select("id"), graph.edges), graph.edges
    )


def fraud_network_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Combine account networks, customer risk and confirmed chargebacks into one case list."""
    silver = Silver.load(spark, data_dir, lake).materialized()
    graph = DeviceGraph.from_silver(silver)
    components = connected_components(graph.nodes.drop("country"), graph.edges)
    return build_fraud_cases(
        silver, components, read_raw(spark, data_dir, "chargebacks")
    )
