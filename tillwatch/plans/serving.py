"""Publish the key-value, document and graph stores, and serve queries using only those stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import TOTAL_TYPE, money_sum
from tillwatch.functions.parsing import AMOUNT_TYPE
from tillwatch.operators.components import connected_components
from tillwatch.plans.documents.collection import (
    PAGES,
    DocumentCollection,
    explode_purchases,
)
from tillwatch.plans.documents.insights import compute_category_totals, device_count
from tillwatch.plans.graph.exposure import count_shared_devices
from tillwatch.plans.graph.model import CUSTOMER_NODE, EDGES, NODES, DeviceGraph
from tillwatch.plans.graph.networks import COMPONENTS
from tillwatch.plans.keyvalue.profiles import (
    PROFILES,
    store_profiles,
    with_profile_fields,
)
from tillwatch.plans.medallion.silver import Silver, ensure_silver
from tillwatch.session import run_concurrently
from tillwatch.shop import LARGE_PURCHASE_THRESHOLD
from tillwatch.sources.lake import Lake

CATEGORY_TOTALS = "document_category_totals"


def publish_stores(lake: Lake) -> None:
    """Overwrite all serving stores and their derived tables from a single silver snapshot.

    Purchase histories are paginated, so no task has to hold a customer's full history.
    """
    silver = Silver.from_lake(lake)

    def publish_documents() -> None:
        pages = lake.table(PAGES).replace(
            DocumentCollection.from_silver(silver).pages()
        )
        lake.table(CATEGORY_TOTALS).replace(
            compute_category_totals(explode_purchases(pages))
        )

    def publish_graph() -> None:
        graph = DeviceGraph.from_silver(silver).store(lake)
        lake.table(COMPONENTS).replace(
            connected_components(graph.nodes.select("id"), graph.edges)
        )

    publish_tasks = [
        publish_graph,
        publish_documents,
        lambda: store_profiles(lake, silver),
    ]
    run_concurrently(lake.spark, publish_tasks)


def build_customer_overview(lake: Lake) -> DataFrame:
    """Build a per-customer overview for the risk team, reading only the published stores."""
    entries, pages, components, *_ = lake.require(
        PROFILES, PAGES, COMPONENTS, NODES, EDGES
    )
    graph = DeviceGraph.from_lake(lake)
    profiles = with_profile_fields(entries, "country", "last_device").selectExpr(
        "bigint(substring_index(key, ':', -1)) AS customer_id", "country", "last_device"
    )
    purchase_metrics = (
        explode_purchases(pages)
        .groupBy(F.col("_id").alias("customer_id"))
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("purchase.is_fraud").alias("fraud_transactions"),
            device_count().cast("bigint").alias("devices"),
            money_sum(F.col("purchase.amount").cast(AMOUNT_TYPE)).alias("total_amount"),
            (F.max("purchase.amount") > LARGE_PURCHASE_THRESHOLD).alias(
                "has_large_purchase"
            ),
        )
    )
    graph_metrics = (
        graph.customers()
        .select("id", "flagged")
        .join(count_shared_devices(graph).drop("flagged"), "id", "left")
        .join(components, "id")
    )
    return (
        profiles.join(purchase_metrics, "customer_id", "left")
        .join(graph_metrics, F.expr(f"{CUSTOMER_NODE} = id"))
        .drop("id")
        .fillna(0, ["tx_count", "fraud_transactions", "devices", "shared_devices"])
        .fillna(False, ["has_large_purchase"])
        .withColumn("total_amount", F.zeroifnull("total_amount").cast(TOTAL_TYPE))
    )


def serving_stores_job(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the profile, document and graph stores, and return the customer overview."""
    lake = lake or Lake.scratch(spark)
    ensure_silver(lake, data_dir)
    publish_stores(lake)
    return build_customer_overview(lake)
