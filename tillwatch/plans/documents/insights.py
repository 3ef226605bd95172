"""Analytics on customer documents, computed by aggregating purchase rows.

No query collects a full purchase history, so customers with very large histories do not skew tasks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.histogram import compute_histograms
from tillwatch.plans.documents.collection import (
    DOCUMENTS,
    DocumentCollection,
    amount_spent,
    history_stats,
    transactions_newest_first,
)
from tillwatch.plans.medallion.reports import PERCENTILE_ACCURACY
from tillwatch.plans.medallion.silver import Silver
from tillwatch.shop import LARGE_PURCHASE_THRESHOLD
from tillwatch.sources.lake import Lake

log = logging.getLogger(__name__)

# Maximum document size in common document stores.
DOCUMENT_LIMIT_BYTES = 16 * 1024 * 1024

SIZES = "document_sizes"
SIZE_HISTOGRAMS = "document_size_histograms"


def device_count() -> Column:
    """Return an aggregate that counts distinct `devices`, treating null as one device."""
    device = F.col("purchase.device_id")
    count = F.count_distinct(device) + F.max(device.isNull().cast("int"))
    return count.cast("int").alias("devices")


def build_previews(collection: DocumentCollection, max_purchases: int = 3) -> DataFrame:
    """Serialize each document to JSON with only its latest purchases; `stats` still covers all."""
    # Filtering on the rank lets Spark apply the limit within each task before the shuffle.
    recency = F.row_number().over(Window.partitionBy("_id").orderBy(F.desc("position")))
    latest_purchases = (
        collection.purchases.withColumn("recency", recency)
        .where(F.col("recency") <= max_purchases)
        .groupBy("_id")
        .agg(transactions_newest_first())
    )
    tx_count = F.coalesce("stats.tx_count", F.lit(0)).cast("int")
    return (
        collection.per_document(history_stats())
        .join(latest_purchases, "_id", "left")
        .withColumn("transactions", F.coalesce("transactions", F.array()))
        .select(
            "_id",
            tx_count.alias("n_transactions"),
            F.col("transactions.transaction_id").alias("newest_ids"),
            (tx_count - F.size("transactions")).alias("omitted"),
            F.to_json(F.struct("_id", "profile", "stats", "transactions")).alias(
                "preview"
            ),
        )
    )


def find_top_spenders(
    collection: DocumentCollection, segment: str, top_n: int = 10
) -> DataFrame:
    """Return a segment's top customers by total spend, with their purchase statistics."""
    spend_order = [F.desc_nulls_last("total_amount"), F.asc("_id")]
    return (
        collection.per_document(
            F.count("*").alias("tx_count"),
            amount_spent().alias("total_amount"),
            (F.max("purchase.amount") > LARGE_PURCHASE_THRESHOLD).alias(
                "has_large_purchase"
            ),
            device_count(),
            F.max("purchase.event_ts").alias("last_purchase"),
        )
        .where(F.col("profile.segment") == segment)
        .orderBy(*spend_order)
        .limit(top_n)
        .fillna({"has_large_purchase": False, "devices": 0})
        .select(
            "_id",
            F.row_number().over(Window.orderBy(*spend_order)).alias("spend_rank"),
            "profile.country",
            "tx_count",
            "total_amount",
            "has_large_purchase",
            "devices",
            "last_purchase",
        )
    )


def compute_category_totals(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and total amount per embedded product category."""
    return purchases.groupBy(F.col("purchase.product.category").alias("category")).agg(
        F.count("*").alias("transactions"), amount_spent().alias("total_amount")
    )


def find_multi_device_alerts(collection: DocumentCollection) -> DataFrame:
    """Find documents with at least two devices and at least one fraud alert."""
    alert_count = F.sum("purchase.is_fraud").cast("int").alias("fraud_transactions")
    return (
        collection.per_document(device_count(), alert_count)
        .where("devices >= 2 AND fraud_transactions >= 1")
        .select("_id", "profile.country", "devices", "fraud_transactions")
    )


def document_sizes(collection: DocumentCollection) -> DataFrame:
    """Compute each document's number of `transactions` and exact JSON size in `bytes`.

    The size is that of the document with an empty array, plus the elements and separating commas.
    """
    list_bytes = F.sum(F.octet_length(F.to_json("purchase")) + 1) - 1
    base_doc = F.struct(
        "_id", "profile", "stats", F.array().cast("array<int>").alias("transactions")
    )
    return collection.per_document(
        history_stats(), list_bytes.alias("list_bytes")
    ).select(
        "_id",
        F.coalesce("stats.tx_count", F.lit(0)).alias("transactions"),
        (
            F.octet_length(F.to_json(base_doc)) + F.coalesce("list_bytes", F.lit(0))
        ).alias("bytes"),
    )


def summarize_sizes(sizes: DataFrame) -> DataFrame:
    """Summarize document sizes in one row and estimate the purchases needed to reach the limit."""
    percentiles = F.percentile_approx("bytes", [0.5, 0.99], PERCENTILE_ACCURACY)
    bytes_per_purchase = F.percentile_approx(
        F.expr("bytes / greatest(transactions, 1)"), 0.5, PERCENTILE_ACCURACY
    )
    return sizes.agg(
        F.count("*").alias("documents"),
        F.max("transactions").cast("int").alias("max_transactions"),
        F.max("bytes").alias("max_bytes"),
        percentiles[0].alias("p50_bytes"),
        percentiles[1].alias("p99_bytes"),
        bytes_per_purchase.alias("bytes_per_transaction"),
        (DOCUMENT_LIMIT_BYTES / bytes_per_purchase).alias("transactions_to_limit"),
        F.count_if(F.col("bytes") > DOCUMENT_LIMIT_BYTES).alias("over_limit"),
    )


def compute_size_histograms(sizes: DataFrame, bins: int = 30) -> DataFrame:
    """Compute histograms of transaction count and size per document, labeled by `measure`."""
    values = sizes.unpivot([], ["transactions", "bytes"], "measure", "value")
    min_max_rows = (
        values.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
    )
    bounds = {measure: (low, high) for measure, low, high in min_max_rows}
    return compute_histograms(values, "measure", "value", bounds, bins)


def document_previews(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build a JSON preview of each customer document with its three latest purchases."""
    return build_previews(_load_collection(spark, data_dir, lake))


def premium_top_spenders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List the top ten premium customers by total spend."""
    return find_top_spenders(_load_collection(spark, data_dir, lake), "premium")


def document_category_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate the purchases in all customer documents by product category."""
    return compute_category_totals(_load_collection(spark, data_dir, lake).purchases)


def multi_device_fraud_customers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find customers with multiple devices and at least one fraud alert."""
    return find_multi_device_alerts(_load_collection(spark, data_dir, lake))


def document_size_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare document sizes with the 16 MB limit, and write the sizes and their histograms."""
    lake = lake or Lake.scratch(spark)
    sizes = lake.table(SIZES).replace(
        document_sizes(_load_collection(spark, data_dir, lake))
    )
    lake.table(SIZE_HISTOGRAMS).replace(compute_size_histograms(sizes))
    return summarize_sizes(sizes)


def _load_collection(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DocumentCollection:
    """Read the last published documents from the lake, or build them from silver if absent."""
    if lake and lake.holds(DOCUMENTS):
        log.info("Reading the stored %s, not the raw tables in %s", DOCUMENTS, data_dir)
        return DocumentCollection.from_documents(lake.table(DOCUMENTS).read())
    return DocumentCollection.from_silver(Silver.load(spark, data_dir, lake))
