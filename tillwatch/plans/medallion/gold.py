"""Gold layer: business aggregates rebuilt from silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import (
    TOTAL_TYPE,
    money_sum,
    money_sum_or_zero,
    divide_and_round,
    sum_or_zero,
)
from tillwatch.functions.utc import to_utc_date
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.quality import REASON
from tillwatch.plans.medallion.bronze import load_raw_versions
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.freshness import is_up_to_date
from tillwatch.plans.medallion.quarantine import QUARANTINE
from tillwatch.plans.medallion.silver import TRANSACTIONS, Silver
from tillwatch.plans.medallion.versions import current_versions
from tillwatch.session import run_concurrently
from tillwatch.sources.lake import Lake

DAILY_SALES = "gold_daily_sales"
CUSTOMER_RISK = "gold_customer_risk"
BATCH_SUMMARY = "gold_batch_summary"

# Inclusive thresholds for high and medium risk. A single fraud alert also means medium risk.
HIGH_RISK_ALERTS = 2
MEDIUM_RISK_AVERAGE = 1500

PURCHASES_PER_TASK = 500_000


def daily_sales(silver: Silver) -> DataFrame:
    """Aggregate sales and fraud metrics by UTC date, country, category and payment channel.

    The distinct customer count keeps aggregation state per group and customer, which takes far more
    memory than the shuffle size suggests. The partition count therefore scales with the row count.
    """
    count = F.count("*")
    group_keys = ("sale_date", "country", "category", "payment_channel")
    parallelism = silver.customers.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, 1 + silver.most_transactions() // PURCHASES_PER_TASK
    )
    return (
        silver.purchases("country", "category")
        .withColumn("sale_date", to_utc_date("event_ts"))
        .repartition(num_partitions, *group_keys, "customer_id")
        .groupBy(*group_keys)
        .agg(
            count.alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_sum("amount").alias("total_amount"),
            divide_and_round(F.sum("amount"), count, TOTAL_TYPE).alias(
                "average_amount"
            ),
            F.sum("is_fraud").alias("fraud_transactions"),
            divide_and_round(F.sum("is_fraud"), count, "decimal(8,4)").alias(
                "fraud_rate"
            ),
        )
    )


def customer_risk(silver: Silver) -> DataFrame:
    """Compute spend, device and fraud metrics and a risk level for each customer with purchases."""
    metrics = silver.transactions.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        divide_and_round(F.sum("amount"), F.count("*"), TOTAL_TYPE).alias(
            "average_amount"
        ),
        F.count_distinct("device_id").alias("distinct_devices"),
        F.sum("is_fraud").alias("fraud_transactions"),
        F.max("event_ts").alias("last_transaction_at"),
    )
    fraud_count = F.col("fraud_transactions")
    risk_level = (
        F.when(fraud_count >= HIGH_RISK_ALERTS, "high")
        .when(
            (fraud_count > 0) | (F.col("average_amount") >= MEDIUM_RISK_AVERAGE),
            "medium",
        )
        .otherwise("low")
    )
    return silver.with_customer(metrics, "country", "segment").select(
        "customer_id",
        "country",
        "segment",
        *metrics.columns[1:],
        risk_level.alias("risk_level"),
    )


def batch_summary(outcomes: DataFrame) -> DataFrame:
    """Aggregate current metrics per batch from the union of silver and quarantined rows.

    A row is quarantined if it has a `quality_reason`; the others have `amount` and `is_fraud`.
    """
    is_accepted = F.col(REASON).isNull()
    return outcomes.groupBy("source_batch_id").agg(
        F.count_if(is_accepted).alias("accepted_transactions"),
        F.count(REASON).alias("rejected_transactions"),
        money_sum_or_zero(F.when(is_accepted, F.col("amount"))).alias("total_amount"),
        sum_or_zero(F.when(is_accepted, F.col("is_fraud"))).alias("fraud_transactions"),
        (F.count(REASON) / F.count("*")).alias("rejection_rate"),
        F.current_timestamp().alias("refreshed_at"),
    )


def build_gold(lake: Lake) -> None:
    """Rebuild the three gold tables from the stored silver tables."""
    *silver_tables, quarantine_df = lake.require(*Silver.TABLES, QUARANTINE)
    silver = Silver(*silver_tables)
    outcomes = _stored_outcomes(silver.transactions, quarantine_df)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.table(DAILY_SALES).replace(daily_sales(silver)),
            lambda: lake.table(CUSTOMER_RISK).replace(customer_risk(silver)),
            lambda: lake.table(BATCH_SUMMARY).replace(batch_summary(outcomes)),
        ],
    )


def gold_daily_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish daily sales and fraud metrics by country, category and payment channel."""
    metrics = daily_sales(Silver.load(spark, data_dir, lake))
    return (lake or Lake.scratch(spark)).table(DAILY_SALES).replace(metrics)


def gold_customer_risk(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish spend, device and fraud metrics and a risk level for each customer with purchases."""
    metrics = customer_risk(Silver.load(spark, data_dir, lake))
    return (lake or Lake.scratch(spark)).table(CUSTOMER_RISK).replace(metrics)


def gold_batch_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a summary of the currently accepted and quarantined transactions per batch."""
    lake = lake or Lake.scratch(spark)
    if is_up_to_date(lake, data_dir, TRANSACTIONS, QUARANTINE):
        outcomes = _stored_outcomes(*lake.require(TRANSACTIONS, QUARANTINE))
    else:
        outcomes = _raw_outcomes(spark, data_dir)
    return (
        lake.table(BATCH_SUMMARY).replace(batch_summary(outcomes)).drop("refreshed_at")
    )


def _stored_outcomes(transactions: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    return union_by_name(
        [transactions, quarantine_df.select("source_batch_id", REASON)]
    )


def _raw_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_versions = load_raw_versions(spark, data_dir)
    return current_versions(
        raw_versions, Dimensions.from_raw(spark, data_dir)
    ).selectExpr(
        "source_batch_id",
        "amount_typed AS amount",
        "is_fraud_typed AS is_fraud",
        REASON,
    )
