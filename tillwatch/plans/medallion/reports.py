"""Business reports built on the gold and silver tables.

Rankings run on rows already aggregated by day, channel, category or country. Their row count does
not grow with transaction volume, so a plain window function is sufficient.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import TOTAL_TYPE, money_sum, divide_and_round
from tillwatch.functions.parsing import read_integer
from tillwatch.operators.ordering import with_row_number
from tillwatch.plans.medallion.bronze import load_raw_versions
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.gold import DAILY_SALES, daily_sales
from tillwatch.plans.medallion.silver import Silver
from tillwatch.plans.medallion.versions import filter_by_transaction_ids
from tillwatch.sources.lake import Lake

# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000


def rank_categories(daily_df: DataFrame) -> DataFrame:
    """Return the total amount and `sales_rank` per category."""
    return _sum_amount_by(daily_df, "category").withColumn(
        "sales_rank", _sales_rank("category")
    )


def rank_country_categories(daily_df: DataFrame) -> DataFrame:
    """Return the total amount per country and category, ranked within the country and overall."""
    return _sum_amount_by(daily_df, "country", "category").withColumns(
        {
            "rank_in_country": _sales_rank("category", within=["country"]),
            "overall_rank": _sales_rank("country", "category"),
        }
    )


def mark_peak_days(daily_df: DataFrame) -> DataFrame:
    """Aggregate by day and flag the days with the highest amount and the most transactions."""
    count = F.col("transaction_count")
    amount = F.col("total_amount")
    global_window = Window.partitionBy()
    return (
        daily_df.groupBy("sale_date")
        .agg(
            F.sum(count).alias("transaction_count"),
            money_sum(amount).alias("total_amount"),
        )
        .withColumns(
            {
                "average_amount": divide_and_round(amount, count, TOTAL_TYPE),
                "is_amount_peak": amount == F.max(amount).over(global_window),
                "is_count_peak": count == F.max(count).over(global_window),
            }
        )
    )


def rank_channels_by_fraud(daily_df: DataFrame) -> DataFrame:
    """Rank channels by fraud rate from summed counts; averaging rates overweights small groups."""
    rank_window = Window.orderBy(F.desc("fraud_rate"), "payment_channel")
    return (
        daily_df.groupBy("payment_channel")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("transaction_count", "fraud_transactions")
            )
        )
        .withColumn(
            "fraud_rate", F.col("fraud_transactions") / F.col("transaction_count")
        )
        .withColumn("rate_rank", F.row_number().over(rank_window))
    )


def compute_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute min, max and approximate p50 and p99 amounts per channel using mergeable sketches."""
    percentiles = F.percentile_approx("amount", [0.5, 0.99], PERCENTILE_ACCURACY)
    return transactions.groupBy("payment_channel").agg(
        F.count("*").alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p99"),
        F.max("amount").alias("max_amount"),
    )


def get_purchase_history(silver: Silver, customer_id: int) -> DataFrame:
    """Return a customer's full purchase history, numbered newest first in `recency`."""
    purchases = silver.purchases("country", "segment", "category")
    history = purchases.where(F.col("customer_id") == customer_id).select(
        "transaction_id",
        "customer_id",
        "country",
        "segment",
        "event_ts",
        "amount",
        "payment_channel",
        "device_id",
        "category",
    )
    return with_row_number(
        history, "recency", [F.desc("event_ts"), F.desc("transaction_id")]
    )


def category_sales_ranking(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank the product categories by total sales amount."""
    return rank_categories(_load_daily_sales(spark, data_dir, lake))


def country_category_leaders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank country and category pairs by sales, within each country and overall."""
    return rank_country_categories(_load_daily_sales(spark, data_dir, lake))


def daily_sales_peaks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Show whether the day with the highest sales also has the most transactions."""
    return mark_peak_days(_load_daily_sales(spark, data_dir, lake))


def channel_fraud_rates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the payment channels by fraud rate and volume."""
    return rank_channels_by_fraud(_load_daily_sales(spark, data_dir, lake))


def amount_percentiles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Summarise the distribution of purchase amounts per payment channel."""
    return compute_amount_percentiles(Silver.load(spark, data_dir, lake).transactions)


def customer_purchase_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, customer_id: int = 42
) -> DataFrame:
    """Look up a customer's purchases and the devices used."""
    if lake and lake.holds(*Silver.TABLES):
        return get_purchase_history(Silver.from_lake(lake), customer_id)
    raw_versions = load_raw_versions(spark, data_dir)
    # A correction may reassign a purchase to another customer, so evaluate all of its versions.
    customer_versions = raw_versions.where(read_integer("customer_id") == customer_id)
    candidate_versions = filter_by_transaction_ids(customer_versions, raw_versions)
    silver = Silver.from_received(
        candidate_versions, Dimensions.from_raw(spark, data_dir)
    )
    return get_purchase_history(silver, customer_id)


def _load_daily_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    if lake and lake.holds(DAILY_SALES):
        return lake.table(DAILY_SALES).read()
    return daily_sales(Silver.load(spark, data_dir, lake))


def _sum_amount_by(daily_df: DataFrame, *keys: str) -> DataFrame:
    return daily_df.groupBy(*keys).agg(money_sum("total_amount").alias("total_amount"))


def _sales_rank(*tie_breakers: str, within: list[str] | None = None) -> Column:
    order = [F.desc("total_amount"), *map(F.asc_nulls_last, tie_breakers)]
    return F.row_number().over(Window.partitionBy(*(within or [])).orderBy(*order))
