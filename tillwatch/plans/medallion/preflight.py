"""Preflight data quality checks on the stored silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import union_by_name
from tillwatch.plans.medallion.dimensions import CUSTOMERS, PRODUCTS
from tillwatch.plans.medallion.silver import TRANSACTIONS, Silver, ensure_silver
from tillwatch.sources.lake import Lake


def check_table_health(silver: Silver) -> DataFrame:
    """Count rows, distinct keys and orphans (no matching customer or product) per table.

    `passed` is true if the table is non-empty, has unique non-null keys and has no orphans.
    """
    joined_df = silver.with_customer(
        silver.transactions, F.lit(True).alias("has_customer")
    )
    joined_df = silver.with_product(joined_df, F.lit(True).alias("has_product"))
    table_metrics = [
        _compute_health_metrics(CUSTOMERS, silver.customers, "customer_id"),
        _compute_health_metrics(PRODUCTS, silver.products, "product_id"),
        _compute_health_metrics(
            TRANSACTIONS, joined_df, "transaction_id", "has_customer AND has_product"
        ),
    ]
    passed = F.expr("row_count > 0 AND distinct_keys = row_count AND orphans = 0")
    return union_by_name(table_metrics).withColumn("passed", passed)


def silver_preflight(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check silver row counts, key uniqueness and orphans, building the tables if needed."""
    return check_table_health(ensure_silver(lake or Lake.scratch(spark), data_dir))


def _compute_health_metrics(
    table: str, df: DataFrame, key: str, fk_condition: str = "true"
) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        f"count(DISTINCT {key}) AS distinct_keys",
        f"count_if(({fk_condition}) IS NOT TRUE) AS orphans",
    )
