"""Silver customer and product dimensions, typed and deduplicated to the latest row per id."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import read_date, read_integer
from tillwatch.operators.dedup import latest_per_key
from tillwatch.operators.joins import join_dimension
from tillwatch.plans.medallion.bronze import Bronze
from tillwatch.plans.medallion.freshness import is_up_to_date, build_lineage_metadata
from tillwatch.session import run_concurrently
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw

CUSTOMERS = "silver_customers"
PRODUCTS = "silver_products"

# Dimension attributes available to downstream purchase analyses.
CUSTOMER_ATTRIBUTES = ("country", "segment", "created_date")
PRODUCT_ATTRIBUTES = ("category", "price")


@dataclass(frozen=True)
class Dimensions:
    """The current customer and product dimension tables."""

    TABLES: ClassVar = (CUSTOMERS, PRODUCTS)

    customers: DataFrame
    products: DataFrame

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Dimensions:
        """Derive both dimensions from the raw tables without persisting them."""
        return cls(
            get_current_customers(read_raw(spark, data_dir, "raw_customers")),
            get_current_products(read_raw(spark, data_dir, "raw_products")),
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> Self:
        """Read the tables from the lake."""
        return cls(*lake.require(*cls.TABLES))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, lake: Lake | None) -> Self:
        """Read the lake tables if they are up to date; otherwise derive them from raw data."""
        if is_up_to_date(lake, data_dir, *cls.TABLES):
            return cls.from_lake(lake)
        return cls.from_raw(spark, data_dir)

    def with_customer(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join the given customer columns; they are null for an unmatched `customer_id`."""
        return join_dimension(
            df, self.customers.select("customer_id", *columns), "customer_id"
        )

    def with_product(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join the given product columns; they are null for an unmatched `product_id`."""
        return join_dimension(
            df, self.products.select("product_id", *columns), "product_id"
        )


def get_current_customers(raw_df: DataFrame) -> DataFrame:
    """Return the last ingested row per valid customer id, with date parsed and email normalized."""
    latest_df = _deduplicate_dimension(
        raw_df, "customer_id", "country", "segment", "created_date", "email"
    )
    return latest_df.withColumns(
        {"created_date": read_date("created_date"), "email": F.lower(F.trim("email"))}
    )


def get_customer_ids(raw_df: DataFrame) -> DataFrame:
    """Return the same ids as `get_current_customers`, reading only the id column."""
    return (
        raw_df.select(read_integer("customer_id").alias("customer_id"))
        .dropna()
        .distinct()
    )


def get_current_products(raw_df: DataFrame) -> DataFrame:
    """Return the last ingested row per valid product id, if that row has a positive price."""
    return _deduplicate_dimension(raw_df, "product_id", "category", "price").where(
        F.col("price") > 0
    )


def store_dimensions(
    lake: Lake, bronze: Bronze, data_dir: str | None = None
) -> Dimensions:
    """Overwrite the silver customer and product tables. `data_dir` is the source of `bronze`."""
    writes = [
        lambda: _overwrite_dimension(
            lake, CUSTOMERS, get_current_customers(bronze.customers), data_dir
        ),
        lambda: _overwrite_dimension(
            lake, PRODUCTS, get_current_products(bronze.products), data_dir
        ),
    ]
    return Dimensions(*run_concurrently(lake.spark, writes))


def ensure_dimensions(lake: Lake, data_dir: str) -> None:
    """Build the customer and product tables if they are missing or stale."""
    if not is_up_to_date(lake, data_dir, *Dimensions.TABLES):
        jobs = (silver_customers, silver_products)
        run_concurrently(
            lake.spark, [partial(job, lake.spark, data_dir, lake) for job in jobs]
        )


def silver_customers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the typed customer table, with one current row per customer."""
    customers = get_current_customers(read_raw(spark, data_dir, "raw_customers"))
    return _overwrite_dimension(
        lake or Lake.scratch(spark), CUSTOMERS, customers, data_dir
    )


def silver_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the typed product table, with one current row per product with a valid price."""
    products = get_current_products(read_raw(spark, data_dir, "raw_products"))
    return _overwrite_dimension(
        lake or Lake.scratch(spark), PRODUCTS, products, data_dir
    )


def _overwrite_dimension(
    lake: Lake, table: str, df: DataFrame, data_dir: str | None
) -> DataFrame:
    return lake.table(table).replace(
        df, notes=build_lineage_metadata(lake, table, data_dir)
    )


def _deduplicate_dimension(raw_df: DataFrame, key: str, *attributes: str) -> DataFrame:
    typed_df = raw_df.select(
        read_integer(key).alias(key),
        F.col("ingested_at").cast("timestamp"),
        *attributes,
    )
    return latest_per_key(typed_df.dropna(subset=key), [key], ["ingested_at"]).drop(
        "ingested_at"
    )
