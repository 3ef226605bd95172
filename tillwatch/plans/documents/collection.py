"""The collection of customer documents, each with a profile and the full purchase history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import AMOUNT_TYPE
from tillwatch.functions.utc import format_utc
from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.operators.ordering import with_row_number
from tillwatch.plans.medallion.silver import Silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize

DOCUMENTS = "customer_documents"
DOCUMENTS_EXPORT = "customer_documents_jsonl"
PAGES = "customer_document_pages"

PURCHASES_PER_PAGE = 1000


@dataclass(frozen=True)
class DocumentCollection:
    """Customer documents in normalized form, so queries never need a full history in one row.

    `profiles` has `_id` and `profile` for each document. `purchases` has a row for each embedded
    element: `_id`, the `purchase` and a `position` that is greater for newer purchases.
    """

    profiles: DataFrame
    purchases: DataFrame

    @classmethod
    def from_silver(cls, silver: Silver) -> DocumentCollection:
        """Build the profiles and purchases from the silver tables."""
        profiles = silver.customers.selectExpr(
            "customer_id AS _id",
            "struct(country, segment, string(created_date) AS created_date, email) AS profile",
        )
        purchases = (
            silver.purchases("category", "price")
            .withColumn("time_text", format_utc("event_ts"))
            .selectExpr(
                "customer_id AS _id",
                "struct(event_ts, transaction_id) AS position",
                """struct(
                    time_text AS event_ts, transaction_id, double(amount) AS amount,
                    payment_channel, device_id, is_fraud,
                    struct(product_id, category, double(price) AS price) AS product
                ) AS purchase""",
            )
        )
        return cls(profiles, purchases)

    @classmethod
    def from_documents(cls, documents: DataFrame) -> DocumentCollection:
        """Split stored or exported documents into profiles and purchases."""
        return cls(documents.select("_id", "profile"), explode_purchases(documents))

    def per_document(self, *aggregates: Column) -> DataFrame:
        """Return each `_id` and `profile` with aggregates of its purchases, null if it has none."""
        return self.profiles.join(
            self.purchases.groupBy("_id").agg(*aggregates), "_id", "left"
        )

    def documents(self) -> DataFrame:
        """Return one nested row per customer: `_id`, `profile`, `stats` and all `transactions`.

        Each history must fit in one row. `pages` returns the same purchases without that limit.
        """
        nested = self.per_document(history_stats(), transactions_newest_first())
        return nested.withColumn("transactions", F.coalesce("transactions", F.array()))

    def pages(self, page_size: int = PURCHASES_PER_PAGE) -> DataFrame:
        """Split each history into pages of at most `page_size` purchases; page 0 is the newest.

        Only histories longer than a page need row numbers. All other purchases are shuffled once.
        """
        purchase_counts = self.purchases.groupBy("_id").count()
        multi_page_ids = materialize(
            purchase_counts.where(F.col("count") > page_size).select("_id"), "long-ids"
        )
        multi_page, single_page = (
            join_dimension(self.purchases, multi_page_ids, "_id", how)
            for how in ("semi", "anti")
        )
        numbered = with_row_number(multi_page, "recency", [F.desc("position")], ["_id"])
        paged = numbered.selectExpr(
            *multi_page.columns, f"(recency - 1) div {page_size} AS page"
        )
        return (
            union_by_name([paged, single_page.selectExpr("*", "0L AS page")])
            .repartition("_id", "page")
            .groupBy("_id", "page")
            .agg(history_stats(), transactions_newest_first())
        )


def explode_purchases(documents: DataFrame) -> DataFrame:
    """Explode full or paginated documents into the `purchases` rows of a collection."""
    page_expr = "page" if "page" in documents.columns else "0"
    exploded = documents.selectExpr(
        "*", "posexplode(transactions) AS (index, purchase)"
    )
    return exploded.selectExpr(
        "_id", f"struct(-{page_expr}, -index) AS position", "purchase"
    )


def amount_spent() -> Column:
    """Sum the purchase amounts, using decimals so that the total is accurate to the cent."""
    return F.sum(F.col("purchase.amount").cast(AMOUNT_TYPE)).cast("double")


def history_stats() -> Column:
    """Aggregate purchases into a document's `stats` struct."""
    return F.struct(
        # count() is non-nullable, which Arrow rejects inside a nullable struct.
        F.sum(F.lit(1)).alias("tx_count"),
        amount_spent().alias("total_amount"),
        F.sum("purchase.is_fraud").alias("fraud_transactions"),
    ).alias("stats")


def transactions_newest_first() -> Column:
    """Aggregate purchases into a document's `transactions` array, newest first."""
    ordered = F.sort_array(F.collect_list(F.struct("position", "purchase")), asc=False)
    return ordered["purchase"].alias("transactions")


def customer_documents(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build one nested document per customer, as a table and as a JSON Lines export."""
    lake = lake or Lake.scratch(spark)
    collection = DocumentCollection.from_silver(Silver.load(spark, data_dir, lake))
    documents = lake.table(DOCUMENTS).replace(collection.documents())
    lake.table(DOCUMENTS_EXPORT).replace(documents, "json")
    return documents


def customer_document_pages(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store purchase histories in pages of 1000 to keep document size bounded."""
    pages = DocumentCollection.from_silver(
        Silver.load(spark, data_dir, lake).materialized()
    ).pages()
    return (lake or Lake.scratch(spark)).table(PAGES).replace(pages)
