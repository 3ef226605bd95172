"""Build, incrementally refresh and read the silver transaction table."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import read_integer
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.merge import sync_rows, upsert
from tillwatch.plans.medallion.bronze import (
    Bronze,
    bronze_position,
    load_raw_versions,
    load_versions_since,
    union_transactions,
)
from tillwatch.plans.medallion.dimensions import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    Dimensions,
    store_dimensions,
)
from tillwatch.plans.medallion.freshness import is_up_to_date, build_lineage_metadata
from tillwatch.plans.medallion.quarantine import (
    QUARANTINE,
    get_retryable_rejects,
    reconcile_quarantine,
    store_rejects,
)
from tillwatch.plans.medallion.versions import (
    classify_versions,
    get_current_outcomes,
    current_versions,
    typed_transactions,
    include_competing_versions,
    clear_valid_raw_text,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import BATCH_COLUMNS
from tillwatch.sources.scratch import materialize, temporary_copy

TRANSACTIONS = "silver_transactions"

# Transactions are partitioned by batch. Batch ids that are not path-safe share one partition.
BATCH_FOLDER = "batch_folder"


@dataclass(frozen=True)
class Silver(Dimensions):
    """The validated customer, product and transaction tables used by all downstream analyses."""

    TABLES: ClassVar = (*Dimensions.TABLES, TRANSACTIONS)

    _rows: DataFrame
    _received: DataFrame | None = None

    @classmethod
    def from_received(cls, raw_versions: DataFrame, dims: Dimensions) -> Silver:
        """Lazily derive the transactions from their raw versions."""
        attributes = (*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
        transactions = typed_transactions(
            current_versions(raw_versions, dims), attributes
        )
        return cls(dims.customers, dims.products, transactions, raw_versions)

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Silver:
        """Lazily derive the silver tables from the raw tables without persisting them."""
        dims = Dimensions.from_raw(spark, data_dir)
        return cls.from_received(load_raw_versions(spark, data_dir), dims)

    @property
    def transactions(self) -> DataFrame:
        """The current, valid version of each transaction."""
        return self.purchases()

    def most_transactions(self) -> int:
        """Return an upper bound on the transaction count without deriving the transactions."""
        return (self._rows if self._received is None else self._received).count()

    def purchases(self, *attributes: str) -> DataFrame:
        """Return the transactions enriched with the given customer and product attributes.

        Rows validated in this query have already been joined to both dimensions and are not joined
        again, which on large tables avoids a shuffle of all transactions.
        """
        df = self._rows
        missing_columns = set(attributes) - set(self._rows.columns)
        if customer_columns := sorted(missing_columns - set(PRODUCT_ATTRIBUTES)):
            df = self.with_customer(df, *customer_columns)
        if product_columns := sorted(missing_columns & set(PRODUCT_ATTRIBUTES)):
            df = self.with_product(df, *product_columns)
        return df.selectExpr(*BATCH_COLUMNS, *attributes)

    def of_batch(self, batch_id: str) -> Silver:
        """Return a copy with only one batch's transactions, using partition pruning if possible."""
        batch_df = self._rows.where(F.col("source_batch_id") == batch_id)
        if BATCH_FOLDER in batch_df.columns:
            batch_df = batch_df.where(
                F.col(BATCH_FOLDER) == _batch_partition_value(F.lit(batch_id))
            )
        return replace(self, _rows=batch_df)

    def materialized(self) -> Silver:
        """Return a copy with the transactions materialized, for jobs that read them repeatedly."""
        return replace(self, _rows=materialize(self.transactions, TRANSACTIONS))


def get_chargeback_ids(chargebacks: DataFrame) -> DataFrame:
    """Return the distinct, parseable transaction ids in the risk team's chargeback notices."""
    ids = chargebacks.select(read_integer("transaction_id").alias("transaction_id"))
    return ids.dropna().distinct()


def merge_batch(
    lake: Lake, bronze: Bronze, dims: Dimensions, batch_id: str, run_number: int
) -> DataFrame:
    """Upsert valid rows up to the given batch, quarantine the rest, and return the silver table.

    Rows are never deleted. From run 2 onward, the table already reflects the earlier batches.
    """
    table = lake.table(TRANSACTIONS)
    batch_col = F.col("source_batch_id")
    raw_versions = union_transactions(
        bronze.initial, bronze.batches.where(batch_col <= batch_id)
    )
    if run_number > 1:
        raw_versions = include_competing_versions(
            bronze.batches.where(batch_col == batch_id), raw_versions
        )

    def upsert_transactions(updates: DataFrame) -> DataFrame:
        if table.exists():
            return upsert(table, updates, "transaction_id", "updated_at")
        return table.replace(updates, partition_by=[BATCH_FOLDER], operation="merge")

    with _materialize_current_versions(raw_versions, dims) as current_df:
        writes = [
            lambda: upsert_transactions(
                typed_transactions(current_df).withColumns(_audit_columns(run_number))
            ),
            lambda: store_rejects(lake, current_df),
        ]
        return run_concurrently(lake.spark, writes)[0]


def build_silver(lake: Lake, bronze: Bronze, data_dir: str | None = None) -> Silver:
    """Update silver by reprocessing all bronze data. `data_dir` is the source of `bronze`."""
    notes = build_lineage_metadata(lake, TRANSACTIONS, data_dir)
    return _merge_current_versions(
        lake, bronze.received(), store_dimensions(lake, bronze, data_dir), notes
    )


def ensure_silver(lake: Lake, data_dir: str) -> Silver:
    """Return the stored silver tables, building them first if they are missing or stale."""
    if not is_up_to_date(lake, data_dir, *Silver.TABLES):
        build_silver(lake, Bronze.from_raw(lake.spark, data_dir), data_dir)
    return Silver.from_lake(lake)


def refresh_silver(lake: Lake) -> Silver:
    """Incrementally refresh silver from the bronze tables, with the same result as a full rebuild.

    Only three kinds of transaction are processed: those in files loaded since the last refresh,
    those quarantined for an unknown customer or product, and those whose product has been removed.
    All three are determined from the last completed refresh, so an interrupted refresh is
    recovered on the next run.
    """
    bronze = Bronze.from_lake(lake)
    notes = {"bronze_position": bronze_position(lake)}
    dims = store_dimensions(lake, bronze)
    raw_versions = bronze.received()
    table = lake.table(TRANSACTIONS)
    if checkpoint := table.last_note("bronze_position"):
        retryable_df = get_retryable_rejects(
            lake, table.last_note("quarantine_version")
        )
        orphans = table.read().join(dims.products, "product_id", "left_anti")
        orphans = orphans.selectExpr("string(transaction_id) AS transaction_id")
        pending_df = union_by_name(
            [load_versions_since(lake, checkpoint), retryable_df, orphans]
        )
        raw_versions = include_competing_versions(pending_df, raw_versions)
    return _merge_current_versions(lake, raw_versions, dims, notes)


def silver_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver transaction table: typed, validated, one current version per id."""
    silver = build_silver(
        lake or Lake.scratch(spark), Bronze.from_raw(spark, data_dir), data_dir
    )
    return silver.transactions.select(*BATCH_COLUMNS)


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert silver batch by batch, applying corrections and skipping stale or invalid ones."""
    lake = lake or Lake.scratch(spark)
    bronze = Bronze.from_raw(spark, data_dir)
    dims = store_dimensions(lake, bronze, data_dir)
    merged_df = typed_transactions(classify_versions(bronze.batches.limit(0), dims))
    merged_df = merged_df.withColumn("written_in_run", F.lit(0))
    batch_ids = sorted(bronze.batches.select("source_batch_id").distinct().collect())
    for run_number, (batch_id,) in enumerate(batch_ids, start=1):
        merged_df = merge_batch(lake, bronze, dims, batch_id, run_number)
    return merged_df.select(*BATCH_COLUMNS, "written_in_run")


def _merge_current_versions(
    lake: Lake, raw_versions: DataFrame, dims: Dimensions, notes: dict
) -> Silver:
    """Merge the current version of each transaction into silver if valid, or else quarantine it.

    Silver is committed last, so its commit metadata always describes a completed run.
    """
    table = lake.table(TRANSACTIONS)
    audit_columns = _audit_columns(len(table.version_numbers()) + 1)
    with _materialize_current_versions(raw_versions, dims) as current_df:
        reconcile_quarantine(lake, current_df, notes)
        notes = notes | {"quarantine_version": lake.table(QUARANTINE).version().number}
        valid_df = typed_transactions(current_df)
        if table.exists():
            ids = current_df.selectExpr("transaction_id_typed AS transaction_id")
            matched_df = table.read().join(ids, "transaction_id", "left_semi")
            merged_df = sync_rows(
                table, matched_df, valid_df, ["transaction_id"], audit_columns, notes
            )
        else:
            merged_df = table.replace(
                valid_df.withColumns(audit_columns),
                "parquet",
                notes,
                [BATCH_FOLDER],
                "merge",
            )
    return Silver(dims.customers, dims.products, merged_df)


def _materialize_current_versions(
    raw_versions: DataFrame, dims: Dimensions
) -> AbstractContextManager[DataFrame]:
    outcomes = clear_valid_raw_text(get_current_outcomes(raw_versions, dims))
    return temporary_copy(outcomes, "current-versions")


def _audit_columns(run_number: int) -> dict[str, Column]:
    """Return the audit and partition columns. `written_in_run` is the last run to write the row."""
    return {
        "written_in_run": F.lit(run_number),
        "processed_at": F.current_timestamp(),
        BATCH_FOLDER: _batch_partition_value(F.col("source_batch_id")),
    }


def _batch_partition_value(batch_id: Column) -> Column:
    return F.when(batch_id.rlike(r"\A[a-z0-9_]{1,64}\z"), batch_id).otherwise("other")
