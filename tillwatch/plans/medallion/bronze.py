"""Bronze layer: unmodified source data with file-level lineage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.joins import union_by_name
from tillwatch.operators.quality import DataQualityError
from tillwatch.session import run_concurrently
from tillwatch.shop import INITIAL_BATCH
from tillwatch.sources.lake import Lake, MissingInputError
from tillwatch.sources.landing import Delivery, FileSource, write_deliveries
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import (
    BATCH_COLUMNS,
    SCHEMAS,
    TRANSACTION_COLUMNS,
    read_raw,
    build_string_schema,
)

_CUSTOMER_COLUMNS = (
    "customer_id",
    "country",
    "segment",
    "created_date",
    "email",
    "ingested_at",
)

CUSTOMERS = FileSource(
    "customers_csv", "csv", build_string_schema(_CUSTOMER_COLUMNS), "bronze_customers"
)
PRODUCTS = FileSource(
    "products_parquet", "parquet", SCHEMAS["raw_products"], "bronze_products"
)
TRANSACTIONS = FileSource(
    "transactions_csv", "csv", SCHEMAS["raw_transactions"], "bronze_transactions"
)
BATCHES = FileSource(
    "batches_csv",
    "csv",
    SCHEMAS["transaction_batches"],
    "bronze_transactions_incremental",
)
SALES_SOURCES = (CUSTOMERS, PRODUCTS, TRANSACTIONS, BATCHES)

UNIFIED_VIEW = "bronze_transactions_all"


def clickstream_source(schema: StructType) -> FileSource:
    """Create the clickstream file source, whose schema is only known at runtime."""
    return FileSource("events_json", "json", schema, "bronze_events")


@dataclass(frozen=True)
class Bronze:
    """The raw inputs of the silver layer."""

    customers: DataFrame
    products: DataFrame
    initial: DataFrame
    batches: DataFrame

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Bronze:
        """Read the raw tables directly, without writing landing files."""
        names = (
            "raw_customers",
            "raw_products",
            "raw_transactions",
            "transaction_batches",
        )
        return cls(*(read_raw(spark, data_dir, name) for name in names))

    @classmethod
    def from_lake(cls, lake: Lake) -> Bronze:
        """Read the stored bronze tables."""
        return cls(*lake.require(*(source.table for source in SALES_SOURCES)))

    def received(self) -> DataFrame:
        """Return all transaction versions received so far."""
        return union_transactions(self.initial, self.batches)


def union_transactions(initial: DataFrame, batches: DataFrame) -> DataFrame:
    """Union the initial load and later batches. Initial rows use `event_ts` as `updated_at`."""
    initial_batch = initial.selectExpr(
        *TRANSACTION_COLUMNS,
        f"'{INITIAL_BATCH}' AS source_batch_id",
        "event_ts AS updated_at",
    )
    return initial_batch.unionByName(batches.selectExpr(*BATCH_COLUMNS))


def load_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transaction versions from the raw tables."""
    initial = read_raw(spark, data_dir, "raw_transactions")
    return union_transactions(initial, read_raw(spark, data_dir, "transaction_batches"))


def bronze_position(lake: Lake) -> list[int]:
    """Return the ingestion position: the latest versions of the two bronze transaction tables."""
    return [
        lake.table(source.table).version().number for source in (TRANSACTIONS, BATCHES)
    ]


def load_versions_since(lake: Lake, position: list[int]) -> DataFrame:
    """Read the transaction versions ingested after the given `bronze_position`."""
    tables = (lake.table(source.table) for source in (TRANSACTIONS, BATCHES))
    return union_transactions(
        *(table.written_since(version) for table, version in zip(tables, position))
    )


def publish_unified_view(lake: Lake) -> DataFrame:
    """Register both bronze transaction tables as one temp view, `bronze_transactions_all`."""
    view = union_transactions(*lake.require(TRANSACTIONS.table, BATCHES.table))
    view.createOrReplaceTempView(UNIFIED_VIEW)
    return view


def land_batches(lake: Lake, batches: DataFrame) -> Iterator[Delivery]:
    """Write the batches to the landing folder as CSV one at a time, yielding each once written."""
    folder = lake.landing(BATCHES.name)
    return write_deliveries(
        lake, batches, "source_batch_id", folder, BATCHES.file_format
    )


def land_sales(lake: Lake, raw: Bronze) -> None:
    """Write customers, products, the initial load and all batches to their landing folders."""
    run_concurrently(
        lake.spark,
        [
            lambda: CUSTOMERS.land(lake, raw.customers),
            lambda: PRODUCTS.land(lake, raw.products),
            lambda: TRANSACTIONS.land(lake, raw.initial),
            lambda: list(land_batches(lake, raw.batches)),
        ],
    )


def ingest(lake: Lake) -> int:
    """Ingest the sales files that landed since the last call, and return the file count."""
    missing = [
        source.name
        for source in SALES_SOURCES
        if not lake.landing(source.name).exists()
    ]
    if missing:
        raise MissingInputError(f"Missing landing folders: {', '.join(missing)}")
    loads = [partial(source.load_new_files, lake) for source in SALES_SOURCES]
    new_file_count = sum(run_concurrently(lake.spark, loads))
    publish_unified_view(lake)
    return new_file_count


def bronze_initial_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land four sources as CSV, Parquet and JSON Lines and load each into its bronze table.

    Returns counts of rows, missing ids, distinct ids and source files per table, and fails on a
    row count mismatch. Formats, sizes and versions are written to `bronze_table_details`.
    """
    lake = lake or Lake.scratch(spark)
    raw = Bronze.from_raw(spark, data_dir)
    events = read_raw(spark, data_dir, "web_events")
    inputs = [
        (CUSTOMERS, raw.customers),
        (TRANSACTIONS, raw.initial),
        (PRODUCTS, raw.products),
        (clickstream_source(events.schema), events),
    ]
    metrics = run_concurrently(
        spark, [partial(_ingest_and_profile, lake, *pair) for pair in inputs]
    )
    details = union_by_name([lake.table(source.table).detail() for source, _ in inputs])
    lake.table("bronze_table_details").replace(details)
    columns = (
        "row_count bigint, missing_ids bigint, distinct_ids bigint, file_count bigint"
    )
    return create_literal_df(spark, metrics, f"source string, {columns}")


def bronze_incremental_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the batches one by one, load each file once, and return all raw transaction rows."""
    lake = lake or Lake.scratch(spark)
    raw = Bronze.from_raw(spark, data_dir)
    for _ in land_batches(lake, raw.batches):
        BATCHES.load_new_files(lake)
    if BATCHES.load_new_files(lake):
        raise DataQualityError("A load without a new delivery found files to load")
    view = union_transactions(raw.initial, lake.table(BATCHES.table).read())
    view.createOrReplaceTempView(UNIFIED_VIEW)
    return view


def _ingest_and_profile(lake: Lake, source: FileSource, rows: DataFrame) -> tuple:
    ingested = source.reload(lake, source.land(lake, rows))
    record_id = F.nullif(F.col(ingested.columns[0]).cast("string"), F.lit(""))
    metrics = ingested.agg(
        F.count("*").alias("row_count"),
        F.count_if(record_id.isNull()),
        F.count_distinct(record_id),
        F.count_distinct("_source_file"),
    ).first()
    expected = rows.count()
    if metrics.row_count != expected:
        raise DataQualityError(
            f"{source.table} holds {metrics.row_count} rows, not {expected}"
        )
    return (source.name, *metrics)
