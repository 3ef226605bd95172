"""Raw input tables: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import apply_defaults
from tillwatch.sources.folders import HadoopPath

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "event_ts",
    "amount",
    "payment_channel",
    "device_id",
    "is_fraud",
)
BATCH_COLUMNS = (*TRANSACTION_COLUMNS, "source_batch_id", "updated_at")


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


# The clickstream tables are subject to schema drift, so their schemas are inferred from the files.
SCHEMAS = {
    "raw_transactions": build_string_schema(TRANSACTION_COLUMNS),
    "transaction_batches": build_string_schema(BATCH_COLUMNS),
    "raw_customers": (
        "customer_id string, country string, segment string, created_date string, email string, "
        "ingested_at timestamp"
    ),
    "raw_products": (
        "product_id string, category string, price decimal(12,2), ingested_at timestamp"
    ),
    "chargebacks": "transaction_id string, confirmed_at timestamp",
    "web_events": None,
    "web_events_v2": None,
    "payment_lines": "line_id bigint, arrival int, source_file string, raw_json string",
    "document_lines": "line_id bigint, doc_kind string, raw_json string",
    "customer_edits": (
        "edit_id bigint, commit_version bigint, edit_type string, customer_id bigint, "
        "country string, segment string, email string"
    ),
    "replica_entries": (
        "entry_key string, replica_name string, entry_version bigint, entry_value string"
    ),
    "model_runs": (
        "run_id string, experiment_id bigint, run_name string, run_kind string, "
        "started_at timestamp, "
        "params struct<model_type: string, feature_set: string, class_weight: string, "
        "threshold: string>, "
        "metrics struct<train_pr_auc: double, test_pr_auc: double, test_roc_auc: double, "
        "test_accuracy: double, test_precision: double, test_recall: double, test_f1: double>"
    ),
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table. Every job starts here, so this also applies the session defaults."""
    reader = apply_defaults(spark).read
    if SCHEMAS[table]:
        reader = reader.schema(SCHEMAS[table])
    return reader.parquet(f"{data_dir}/{table}.parquet")


def raw_state(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> list[list[int]]:
    """Return a metadata signature per raw table for change detection, without opening any files."""
    return [
        HadoopPath(spark, f"{data_dir}/{table}.parquet").signature() for table in tables
    ]
