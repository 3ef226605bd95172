"""Parse and validate raw transaction versions, and select the latest one per transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import read_amount, read_integer, read_time
from tillwatch.operators.dedup import latest_per_key, find_duplicate_keys
from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.operators.quality import REASON, accepted, first_failed_rule
from tillwatch.plans.medallion.bronze import load_raw_versions
from tillwatch.plans.medallion.dimensions import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    Dimensions,
)
from tillwatch.shop import PAYMENT_CHANNELS
from tillwatch.sources.raw import BATCH_COLUMNS
from tillwatch.sources.scratch import materialize

# Validation rules in priority order. The first one that fails is the rejection reason.
RULES = {
    "INVALID_TRANSACTION_ID": "transaction_id_typed IS NOT NULL",
    "INVALID_CUSTOMER_ID": "customer_id_typed IS NOT NULL",
    "INVALID_PRODUCT_ID": "product_id_typed IS NOT NULL",
    "INVALID_EVENT_TS": "event_ts_typed IS NOT NULL",
    "INVALID_AMOUNT": "amount_typed > 0",
    "INVALID_PAYMENT_CHANNEL": f"payment_channel IN {PAYMENT_CHANNELS}",
    "INVALID_FRAUD_FLAG": "is_fraud_typed IN (0, 1)",
    "INVALID_UPDATED_AT": "updated_at_typed IS NOT NULL",
    "UNKNOWN_CUSTOMER": "customer_id_known",
    "UNKNOWN_PRODUCT": "product_id_known",
}

_COLUMN_PARSERS = {
    "transaction_id": read_integer,
    "customer_id": read_integer,
    "product_id": read_integer,
    "event_ts": read_time,
    "amount": read_amount,
    "is_fraud": lambda column: read_integer(column, "int"),
    "updated_at": read_time,
}
_ID = "transaction_id_typed"
# The most recently updated version is current. Ties are broken by batch id, then by raw values.
_VERSION_ORDER = ("updated_at_typed", "source_batch_id")


def classify_versions(versions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add typed columns alongside the raw ones and record each version's first failed rule.

    Customer and product attributes are joined in too; Spark prunes them unless they are used.
    """
    df = _with_typed_columns(
        _with_typed_columns(versions, "updated_at"), *_COLUMN_PARSERS
    )
    for dimension, key, attributes in (
        (dimensions.customers, "customer_id", CUSTOMER_ATTRIBUTES),
        (dimensions.products, "product_id", PRODUCT_ATTRIBUTES),
    ):
        lookup = dimension.selectExpr(
            f"{key} AS {key}_typed", f"true AS {key}_known", *attributes
        )
        df = join_dimension(df, lookup, f"{key}_typed")
    return df.withColumn(REASON, first_failed_rule(RULES))


def current_versions(raw_versions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify the latest version of each id, and each distinct row without a parseable id.

    Deduplication runs before validation, so an invalid correction is rejected rather than
    skipped. Rows without an id are grouped by all their raw columns, which avoids skew and lets
    one shuffle handle both cases.
    """
    return classify_versions(_get_latest_versions(raw_versions), dimensions)


def get_current_outcomes(raw_versions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Like `current_versions`, but without the customer and product attributes.

    The customer check then only needs a join to the unknown customer ids. These are materialized
    first so that Spark knows whether it can broadcast them and avoid shuffling the versions again.
    """
    customer_key = "customer_id_typed"
    product_key = "product_id_typed"
    referenced_ids = (
        _with_typed_columns(raw_versions, "customer_id").select(customer_key).distinct()
    )
    customers = dimensions.customers.selectExpr(f"customer_id AS {customer_key}")
    unknown_ids = materialize(
        referenced_ids.join(customers, customer_key, "left_anti"), "unknown-customers"
    )
    products = dimensions.products.selectExpr(
        f"product_id AS {product_key}", "true AS product_id_known"
    )
    df = _with_typed_columns(_get_latest_versions(raw_versions), *_COLUMN_PARSERS)
    df = join_dimension(
        df, unknown_ids.selectExpr("*", "false AS customer_id_known"), customer_key
    )
    df = join_dimension(df.fillna(True, ["customer_id_known"]), products, product_key)
    return df.withColumn(REASON, first_failed_rule(RULES))


def typed_transactions(
    classified: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid versions, with typed values in place of the raw strings."""
    columns = (
        f"{name}_typed AS {name}" if name in _COLUMN_PARSERS else name
        for name in BATCH_COLUMNS
    )
    return accepted(classified).selectExpr(*columns, *extra_columns)


def clear_valid_raw_text(classified: DataFrame) -> DataFrame:
    """Null out the raw text of parsed columns in valid rows, as only rejects need it stored."""
    return classified.selectExpr(
        *(f"if({REASON} IS NULL, NULL, {name}) AS {name}" for name in _COLUMN_PARSERS),
        *(
            f"{name}_typed" if name in _COLUMN_PARSERS else name
            for name in BATCH_COLUMNS
        ),
        REASON,
    )


def filter_by_transaction_ids(
    versions: DataFrame, raw_versions: DataFrame
) -> DataFrame:
    """Return all raw versions whose parsed transaction id appears in `versions`.

    The ids are materialized first so that Spark knows whether it can broadcast them and avoid
    shuffling `raw_versions`.
    """
    ids = materialize(
        _with_typed_columns(versions, "transaction_id").select(_ID).distinct(),
        "named-ids",
    )
    return join_dimension(
        _with_typed_columns(raw_versions, "transaction_id"), ids, _ID, "left_semi"
    ).drop(_ID)


def include_competing_versions(
    versions: DataFrame, raw_versions: DataFrame
) -> DataFrame:
    """Expand `versions` to all versions of the same ids, which is enough to select the latest."""
    without_id = versions.where(read_integer("transaction_id").isNull())
    return union_by_name(
        [filter_by_transaction_ids(versions, raw_versions), without_id]
    ).selectExpr(*BATCH_COLUMNS)


def trace_versions(raw_versions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return version counts and the current version of each id with multiple distinct versions."""
    keyed = _with_typed_columns(raw_versions, "transaction_id")
    # Few ids have duplicates, so counting by key first avoids comparing full rows for the rest.
    duplicate_ids = materialize(
        find_duplicate_keys(keyed, [_ID]).select(_ID), "repeated-ids"
    )
    duplicates = join_dimension(keyed, duplicate_ids, _ID, "left_semi")
    raw_columns = [name for name in BATCH_COLUMNS if name not in _VERSION_ORDER]
    version = F.struct(*_VERSION_ORDER, *raw_columns, "amount_typed", REASON)
    return (
        classify_versions(duplicates.distinct(), dimensions)
        .groupBy(F.col(_ID).alias("transaction_id"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col(REASON).isNull()).alias("valid_versions"),
            F.count_distinct("source_batch_id").alias("batches"),
            F.max(version).alias("current"),
        )
        .where(F.col("versions") > 1)
        .withColumns(
            {
                "current_batch_id": F.col("current.source_batch_id"),
                "current_updated_at": F.col("current.updated_at_typed"),
                "current_amount": F.col("current.amount_typed"),
                "current_reason": F.col(f"current.{REASON}"),
            }
        )
        .drop("current")
    )


def summarize_batch_quality(
    raw_versions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count each batch's valid, invalid and duplicate rows, including superseded versions."""
    versions = raw_versions.groupBy(*BATCH_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        classify_versions(versions, dimensions)
        .groupBy("source_batch_id")
        .agg(
            F.sum("copies").alias("physical_rows"),
            (F.sum("copies") - F.count("*")).alias("repeated_rows"),
            (F.count("*") - F.count(REASON)).alias("accepted_versions"),
            F.count(REASON).alias("rejected_versions"),
            (F.count(REASON) / F.count("*")).alias("rejection_rate"),
        )
    )


def transaction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every distinct raw transaction version and report its first failed rule."""
    versions = load_raw_versions(spark, data_dir).distinct()
    return classify_versions(versions, Dimensions.from_raw(spark, data_dir)).select(
        *BATCH_COLUMNS, *(f"{name}_typed" for name in _COLUMN_PARSERS), REASON
    )


def transaction_version_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the version history and current version of every corrected transaction."""
    raw_versions = load_raw_versions(spark, data_dir)
    return trace_versions(raw_versions, Dimensions.from_raw(spark, data_dir))


def batch_quality_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's quality metrics as received, so later corrections never change them."""
    raw_versions = load_raw_versions(spark, data_dir)
    return summarize_batch_quality(raw_versions, Dimensions.from_raw(spark, data_dir))


def _get_latest_versions(raw_versions: DataFrame) -> DataFrame:
    keyed = _with_typed_columns(
        raw_versions, "transaction_id", "updated_at"
    ).withColumn("_text", F.when(F.col(_ID).isNull(), F.struct(*BATCH_COLUMNS)))
    return latest_per_key(keyed, [_ID, "_text"], _VERSION_ORDER).drop("_text")


def _with_typed_columns(df: DataFrame, *names: str) -> DataFrame:
    existing_columns = df.columns
    typed = {
        name: _COLUMN_PARSERS[name](name)
        for name in names
        if f"{name}_typed" not in existing_columns
    }
    if "event_ts" in typed and "updated_at_typed" in existing_columns:
        # Both timestamps are the same string in the initial load, so avoid parsing it twice.
        reused_timestamp = F.when(
            F.expr("event_ts = updated_at"), F.col("updated_at_typed")
        )
        typed["event_ts"] = reused_timestamp.otherwise(typed["event_ts"])
    return df.withColumns({f"{name}_typed": value for name, value in typed.items()})
