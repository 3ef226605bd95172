"""Ingest raw payment lines into a bronze table, then validate and enrich them into silver."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.json_values import with_json_fields
from tillwatch.functions.parsing import read_amount, read_integer, read_time
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.quality import REASON, accepted, first_failed_rule
from tillwatch.plans.keyvalue.profiles import (
    profile_key,
    store_profiles,
    with_profile_fields,
)
from tillwatch.plans.medallion.dimensions import Dimensions, ensure_dimensions
from tillwatch.plans.medallion.silver import Silver
from tillwatch.shop import PAYMENT_CHANNELS
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import SCHEMAS, read_raw
from tillwatch.streaming.tables import StreamTable, Topic

# Schema of a payment line. Extra fields are ignored, and JSON numbers are read as strings.
LINE_SCHEMA = (
    "event_id string, event_ts string, customer_id string, product_id string, amount string, "
    "payment_channel string, is_fraud string, event_type string, source_batch_id string"
)

# Validation rules in priority order; the first failure is reported. A control event is a
# heartbeat: it has a zero amount and only advances event time.
QUALITY_RULES = {
    "INVALID_JSON": "is_object",
    "INVALID_EVENT_ID": "trim(event_id) != ''",
    "INVALID_EVENT_TS": "event_ts IS NOT NULL",
    "INVALID_CUSTOMER_ID": "customer_id IS NOT NULL",
    "INVALID_PRODUCT_ID": "product_id IS NOT NULL",
    "INVALID_EVENT_TYPE": "event_type IN ('purchase', 'control')",
    "INVALID_AMOUNT": "if(event_type = 'control', amount = 0, amount > 0)",
    "INVALID_PAYMENT_CHANNEL": (
        "if(event_type = 'control', payment_channel = 'control', "
        f"payment_channel IN {PAYMENT_CHANNELS})"
    ),
    "INVALID_FRAUD_FLAG": "if(event_type = 'control', is_fraud = 0, is_fraud IN (0, 1))",
    "SOURCE_BATCH_MISMATCH": "substring_index(source_file, '/', -1) = source_batch_id || '.jsonl'",
    "UNKNOWN_CUSTOMER": "customer_known",
    "UNKNOWN_PRODUCT": "product_known",
}


def parse_payments(lines: DataFrame) -> DataFrame:
    """Parse each JSON line, adding `is_object` and typed columns. Unparseable values are null."""
    return with_json_fields(lines, LINE_SCHEMA).select(
        *lines.columns,
        F.col("fields").isNotNull().alias("is_object"),
        "fields.event_id",
        read_time("fields.event_ts").alias("event_ts"),
        read_integer("fields.customer_id").alias("customer_id"),
        read_integer("fields.product_id").alias("product_id"),
        read_amount("fields.amount").alias("amount"),
        "fields.payment_channel",
        read_integer("fields.is_fraud", "int").alias("is_fraud"),
        "fields.event_type",
        "fields.source_batch_id",
    )


def classify_payments(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Parse each line, enrich it with country and category, and add `quality_reason`.

    Accepts both streaming and batch DataFrames.
    """
    parsed = parse_payments(lines)
    enriched = dimensions.with_customer(
        parsed, "country", F.lit(True).alias("customer_known")
    )
    enriched = dimensions.with_product(
        enriched, "category", F.lit(True).alias("product_known")
    )
    classified = enriched.withColumn(REASON, first_failed_rule(QUALITY_RULES))
    return classified.drop("is_object", "customer_known", "product_known")


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded payment lines and classify them with the same rules as the stream."""
    lines = read_raw(spark, data_dir, "payment_lines")
    return classify_payments(lines, Dimensions.from_raw(spark, data_dir))


def filter_valid_purchases(classified: DataFrame) -> DataFrame:
    """Return valid purchases, excluding control events. Duplicates are not removed."""
    return accepted(classified).where("event_type = 'purchase'")


def summarize_quality_by_batch(classified: DataFrame) -> DataFrame:
    """Count events per source batch and reason, with each batch's valid and quarantined totals."""
    batch_window = Window.partitionBy("source_batch_id")
    valid_count = F.sum(
        F.when(F.col(REASON).isNull(), F.col("events")).otherwise(0)
    ).over(batch_window)
    return (
        classified.groupBy("source_batch_id", REASON)
        .agg(F.count("*").alias("events"))
        .withColumn("batch_valid", valid_count)
        .withColumn(
            "batch_quarantined", F.sum("events").over(batch_window) - valid_count
        )
    )


def with_payer_profile(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich each purchase with selected customer profile fields, joined on the profile key."""
    keyed = purchases.select("line_id", "event_id", "amount", profile_key())
    fields = ("country", "tx_count", "fraud_transactions", "last_device")
    return with_profile_fields(join_dimension(keyed, profiles, "key"), *fields).drop(
        "value"
    )


def get_payment_topic(lake: Lake) -> Topic:
    """Return the topic that payment gateways publish raw lines to."""
    return Topic(lake, "payment_lines", SCHEMAS["payment_lines"])


def bronze_payments(lake: Lake, run_number: int) -> StreamTable:
    """Return the bronze table of raw lines. Newly ingested rows are tagged with `run_number`."""
    audit_columns = {
        "run_number": F.lit(run_number),
        "ingested_at": F.current_timestamp(),
    }
    return StreamTable(
        lake,
        "bronze_payments",
        get_payment_topic(lake).stream().withColumns(audit_columns),
    )


def ingest_pending(lake: Lake, run_number: int) -> StreamTable:
    """Ingest all pending lines through bronze into silver, and return the silver table."""
    return refresh_bronze_and_silver(
        lake, bronze_payments(lake, run_number), "silver_payments"
    )


def refresh_bronze_and_silver(
    lake: Lake, bronze: StreamTable, silver_name: str
) -> StreamTable:
    """Process pending input in both layers, classifying lines against the current dimensions."""
    dimensions = Dimensions.from_lake(lake)
    bronze.catch_up()
    silver = StreamTable(
        lake, silver_name, classify_payments(bronze.stream(), dimensions)
    )
    silver.catch_up()
    return silver


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream payment lines into bronze exactly once, stopping and restarting after each arrival."""
    lake = lake or Lake.scratch(spark)
    for run_number in _publish_and_yield_run_numbers(
        lake, read_raw(spark, data_dir, "payment_lines")
    ):
        bronze = bronze_payments(lake, run_number)
        bronze.catch_up()
    return bronze.read()


def stream_classified(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream each arrival through bronze to silver: parse, validate, enrich and flag rejects."""
    lake = lake or Lake.scratch(spark)
    ensure_dimensions(lake, data_dir)
    for run_number in _publish_and_yield_run_numbers(
        lake, read_raw(spark, data_dir, "payment_lines")
    ):
        silver = ingest_pending(lake, run_number)
    return silver.read().drop("source_file", "raw_json", "run_number", "ingested_at")


def stream_quality_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and quarantined payment events per source batch and rejection reason."""
    return summarize_quality_by_batch(load_payments(spark, data_dir))


def stream_profile_lookup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Look up the paying customer's stored profile by key for every purchase in the stream."""
    lake, silver = lake or Lake.scratch(spark), Silver.load(spark, data_dir, lake)
    profiles = store_profiles(lake, silver)
    topic = get_payment_topic(lake)
    topic.publish_all(read_raw(spark, data_dir, "payment_lines"), "arrival")
    purchases = filter_valid_purchases(classify_payments(topic.stream(), silver))
    table = StreamTable(
        lake, "purchases_with_profile", with_payer_profile(purchases, profiles)
    )
    table.catch_up()
    return table.read()


def _publish_and_yield_run_numbers(lake: Lake, lines: DataFrame) -> Iterator[int]:
    """Yield a 1-based run number after publishing each arrival, then one more with no new input."""
    run_number = 0
    for run_number, _ in get_payment_topic(lake).publish_each(lines, "arrival"):
        yield run_number
    yield run_number + 1
