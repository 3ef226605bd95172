"""Customer profiles stored as one JSON value per key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.utc import format_utc
from tillwatch.operators.joins import join_dimension
from tillwatch.plans.medallion.silver import Silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize

PROFILES = "kv_customer_profiles"

PROFILE_FIELDS = {
    "country": "string",
    "segment": "string",
    "email": "string",
    "tx_count": "bigint",
    "total_amount": "double",
    "fraud_transactions": "bigint",
    "last_device": "string",
    "last_seen": "string",
}


def profile_key() -> Column:
    """Build the profile key from the `customer_id` column."""
    return F.concat(F.lit("customer:"), "customer_id").alias("key")


def build_profile_entries(silver: Silver) -> DataFrame:
    """Build a `key` and JSON `value` for every customer, including those with no purchases.

    Null fields are omitted from the JSON.
    """
    last_purchase = F.max(F.struct("event_ts", "transaction_id", "device_id"))
    activity = silver.transactions.groupBy("customer_id").agg(
        F.count("*").alias("tx_count"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.sum("is_fraud").alias("fraud_transactions"),
        last_purchase["device_id"].alias("last_device"),
        format_utc(last_purchase["event_ts"]).alias("last_seen"),
    )
    return (
        silver.customers.join(activity, "customer_id", "left")
        .fillna(0, ["tx_count"])
        .select(profile_key(), F.to_json(F.struct(*PROFILE_FIELDS)).alias("value"))
    )


def store_profiles(lake: Lake, silver: Silver) -> DataFrame:
    """Overwrite the profile table. Files are sorted by key so lookups can skip most pages."""
    return lake.table(PROFILES).replace(
        build_profile_entries(silver).sortWithinPartitions("key")
    )


def get_profile(lake: Lake, key: str) -> str | None:
    """Return the JSON value for `key`, or None if the key does not exist."""
    row = lake.table(PROFILES).read().where(F.col("key") == key).first()
    return row["value"] if row else None


def with_profile_fields(entries: DataFrame, *fields: str) -> DataFrame:
    """Parse the JSON `value` and add the given fields (all by default) as columns."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PROFILE_FIELDS.items()
    )
    parsed = entries.select("*", F.inline(F.array(F.from_json("value", schema))))
    return parsed.select(*entries.columns, *(fields or PROFILE_FIELDS))


def search_profiles(entries: DataFrame, condition: Column) -> DataFrame:
    """Return the keys and fields of entries matching `condition`. This parses every value."""
    return with_profile_fields(entries).where(condition).drop("value")


def build_secondary_index(entries: DataFrame, field: str) -> DataFrame:
    """Build a secondary index on `field`, with columns `key`, `index_key` and `set_size`.

    The index uses one row per key rather than arrays, because one value may match most keys.
    """
    index_rows = (
        with_profile_fields(entries, field)
        .select("key", F.concat(F.lit(f"{field}:"), field).alias("index_key"))
        .dropna(subset="index_key")
    )
    set_sizes = index_rows.groupBy("index_key").agg(F.count("*").alias("set_size"))
    return join_dimension(index_rows, materialize(set_sizes, "set-sizes"), "index_key")


def kv_customer_profiles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the key-value table of customer profiles and return it with parsed fields."""
    profiles = store_profiles(
        lake or Lake.scratch(spark), Silver.load(spark, data_dir, lake)
    )
    return with_profile_fields(profiles)


def kv_profile_search(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, country: str = "AR"
) -> DataFrame:
    """Find profiles by country without an index, using a full scan of the stored values."""
    profiles = store_profiles(
        lake or Lake.scratch(spark), Silver.load(spark, data_dir, lake)
    )
    return search_profiles(profiles, F.col("country") == country)


def kv_country_index(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build a secondary index from country to customer keys using the stored JSON values."""
    profiles = store_profiles(
        lake or Lake.scratch(spark), Silver.load(spark, data_dir, lake)
    )
    return build_secondary_index(profiles, "country")
