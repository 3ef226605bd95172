"""Generate a synthetic shop dataset: customers, products, transactions and a clickstream.

Every value is derived from a hash of the row id, the seed and the column name, so the same seed and
row counts produce the same rows on any cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.hashing import seeded_randint, seeded_choice
from tillwatch.functions.parsing import AMOUNT_TYPE
from tillwatch.functions.utc import format_utc
from tillwatch.plans.medallion import bronze
from tillwatch.plans.medallion.clickstream import next_release_source
from tillwatch.session import run_concurrently
from tillwatch.shop import (
    CATEGORIES,
    COUNTRIES,
    LARGE_PURCHASE_THRESHOLD,
    PAYMENT_CHANNELS,
    SEGMENTS,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw

FIRST_DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAYS = 7
LOAD_TIME = FIRST_DAY + timedelta(days=DAYS)

# Transactions whose id is a multiple of these get, respectively, a fraud alert (transfers only),
# an unparseable amount and a duplicate row.
ALERT_EVERY = 97
INVALID_AMOUNT_EVERY = 997
DUPLICATE_EVERY = 4999

# Clickstream field values, before and after the app's next release.
PLATFORMS = ("web", "android", "ios")
EVENT_TYPES = ("view", "search", "add_to_cart", "checkout")
NEXT_EVENT_TYPES = ("view", "checkout", "refund")
NEXT_APP_VERSIONS = ("2.0.0", "2.1.0")

MAX_ACCOUNT_AGE_DAYS = 1000
CUSTOMERS_PER_DEVICE = 3

ROWS_PER_TASK = 2_000_000


def generate_ids(spark: SparkSession, count: int, start: int = 0) -> DataFrame:
    """Generate consecutive `id` values, scaling the number of partitions with the row count."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(start, start + count, numPartitions=num_partitions)


def random_amount(minimum: int, span: int, key: str, seed: str) -> Column:
    """Return a seeded random amount in whole cents, in the range `[minimum, minimum + span)`."""
    cents = seeded_randint(span * 100, key, seed).cast("decimal(12,0)")
    return (minimum + cents / 100).cast(AMOUNT_TYPE)


@dataclass(frozen=True)
class ShopGenerator:
    """Generate shop data from the given row counts and seed. All ids start at 0."""

    spark: SparkSession
    customer_count: int
    product_count: int
    transaction_count: int
    event_count: int
    seed: int = 42

    def customers(self) -> DataFrame:
        """Generate customers who signed up before the first day of sales."""
        account_age_days = 1 + self._below(MAX_ACCOUNT_AGE_DAYS, "age").cast("int")
        return generate_ids(self.spark, self.customer_count).select(
            F.col("id").alias("customer_id"),
            self._one_of(COUNTRIES, "country"),
            self._one_of(SEGMENTS, "segment"),
            (F.lit(FIRST_DAY.date()) - account_age_days).alias("created_date"),
            F.format_string("buyer.%x@mail.invalid", "id").alias("email"),
            F.lit(LOAD_TIME).alias("ingested_at"),
        )

    def products(self) -> DataFrame:
        """Generate products priced in the same range as purchase amounts."""
        return generate_ids(self.spark, self.product_count).select(
            F.col("id").cast("string").alias("product_id"),
            self._one_of(CATEGORIES, "category"),
            random_amount(1, 2000, "id", f"{self.seed}/price").alias("price"),
            F.lit(LOAD_TIME).alias("ingested_at"),
        )

    def transactions(self) -> DataFrame:
        """Generate purchases of 1.00 to 2000.99 in the CSV export format, with injected faults."""
        device_count = 1 + self.customer_count // CUSTOMERS_PER_DEVICE
        clean_df = generate_ids(self.spark, self.transaction_count).select(
            "id",
            self._below(self.customer_count, "customer_id"),
            self._below(self.product_count, "product_id"),
            format_utc(self._moment(FIRST_DAY, DAYS)).alias("event_ts"),
            random_amount(1, 2000, "id", f"{self.seed}/amount").alias("paid"),
            self._one_of(PAYMENT_CHANNELS, "payment_channel"),
        )
        is_transfer_alert = f"payment_channel = 'transfer' AND id % {ALERT_EVERY} = 0"
        return (
            clean_df.withColumn(
                "device",
                seeded_randint(device_count, "customer_id", f"{self.seed}/device"),
            )
            .selectExpr(
                "*", f"explode(array_repeat(0, if(id % {DUPLICATE_EVERY} = 0, 2, 1)))"
            )
            .selectExpr(
                "id AS transaction_id",
                "customer_id",
                "product_id",
                "event_ts",
                f"if(id % {INVALID_AMOUNT_EVERY} = 0, 'N/A', string(paid)) AS amount",
                "payment_channel",
                "format_string('dev-%010x', device + 1) AS device_id",
                f"if(paid > {LARGE_PURCHASE_THRESHOLD} OR {is_transfer_alert}, '1', '0') AS is_fraud",
            )
        )

    def events(self) -> DataFrame:
        """Generate clickstream events over the same date range as the transactions."""
        ids = generate_ids(self.spark, self.event_count)
        return self._events(ids, EVENT_TYPES, FIRST_DAY, DAYS)

    def next_release_events(self) -> DataFrame:
        """Generate the next day's events, with a new column, a new event type and one duplicate."""
        start_id = self.event_count
        ids = generate_ids(self.spark, max(100, start_id // 20), start_id)
        ids_with_duplicate = ids.union(
            self.spark.range(start_id, start_id + 1, numPartitions=1)
        )
        return self._events(
            ids_with_duplicate, NEXT_EVENT_TYPES, LOAD_TIME, 1
        ).withColumn(
            "app_version",
            seeded_choice(NEXT_APP_VERSIONS, "event_id", f"{self.seed}/app_version"),
        )

    def land(self, lake: Lake) -> None:
        """Write all datasets to the landing directories that the bronze jobs ingest from."""
        events = self.events()
        next_events = self.next_release_events()
        datasets = [
            (bronze.CUSTOMERS, self.customers()),
            (bronze.PRODUCTS, self.products()),
            (bronze.TRANSACTIONS, self.transactions()),
            (bronze.clickstream_source(events.schema), events),
            (next_release_source(next_events.schema), next_events),
        ]
        run_concurrently(
            self.spark, [partial(source.land, lake, df) for source, df in datasets]
        )

    def _events(
        self, ids: DataFrame, event_types: Sequence[str], start: datetime, days: int
    ) -> DataFrame:
        session_id = F.concat(
            F.lit("session_"), self._below(2 * self.customer_count, "session")
        )
        context = F.struct(
            self._one_of(PLATFORMS, "platform"), session_id.alias("session_id")
        )
        return ids.select(
            F.col("id").alias("event_id"),
            self._below(self.customer_count, "visitor").alias("customer_id"),
            self._below(self.product_count, "page").alias("product_id"),
            self._one_of(event_types, "event_type"),
            self._moment(start, days).alias("event_ts"),
            context.alias("context"),
        )

    def _below(self, upper_bound: int, name: str) -> Column:
        return seeded_randint(max(1, upper_bound), "id", f"{self.seed}/{name}").alias(
            name
        )

    def _one_of(self, choices: Sequence[str], name: str) -> Column:
        return seeded_choice(choices, "id", f"{self.seed}/{name}").alias(name)

    def _moment(self, start: datetime, days: int) -> Column:
        return F.timestamp_seconds(
            int(start.timestamp()) + self._below(days * 86_400, "second")
        )


def synthetic_landing_data(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Generate and land shop data sized to match the raw tables, and return its transactions."""
    tables = ("raw_customers", "raw_products", "raw_transactions", "web_events")
    row_counts = run_concurrently(
        spark, [read_raw(spark, data_dir, table).count for table in tables]
    )
    generator = ShopGenerator(spark, *row_counts)
    generator.land(lake or Lake.scratch(spark))
    return generator.transactions()
