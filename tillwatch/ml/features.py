"""Build the chargeback prediction feature table, with time-based splits for out-of-time testing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import divide_and_round
from tillwatch.functions.hashing import seeded_uniform
from tillwatch.functions.utc import to_utc_ntz, to_utc_date
from tillwatch.operators.joins import join_dimension
from tillwatch.plans.medallion.silver import Silver, get_chargeback_ids, ensure_silver
from tillwatch.shop import INITIAL_BATCH
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw
from tillwatch.sources.scratch import materialize, temporary_copy

FEATURES_TABLE = "ml_features"
LABEL = "chargeback"

# Models are trained on data before the test day. Later days represent new, unseen transactions.
TEST_DAY = date(2026, 3, 6)
TRAIN, TEST, NEW = SPLITS = ("train", "test", "nuevas")

NIGHT_END_HOUR = 6
AMOUNT_BUCKET_WIDTH = 250

# Named feature sets: alert rule only, basic features, basic plus customer features, and all.
_BASIC_FEATURES = ("amount", "payment_channel")
_CUSTOMER_FEATURES = ("hour", "account_age_days", "segment", "country")
_EXTENDED_FEATURES = (
    "is_night",
    "day_of_week",
    "category",
    "price",
    "amount_to_price",
    "device_customers",
)
FEATURE_SETS = {
    "solo_regla": ("rule_alert",),
    "basicas": _BASIC_FEATURES,
    "cliente": _BASIC_FEATURES + _CUSTOMER_FEATURES,
    "completas": _BASIC_FEATURES + _CUSTOMER_FEATURES + _EXTENDED_FEATURES,
}

# Synthetic label model: base log-odds, a sigmoid term for large amounts, and the log-odds added
# by each known risk signal.
BASE_LOG_ODDS = -6
AMOUNT_LOG_ODDS = "3 / (1 + exp((1400 - amount) / 100))"
RISK_SIGNALS = {
    "payment_channel = 'transfer'": 1.2,
    "is_night = 1": 0.4,
    "is_night = 1 AND payment_channel != 'card'": 1.8,
    "account_age_days < 180": 1.5,
    "segment = 'new'": 0.7,
    "category = 'electronics' AND amount > 800": 1.5,
    "device_customers >= 4": 0.8,
    "country IN ('MX', 'BR')": 0.4,
}


@dataclass(frozen=True)
class FeatureTable:
    """A versioned snapshot of the feature table, referenced by model runs."""

    rows: DataFrame
    version: int

    @classmethod
    def build(
        cls,
        lake: Lake,
        silver: Silver,
        chargebacks: DataFrame,
        count_splits: Sequence[str] = SPLITS,
    ) -> FeatureTable:
        """Overwrite the lake's feature table. See `with_device_sharing` for `count_splits`."""
        with temporary_copy(
            purchase_features(silver), "purchase-features"
        ) as purchases:
            features = with_device_sharing(purchases, count_splits)
            lake.table(FEATURES_TABLE).replace(
                with_labels(features, chargebacks), partition_by=["split"]
            )
        return cls.from_lake(lake)

    @classmethod
    def from_lake(cls, lake: Lake, version: int | None = None) -> FeatureTable:
        """Load a stored version, defaulting to the latest."""
        table = lake.table(FEATURES_TABLE)
        version_number = table.version(version).number
        return cls(table.read(version_number), version_number)

    def split(self, *names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.where(F.col("split").isin(*names))


def purchase_features(silver: Silver) -> DataFrame:
    """Compute row-level features for initial-batch purchases that have a device ID."""
    ratio = divide_and_round(F.col("amount"), F.col("price"), "decimal(18,4)")
    return (
        silver.of_batch(INITIAL_BATCH)
        .purchases("created_date", "segment", "country", "category", "price")
        .where("device_id IS NOT NULL")
        .withColumns({"clock": to_utc_ntz("event_ts"), "ratio": ratio})
        .selectExpr(
            "transaction_id",
            "customer_id",
            "event_ts",
            f"""CASE WHEN date(clock) < DATE '{TEST_DAY}' THEN '{TRAIN}'
                     WHEN date(clock) = DATE '{TEST_DAY}' THEN '{TEST}'
                     ELSE '{NEW}' END AS split""",
            "double(amount) AS amount",
            "payment_channel",
            "hour(clock) AS hour",
            f"int(hour(clock) < {NIGHT_END_HOUR}) AS is_night",
            "dayofweek(clock) AS day_of_week",
            "datediff(date(clock), created_date) AS account_age_days",
            "segment",
            "country",
            "category",
            "double(price) AS price",
            "double(ratio) AS amount_to_price",
            "device_id",
            "is_fraud AS rule_alert",
        )
    )


def with_device_sharing(
    purchases: DataFrame, count_splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Replace `device_id` with `device_customers`, the device's distinct customer count.

    Only rows in `count_splits` are counted. Using all splits leaks some future information into
    the training rows; pass only the training split to prevent this leakage.
    """
    customer_counts = (
        purchases.where(F.col("split").isin(*count_splits))
        .groupBy("device_id")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    count_expr = "int(nvl(customers, 0)) AS device_customers"
    columns = (
        count_expr if name == "device_id" else name for name in purchases.columns
    )
    return join_dimension(purchases, customer_counts, "device_id").selectExpr(*columns)


def with_labels(df: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add the `chargeback` label: 1 if the transaction has a chargeback notice, else 0."""
    confirmed = get_chargeback_ids(chargebacks).withColumn(LABEL, F.lit(1))
    return df.join(confirmed, "transaction_id", "left").fillna(0, [LABEL])


def generate_synthetic_labels(features: DataFrame, seed: int = 42) -> DataFrame:
    """Compute each row's chargeback `probability` from the risk signals and sample a `label`."""
    signals = [
        f"if({signal}, {weight}D, 0D)" for signal, weight in RISK_SIGNALS.items()
    ]
    log_odds = BASE_LOG_ODDS + F.expr(" + ".join([AMOUNT_LOG_ODDS, *signals]))
    label = seeded_uniform("transaction_id", seed) < F.col("probability")
    probabilities = features.select(
        "transaction_id", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
    return probabilities.withColumn("label", label.cast("int"))


def summarise_splits(features: DataFrame) -> DataFrame:
    """Return the row count, date range, and chargeback and rule alert percentages per split."""
    percentages = (
        divide_and_round(100 * F.sum(flag), F.count("*"), "decimal(5,2)").alias(
            f"{flag}_pct"
        )
        for flag in (LABEL, "rule_alert")
    )
    return features.groupBy("split").agg(
        F.count("*").alias("row_count"),
        to_utc_date(F.min("event_ts")).alias("first_date"),
        to_utc_date(F.max("event_ts")).alias("last_date"),
        *percentages,
    )


def label_rates(features: DataFrame) -> DataFrame:
    """Compute the training split's chargeback rate by amount bucket, channel and night flag."""
    unpivot_expr = f"""stack(3,
        'amount', string(floor(double(amount) / {AMOUNT_BUCKET_WIDTH}) * {AMOUNT_BUCKET_WIDTH}),
        'payment_channel', payment_channel,
        'is_night', string(is_night)) AS (dimension, bucket)"""
    return (
        features.where(F.col("split") == TRAIN)
        .selectExpr(unpivot_expr, LABEL)
        .groupBy("dimension", "bucket")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL).alias("chargebacks"),
            F.avg(LABEL).alias("chargeback_rate"),
        )
    )


def load_labelled(spark: SparkSession, data_dir: str, lake: Lake | None) -> DataFrame:
    """Load the labelled purchase features, without the per-device customer count."""
    chargebacks = read_raw(spark, data_dir, "chargebacks")
    return with_labels(
        purchase_features(Silver.load(spark, data_dir, lake)), chargebacks
    )


def ml_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build a new version of the labelled feature table from the stored silver tables."""
    lake = lake or Lake.scratch(spark)
    chargebacks = read_raw(spark, data_dir, "chargebacks")
    return FeatureTable.build(lake, ensure_silver(lake, data_dir), chargebacks).rows


def ml_split_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Summarise each split's size, date range and class balance before training."""
    return summarise_splits(load_labelled(spark, data_dir, lake))


def ml_label_rates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Explore how the chargeback rate varies with amount, channel and night time."""
    return label_rates(load_labelled(spark, data_dir, lake))


def ml_synthetic_label(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Generate noisy but reproducible synthetic labels for use without confirmed chargebacks."""
    purchases = materialize(
        purchase_features(Silver.load(spark, data_dir, lake)), "purchases"
    )
    return generate_synthetic_labels(with_device_sharing(purchases))
