"""Monitor a model on new transactions: drift before labels arrive, and performance afterwards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.hashing import seeded_uniform
from tillwatch.functions.parsing import AMOUNT_TYPE
from tillwatch.ml.experiments import FULL_LOGISTIC
from tillwatch.ml.features import LABEL, NEW, TEST, with_labels
from tillwatch.ml.metrics import evaluate, cumulative_score_counts
from tillwatch.ml.models import Model
from tillwatch.ml.tracking import Experiment
from tillwatch.operators.histogram import compute_histograms
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw

MONITORED_PREDICTIONS = "ml_monitored_predictions"
SCORE_BINS = 25

# Campaign scenario: amounts are scaled up and capped, and a share of payments moves to transfers.
CAMPAIGN = "campaign"
CAMPAIGN_FACTOR = 1.3
CAMPAIGN_MAX_AMOUNT = 2001
CAMPAIGN_TRANSFER_SHARE = 0.4

_CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
_QUALITY_METRICS = ("pr_auc", "roc_auc", "accuracy", "precision", "recall", "f1")


def compare_test_and_live_metrics(
    run_record: DataFrame, predictions: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Compare a run's logged test metrics with those of its stored predictions on current labels."""
    test_metrics = run_record.where("metrics.test_rows > 0").selectExpr(
        f"'{TEST}' AS split",
        *(f"bigint(metrics.test_{name}) AS {name}" for name in _CONFUSION_COUNTS),
        *(f"metrics.test_{name} AS {name}" for name in _QUALITY_METRICS),
    )
    live_metrics = evaluate(
        cumulative_score_counts(with_labels(predictions, chargebacks), ["threshold"]),
        [],
    )
    return union_by_name(
        [test_metrics, live_metrics.withColumn("split", F.lit(NEW))]
    ).selectExpr(
        "split",
        "tp + fp + fn + tn AS row_count",
        "tp + fn AS positives",
        "tp + fp AS alerts",
        "tp AS true_alerts",
        *_QUALITY_METRICS,
    )


def compute_drift_indicators(scored: DataFrame, threshold: float) -> DataFrame:
    """Compute feature, label and alert statistics per split, both raw and indexed (test = 100)."""
    index_metrics = {
        "amount_index": "mean_amount",
        "night_index": "night_pct",
        "chargeback_index": "chargeback_pct",
        "alert_index": "alert_pct",
    }

    def index_to_test_split(metric: str) -> Column:
        test_value = F.max(F.when(F.col("split") == TEST, F.col(metric))).over(
            Window.partitionBy()
        )
        return 100 * F.try_divide(metric, test_value)

    return (
        scored.groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("amount").alias("mean_amount"),
            _percent(F.col("is_night") == 1).alias("night_pct"),
            _percent(F.col(LABEL) == 1).alias("chargeback_pct"),
            _percent(F.col("score") >= threshold).alias("alert_pct"),
        )
        .select(
            "*",
            *(
                index_to_test_split(metric).alias(name)
                for name, metric in index_metrics.items()
            ),
        )
    )


def compute_score_histograms(scored: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Compute the row count and density per score bin for each of the given splits."""
    split_count_expr = "sum(row_count) OVER (PARTITION BY split)"
    bounds = dict.fromkeys(splits, (0, 1))
    return compute_histograms(scored, "split", "score", bounds, SCORE_BINS).selectExpr(
        "split",
        "bin",
        "bin_start",
        f"{split_count_expr} AS split_rows",
        "row_count",
        f"nvl(try_divide({SCORE_BINS} * row_count, {split_count_expr}), 0) AS density",
    )


def simulate_campaign(features: DataFrame, seed: int = 42) -> DataFrame:
    """Apply the campaign scenario's amount and payment channel changes to the features."""
    amount, price = (f"cast({name} AS {AMOUNT_TYPE})" for name in ("amount", "price"))
    campaign_amount = f"least({amount} * {CAMPAIGN_FACTOR}, {CAMPAIGN_MAX_AMOUNT})"
    switches_to_transfer = (
        seeded_uniform("transaction_id", f"campaign-{seed}") < CAMPAIGN_TRANSFER_SHARE
    )
    return features.withColumns(
        {
            "amount": F.expr(f"double({campaign_amount})"),
            "amount_to_price": F.expr(f"double(round({campaign_amount} / {price}, 4))"),
            "payment_channel": F.when(switches_to_transfer, "transfer").otherwise(
                F.col("payment_channel")
            ),
        }
    )


def estimate_campaign_impact(
    model: Model, features: DataFrame, threshold: float
) -> DataFrame:
    """Compare amounts, transfer share, scores and alert rate with and without the campaign."""
    populations = {NEW: features, CAMPAIGN: simulate_campaign(features)}
    combined = union_by_name(
        [df.withColumn("population", F.lit(name)) for name, df in populations.items()]
    )
    return (
        model.score(combined)
        .groupBy("population")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("amount").alias("mean_amount"),
            _percent(F.col("payment_channel") == "transfer").alias("transfer_pct"),
            F.avg("score").alias("mean_score"),
            _percent(F.col("score") >= threshold).alias("alert_pct"),
        )
    )


def ml_live_monitoring(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare a model's live performance with its test metrics once chargebacks arrive."""
    experiment = Experiment.begin(spark, data_dir, lake)
    (run,) = experiment.run(FULL_LOGISTIC)
    predictions = run.model.score(experiment.features.split(NEW).drop(LABEL)).select(
        "transaction_id",
        "score",
        F.lit(run.spec.threshold).alias("threshold"),
        F.lit(run.run_id).alias("run_id"),
    )
    stored_predictions = experiment.lake.table(MONITORED_PREDICTIONS).replace(
        predictions
    )
    run_record = experiment.records().where(F.col("run_id") == run.run_id)
    return compare_test_and_live_metrics(
        run_record, stored_predictions, read_raw(spark, data_dir, "chargebacks")
    )


def ml_drift_indicators(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Measure feature, label and alert drift between the test split and new transactions."""
    scored = _score_test_and_new_splits(spark, data_dir, lake)
    return compute_drift_indicators(scored, FULL_LOGISTIC.threshold)


def ml_score_histogram(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the score distributions of test and new transactions without using their labels."""
    scored = _score_test_and_new_splits(spark, data_dir, lake)
    return compute_score_histograms(scored, (TEST, NEW))


def ml_campaign_drift(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate the alert rate if a campaign raised purchase amounts and the share of transfers."""
    experiment = Experiment.begin(spark, data_dir, lake)
    (model,) = experiment.fit(FULL_LOGISTIC)
    return estimate_campaign_impact(
        model, experiment.features.split(NEW), FULL_LOGISTIC.threshold
    )


def _score_test_and_new_splits(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    experiment = Experiment.begin(spark, data_dir, lake)
    (model,) = experiment.fit(FULL_LOGISTIC)
    return model.score(experiment.features.split(TEST, NEW))


def _percent(condition: Column) -> Column:
    return 100 * F.avg(condition.cast("int"))
