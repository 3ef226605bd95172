"""Handle drift by retraining the champion on recent data and promoting the new version if better."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.ml.experiments import FULL_LOGISTIC
from tillwatch.ml.features import LABEL, NEW, TEST, TRAIN
from tillwatch.ml.metrics import evaluate, cumulative_score_counts
from tillwatch.ml.monitoring import (
    CAMPAIGN,
    compute_score_histograms,
    simulate_campaign,
)
from tillwatch.ml.registry import CHALLENGER, CHAMPION, Registry
from tillwatch.ml.tracking import Experiment
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df

CHAMPION_HISTOGRAMS = "ml_champion_score_histograms"


def retrain_and_promote(experiment: Experiment) -> DataFrame:
    """Retrain the champion on the train and test splits, and promote the new version if better.

    Returns both versions' scores for the new transactions, with each version's PR-AUC on them and
    its final alias. The challenger is promoted only if its PR-AUC is strictly higher.
    """
    lake = experiment.lake
    new_transactions = experiment.features.split(NEW)
    registry = Registry(lake)
    champion = registry.load(CHAMPION)
    campaign = simulate_campaign(new_transactions).withColumn("split", F.lit(CAMPAIGN))
    champion_scores = champion.model.score(
        union_by_name([experiment.features.split(TEST, NEW), campaign])
    )
    histograms = compute_score_histograms(champion_scores, (TEST, NEW, CAMPAIGN))
    champion_version = F.lit(str(champion.version))
    lake.table(CHAMPION_HISTOGRAMS).replace(
        histograms.withColumn("model_version", champion_version)
    )

    (run,) = replace(experiment, training_splits=(TRAIN, TEST)).run(champion.spec)
    registry.register(run.run_id, CHALLENGER)
    challenger = registry.load(CHALLENGER)
    scores = union_by_name(
        [
            candidate.model.score(new_transactions).select(
                F.lit(str(candidate.version)).alias("model_version"),
                "transaction_id",
                LABEL,
                "score",
            )
            for candidate in (champion, challenger)
        ]
    )
    cumulative_counts = cumulative_score_counts(scores, ["model_version"])
    threshold = F.lit(run.spec.threshold)
    live_metrics = evaluate(
        cumulative_counts.withColumn("threshold", threshold), ["model_version"]
    )
    live_pr_auc = {int(row.model_version): row.pr_auc for row in live_metrics.collect()}

    aliases = {CHAMPION: champion.version, CHALLENGER: challenger.version}
    if (live_pr_auc.get(challenger.version) or 0) > (
        live_pr_auc.get(champion.version) or 0
    ):
        aliases = {CHAMPION: challenger.version, CHALLENGER: champion.version}
        for alias, version in aliases.items():
            registry.move_alias(alias, version)
    version_summary = create_literal_df(
        lake.spark,
        [
            (str(version), live_pr_auc.get(version), alias)
            for alias, version in aliases.items()
        ],
        "model_version string, live_pr_auc double, alias string",
    )
    return scores.join(F.broadcast(version_summary), "model_version")


def ml_retrain_promotion(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Retrain the champion on more recent data, and promote the new version only if it is better.

    If no champion exists yet, the full logistic model is registered as the initial champion.
    """
    experiment = Experiment.begin(spark, data_dir, lake)
    registry = Registry(experiment.lake)
    if not registry.has(CHAMPION):
        (initial_run,) = experiment.run(FULL_LOGISTIC)
        registry.register(initial_run.run_id, CHAMPION)
    return retrain_and_promote(experiment)
