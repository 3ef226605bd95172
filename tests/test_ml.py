"""Tests for ML features, metrics and models, using NumPy reference implementations."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_master_tables,
    purchase,
    records,
    run_jobs,
    sample_dir,
    run_reference_sql,
    collect_sorted_rows,
    write_raw_tables,
)
from tillwatch.catalog import jobs
from tillwatch.ml import features, metrics
from tillwatch.ml.features import FEATURE_SETS, LABEL, TEST, TRAIN
from tillwatch.sources.literals import create_literal_df
from tillwatch.statements import statement_files

CATEGORICAL_COLUMNS = ("payment_channel", "segment", "country", "category")


class ReferenceLogisticRegression:
    """L2-regularised logistic regression, fit locally by iteratively reweighted least squares."""

    def __init__(self, train: pd.DataFrame, feature_set: str, balanced: bool = False):
        self.train = train
        self.features = FEATURE_SETS[feature_set]
        x = self._design(train)
        y = train[LABEL].to_numpy()
        weight = len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
        ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
        self.beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.beta))
            gradient = x.T @ (weight * (y - p)) - ridge @ self.beta
            self.beta += np.linalg.solve(
                (x.T * weight * p * (1 - p)) @ x + ridge, gradient
            )
        assert np.abs(gradient).max() < 1e-6

    def score(self, pdf: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._design(pdf) * self.beta).sum(axis=1)))

    def _design(self, pdf: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(pdf))]
        for name in self.features:
            train_values = self.train[name]
            if name in CATEGORICAL_COLUMNS:
                columns += [
                    pdf[name].to_numpy() == category
                    for category in train_values.unique()
                ]
            else:
                columns.append(
                    (
                        (pdf[name] - train_values.mean()) / train_values.std(ddof=0)
                    ).fillna(0)
                )
        return np.column_stack(columns).astype(float)


def average_precision(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.fixture(scope="module")
def result_of(spark):
    """Return a getter for ML job results on a sample with enough chargebacks for evaluation."""
    job_names = [
        name
        for name in jobs()
        if name.startswith("ml_") and name not in statement_files()
    ]
    runs = run_jobs(spark, sample_dir("sf0.01"), job_names)
    return lambda job: runs[job.__name__].result().to_pandas()


@pytest.fixture(scope="module")
def splits():
    features_pdf = pd.DataFrame(
        run_reference_sql("ml_features", sample_dir("sf0.01"))
    ).sort_values("transaction_id")
    splits_by_name = dict(list(features_pdf.groupby("split")))
    assert splits_by_name[TEST][LABEL].sum() >= 50
    return splits_by_name


@pytest.fixture(scope="module")
def optimum(splits):
    return ReferenceLogisticRegression(splits[TRAIN], "completas")


def test_ranking_metrics_match_reference_with_tied_scores(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(7)
    scores = [rng.choice([0.5, round(rng.random(), 2)]) for _ in range(600)]
    labels = [int(rng.random() < score) for score in scores]
    rows = [
        *(("mixed", 0.5, *pair) for pair in zip(scores, labels)),
        ("negative", 0.5, 0.1, 0),
    ]
    scored_df = create_literal_df(
        spark, rows, f"name string, threshold double, score double, {LABEL} int"
    )

    counts_df = metrics.cumulative_score_counts(scored_df, ["name", "threshold"])
    mixed, negative = records(metrics.evaluate(counts_df, ["name"]).orderBy("name"))
    assert mixed["pr_auc"] == pytest.approx(average_precision(scores, labels))
    assert mixed["roc_auc"] == pytest.approx(roc_auc(scores, labels))
    assert mixed["alerts"] == sum(score >= 0.5 for score in scores)
    assert [negative[name] for name in ("pr_auc", "roc_auc", "recall", "f1")] == [
        None,
        None,
        0,
        0,
    ]


def test_known_thresholds_compact_score_counts_without_changing_metrics(spark):
    scored_df = spark.range(40_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, NULL, 'named') AS name",
        "if(id % 7 = 0, 0.5D, 0.45D + pmod(xxhash64(id), 50000) / 5e5) AS score",
        f"int(id % 101 = 0) AS {LABEL}",
    )
    thresholds = [0.5, 0.47123]
    full_df, compact_df = (
        metrics.cumulative_score_counts(scored_df, ["name"], cutoffs)
        for cutoffs in ((), thresholds)
    )
    assert compact_df.count() < full_df.count() / 10

    def compute_metrics(counts_df) -> list[dict]:
        per_threshold_df = counts_df.withColumn(
            "threshold", F.explode(F.lit(thresholds))
        )
        return records(metrics.evaluate(per_threshold_df, ["name"]))

    assert_same_rows(compute_metrics(compact_df), compute_metrics(full_df))


@pytest.fixture
def solver_iterations(monkeypatch):
    """Record the iteration count of each subsequent LogisticRegression fit."""
    original_fit = LogisticRegression.fit
    iterations = []

    def spy_fit(estimator, df):
        model = original_fit(estimator, df)
        iterations.append(model.summary.totalIterations)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    return iterations


def test_features_include_new_purchases_when_lake_is_reused(spark, lake, tmp_path):
    for count in (1, 2, 2):
        raw_dir = tmp_path / str(count)
        if not raw_dir.exists():
            write_raw_tables(
                raw_dir,
                raw_transactions=[*map(purchase, range(count))],
                **make_master_tables(),
            )
        assert features.ml_features(spark, str(raw_dir), lake).count() == count
    assert lake.table("silver_transactions").version_numbers() == [0, 1]


def test_device_sharing_counts_can_be_restricted_to_training_split(spark):
    rows = [(TRAIN, "d", 1), (TRAIN, "d", 1), (TEST, "d", 2), (TEST, "later", 2)]
    purchases_df = create_literal_df(
        spark, rows, "split string, device_id string, customer_id bigint"
    )
    result_df = features.with_device_sharing(purchases_df, [TRAIN])
    assert collect_sorted_rows(result_df.select("device_customers")) == [
        (0,),
        (1,),
        (1,),
        (1,),
    ]
