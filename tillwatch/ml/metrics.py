"""Exact ranking and classification metrics for a `score` against the chargeback label.

Rows are first aggregated by distinct score, so ties do not cause skew. Running totals over those
scores are distributed across tasks, which avoids both sorting a group in a single partition and
binning the scores.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import ratio_or_zero
from tillwatch.ml.features import LABEL, TEST, load_labelled
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.kernels import (
    coalesce_batches,
    merge_score_steps,
    bucketize_scores,
)
from tillwatch.operators.ordering import with_running_totals
from tillwatch.shop import LARGE_PURCHASE_THRESHOLD
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import materialize

# Baselines for model comparison, as name -> (score expression, alert threshold).
BASELINES = {
    "never": ("0", 0.5),
    "rule": ("rule_alert", 0.5),
    "amount": ("amount", LARGE_PURCHASE_THRESHOLD),
}

SCORES_PER_BLOCK = 500_000


def cumulative_score_counts(
    scored: DataFrame, group_cols: Sequence[str] = (), thresholds: Sequence[float] = ()
) -> DataFrame:
    """Count `rows` and `positives` per group and score, with running (descending) and group totals.

    Pass `thresholds` if the result will only be evaluated at those values. Adjacent scores with no
    positives are then merged into one step, which gives the same metrics from far fewer rows.
    """
    if thresholds:
        score_counts = materialize(
            _merge_score_steps(scored, group_cols, thresholds), "steps"
        )
    else:
        score_counts = scored.groupBy(*group_cols, "score").agg(
            F.count("*").alias("rows"), F.sum(LABEL).alias("positives")
        )
    return with_running_totals(
        score_counts, ["rows", "positives"], [F.desc("score")], group_cols
    )


def precision_recall_points(
    cumulative_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute alert counts, precision and recall using each distinct score as the threshold."""
    return cumulative_counts.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.col("running_rows").alias("alerts"),
        F.col("running_positives").alias("true_alerts"),
        (F.col("running_positives") / F.col("running_rows")).alias("precision"),
        ratio_or_zero(F.col("running_positives"), F.col("total_positives")).alias(
            "recall"
        ),
    )


def evaluate(cumulative_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group. The input must have a `threshold` column.

    `pr_auc` is non-interpolated average precision; `roc_auc` gives ties half credit. Both are null
    unless both classes are present. The other metrics are 0 when their denominator is 0.
    """
    has_both_classes = "sum(positives) BETWEEN 1 AND sum(rows) - 1"
    precision_sum = "sum(positives * (running_positives / running_rows))"
    concordant_pairs = "sum((rows - positives) * (running_positives - positives / 2))"
    metric_exprs = {
        "alerts": "sum(if(score >= threshold, rows, 0))",
        "tp": "sum(if(score >= threshold, positives, 0))",
        "fp": "sum(if(score >= threshold, rows - positives, 0))",
        "fn": "sum(if(score < threshold, positives, 0))",
        "tn": "sum(if(score < threshold, rows - positives, 0))",
        "pr_auc": f"if({has_both_classes}, {precision_sum} / sum(positives), NULL)",
        "roc_auc": (
            f"if({has_both_classes}, {concordant_pairs} / sum(positives) / sum(rows - positives), NULL)"
        ),
    }
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        cumulative_counts.groupBy(*group_cols, "threshold")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
        .select(
            "*",
            ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, tp + fn).alias("recall"),
            ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        )
    )


def evaluate_baselines(df: DataFrame) -> DataFrame:
    """Evaluate the baselines: never alerting, the existing rule and ranking by amount."""
    stack_args = ", ".join(
        f"'{name}', double({threshold}), double({score})"
        for name, (score, threshold) in BASELINES.items()
    )
    unpivot_expr = (
        f"stack({len(BASELINES)}, {stack_args}) AS (scorer, threshold, score)"
    )
    scored = df.selectExpr(unpivot_expr, LABEL)
    all_scorers = create_literal_df(
        df.sparkSession,
        [(name, threshold) for name, (_, threshold) in BASELINES.items()],
        "scorer string, threshold double",
    )
    cumulative_counts = cumulative_score_counts(scored, ["scorer", "threshold"])
    return evaluate(union_by_name([cumulative_counts, all_scorers]), ["scorer"])


def ml_baseline_metrics(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the baseline metrics that a model must beat on the test split."""
    return evaluate_baselines(
        load_labelled(spark, data_dir, lake).where(F.col("split") == TEST)
    )


def ml_precision_recall_curve(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the test split's full precision-recall curve for choosing an amount threshold."""
    test_df = load_labelled(spark, data_dir, lake).where(F.col("split") == TEST)
    return precision_recall_points(
        cumulative_score_counts(test_df.selectExpr("double(amount) AS score", LABEL))
    )


def _merge_score_steps(
    scored: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Apply `merge_score_steps` per group, returning `score`, `rows` and `positives`.

    Scores are sharded by narrow bucket, so no sampling pass is needed. Each block of rows is
    pre-aggregated by score, and its counts are shuffled as one row of arrays per group and shard.
    """
    num_shards = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, "shard"]
    value_types = {"score": "double", "rows": "bigint", "positives": "bigint"}

    def aggregate_and_shard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, SCORES_PER_BLOCK):
            by_score = block.group_by([*group_cols, "score"], use_threads=False)
            counts = by_score.aggregate([([], "count_all"), (LABEL, "sum")])
            shard_ids = bucketize_scores(counts["score"].to_numpy()) % num_shards
            steps = pa.table(
                [*counts.columns, shard_ids], [*group_cols, *value_types, "shard"]
            )
            by_shard = steps.group_by(keys, use_threads=False)
            partial_counts = by_shard.aggregate(
                [(name, "list") for name in value_types]
            )
            yield from partial_counts.rename_columns([*keys, *value_types]).to_batches()

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        counts = (
            pc.list_flatten(partial_counts[name]).to_numpy() for name in value_types
        )
        steps = merge_score_steps(*counts, thresholds)
        group_values = (
            partial_counts[name].take(np.zeros(len(steps[0]), int))
            for name in group_cols
        )
        return pa.table([*group_values, *steps], [*group_cols, *value_types])

    group_fields = [f"{name} {dict(scored.dtypes)[name]}" for name in group_cols]
    array_fields = (f"{name} array<{dtype}>" for name, dtype in value_types.items())
    value_fields = (f"{name} {dtype}" for name, dtype in value_types.items())
    return (
        scored.select(*group_cols, F.col("score").cast("double"), LABEL)
        .mapInArrow(
            aggregate_and_shard,
            ", ".join([*group_fields, "shard bigint", *array_fields]),
        )
        .groupBy(*keys)
        .applyInArrow(merge_partial_counts, ", ".join([*group_fields, *value_fields]))
    )
