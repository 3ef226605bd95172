"""Register logged runs as model versions, assign aliases, and score with lineage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tillwatch.ml.features import LABEL, NEW
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.lake import Lake, MissingInputError
from tillwatch.sources.literals import create_literal_df

REGISTRY = "ml_registry"
PREDICTIONS = "ml_predictions"

MODEL_NAME = "fraud_model"
CHAMPION, CHALLENGER = "champion", "challenger"

_ENTRY_COLUMNS = (
    "entry int, model_name string, model_version int, run_id string, alias string"
)


def select_best_run_id(run_records: DataFrame) -> str:
    """Return the ID of the run with the highest test PR-AUC, breaking ties by fewest features."""
    order_cols = [
        F.desc_nulls_last("metrics.test_pr_auc"),
        F.col("params.n_features").cast("int"),
    ]
    return run_records.orderBy(*order_cols).first().run_id
