"""Daily batch job: ingest landed files to bronze, build silver and gold, validate and audit."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.medallion import bronze
from tillwatch.plans.medallion.bronze import Bronze
from tillwatch.plans.medallion.gold import build_gold
from tillwatch.plans.medallion.silver import build_silver, refresh_silver
from tillwatch.plans.medallion.validation import (
    evaluate_checks,
    compute_layer_metrics,
    validate,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.lake import Lake

FIRST_BATCH = "batch_002"


def run_medallion(lake: Lake, expected_batch_id: str, job_run_id: str) -> DataFrame:
    """Process the files landed in the lake and return the audit table.

    Each task reads the previous task's stored output, and a failure skips downstream tasks. All
    tasks are idempotent, so an interrupted run can be recovered by rerunning it.
    """
    if not re.fullmatch(r"batch_[0-9]{3,6}", expected_batch_id):
        raise ValueError(
            f"A batch id is batch_ and 3 to 6 digits, not {expected_batch_id!r}"
        )
    bronze.ingest(lake)
    refresh_silver(lake)
    build_gold(lake)
    return validate(lake, expected_batch_id, job_run_id)


def medallion_job(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_id: str = FIRST_BATCH,
) -> DataFrame:
    """Land the raw tables and run the batch job twice, so the audit demonstrates idempotency."""
    lake = lake or Lake.scratch(spark)
    bronze.land_sales(lake, Bronze.from_raw(spark, data_dir))
    run_medallion(lake, batch_id, "run_1")
    return run_medallion(lake, batch_id, "run_2")


def reconciliation_checks(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batch_id: str = FIRST_BATCH,
) -> DataFrame:
    """Run eight named reconciliation checks on the stored bronze, silver and gold tables.

    If `lake` is provided, it is checked as is. Otherwise the layers are built from the raw tables.
    """
    lake = lake or _build_all_layers(
        Lake.scratch(spark), Bronze.from_raw(spark, data_dir)
    )
    return evaluate_checks(compute_layer_metrics(lake, batch_id))


def _build_all_layers(lake: Lake, raw_tables: Bronze) -> Lake:
    run_concurrently(
        lake.spark,
        [
            lambda: build_silver(lake, raw_tables),
            lambda: lake.table(bronze.TRANSACTIONS.table).replace(raw_tables.initial),
            lambda: lake.table(bronze.BATCHES.table).replace(raw_tables.batches),
        ],
    )
    build_gold(lake)
    return lake
