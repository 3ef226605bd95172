"""Reconcile the medallion layers and keep an audit trail of validated runs."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import TOTAL_TYPE, money_sum_or_zero, sum_or_zero
from tillwatch.functions.parsing import read_integer
from tillwatch.operators.joins import cross_join_summaries, union_by_name
from tillwatch.operators.quality import DataQualityError
from tillwatch.plans.medallion import bronze, gold, quarantine, silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df

AUDIT = "medallion_run_audit"
RECONCILED_TABLES = (
    bronze.TRANSACTIONS.table,
    bronze.BATCHES.table,
    silver.TRANSACTIONS,
    quarantine.QUARANTINE,
    gold.DAILY_SALES,
    gold.BATCH_SUMMARY,
)

# Every batch should contain at least this many known bad rows, as a canary for the quality rules.
EXPECTED_REJECTS = 2

IDS_PER_TASK = 1_000_000

_AUDIT_METRICS = ("silver_rows", "quarantine_rows", "gold_rows", "gold_total_amount")
_AUDIT_COLUMNS = (
    "job_run_id string, expected_batch_id string, silver_rows bigint, quarantine_rows bigint, "
    f"gold_rows bigint, gold_total_amount {TOTAL_TYPE}, idempotence_compared boolean"
)


def compute_layer_metrics(lake: Lake, batch_id: str) -> DataFrame:
    """Return one row of overall and batch metrics, each computed from its own stored table."""
    initial, batches, transactions, quarantined, daily, summary = lake.require(
        *RECONCILED_TABLES
    )
    in_batch = F.col("source_batch_id") == batch_id
    return cross_join_summaries(
        [
            batches.where(in_batch).agg(F.count("*").alias("batch_bronze_rows")),
            transactions.agg(
                F.count("*").alias("silver_rows"),
                money_sum_or_zero("amount").alias("silver_amount"),
                F.count_if(in_batch).alias("batch_silver_rows"),
            ),
            _compute_id_metrics(initial, transactions, in_batch),
            quarantined.agg(
                F.count("*").alias("quarantine_rows"),
                F.count_if(in_batch).alias("batch_quarantine_rows"),
            ),
            daily.agg(
                F.count("*").alias("gold_rows"),
                sum_or_zero("transaction_count").alias("gold_transactions"),
                money_sum_or_zero("total_amount").alias("gold_total_amount"),
            ),
            summary.where(in_batch).agg(
                F.sum("accepted_transactions").alias("batch_gold_accepted"),
                F.sum("rejected_transactions").alias("batch_gold_rejected"),
            ),
        ]
    )


def evaluate_checks(metrics_df: DataFrame) -> DataFrame:
    """Evaluate the output of `compute_layer_metrics`: one row per check, including failures."""
    col = F.col
    accepted = col("batch_gold_accepted")
    rejected = col("batch_gold_rejected")
    silver_count = col("batch_silver_rows")
    quarantine_count = col("batch_quarantine_rows")
    checks = [
        _check_equal("silver_no_duplicate_ids", col("silver_ids"), col("silver_rows")),
        _check_equal(
            "gold_reconciles_rows", col("gold_transactions"), col("silver_rows")
        ),
        _check_equal(
            "gold_reconciles_amount", col("gold_total_amount"), col("silver_amount")
        ),
        _check_at_least("batch_arrived_in_bronze", col("batch_bronze_rows"), 1),
        _check_at_least("batch_arrived_in_silver", silver_count, 1),
        _check_at_least(
            "batch_has_controlled_rejections", quarantine_count, EXPECTED_REJECTS
        ),
        _build_check(
            "batch_is_visible_in_gold",
            F.coalesce(accepted + rejected, F.lit(0)),
            silver_count + quarantine_count,
            accepted.eqNullSafe(silver_count) & rejected.eqNullSafe(quarantine_count),
        ),
        _check_at_least("historical_correction_applied", col("batch_corrections"), 1),
    ]
    return metrics_df.select(F.inline(F.array(*checks)))


def validate(lake: Lake, batch_id: str, job_run_id: str) -> DataFrame:
    """Run the reconciliation checks, append an audit row and return the audit table.

    A rerun of the previous run's batch must also be idempotent, producing the same metrics. Any
    failure raises `DataQualityError` and leaves the audit table unchanged.
    """
    metrics_df = compute_layer_metrics(lake, batch_id)
    metrics = metrics_df.first()
    checks_df = evaluate_checks(
        create_literal_df(lake.spark, [metrics], metrics_df.schema.toDDL())
    )
    failed_checks = [check.control for check in checks_df.collect() if not check.passed]
    if failed_checks:
        raise DataQualityError(f"Failed controls: {', '.join(failed_checks)}")

    previous_run = _get_previous_run(lake)
    is_rerun = previous_run is not None and previous_run.expected_batch_id == batch_id
    changed = [
        name
        for name in _AUDIT_METRICS
        if is_rerun and previous_run[name] != metrics[name]
    ]
    if changed:
        raise DataQualityError(f"Running {batch_id} again changed {', '.join(changed)}")

    audit_record = (
        job_run_id,
        batch_id,
        *(metrics[name] for name in _AUDIT_METRICS),
        is_rerun,
    )
    audit_df = create_literal_df(lake.spark, [audit_record], _AUDIT_COLUMNS)
    return lake.table(AUDIT).append(
        audit_df.withColumn("recorded_at", F.current_timestamp())
    )


def _compute_id_metrics(
    initial: DataFrame, transactions: DataFrame, in_batch: Column
) -> DataFrame:
    """Count distinct silver ids and the batch rows whose id also appears in the initial load.

    Ids compress so well that partitions sized by shuffle bytes would each hold many millions of
    them, so the partition count is based on the row count instead.
    """
    initial_ids = initial.select(
        read_integer("transaction_id").alias("id"), F.lit(True).alias("initial")
    )
    silver_ids = transactions.select(
        F.col("transaction_id").alias("id"),
        F.lit(False).alias("initial"),
        in_batch.alias("batch"),
    )
    ids = union_by_name([initial_ids, silver_ids])
    return (
        ids.dropna(subset="id")
        .repartition(1 + ids.count() // IDS_PER_TASK, "id")
        .groupBy("id")
        .agg(
            F.expr("bool_or(NOT initial) AS in_silver"),
            F.expr("if(bool_or(initial), count_if(batch), 0) AS corrections"),
        )
        .agg(
            F.count_if("in_silver").alias("silver_ids"),
            sum_or_zero("corrections").alias("batch_corrections"),
        )
    )


def _get_previous_run(lake: Lake) -> Row | None:
    audit = lake.table(AUDIT)
    return (
        audit.read().orderBy(F.desc("recorded_at")).first() if audit.exists() else None
    )


def _build_check(
    name: str, observed: Column, required: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("control"),
        observed.cast(TOTAL_TYPE).alias("observed"),
        required.cast(TOTAL_TYPE).alias("required"),
        passed.alias("passed"),
    )


def _check_equal(name: str, observed: Column, required: Column) -> Column:
    return _build_check(name, observed, required, observed == required)


def _check_at_least(name: str, observed: Column, minimum: int) -> Column:
    return _build_check(name, observed, F.lit(minimum), observed >= minimum)
