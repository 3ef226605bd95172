"""The quarantine table: rejected transaction versions with their raw values and reject reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import read_integer
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.merge import insert_if_absent, sync_rows
from tillwatch.operators.quality import REASON, rejected
from tillwatch.plans.medallion.bronze import load_raw_versions
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.freshness import is_up_to_date, build_lineage_metadata
from tillwatch.plans.medallion.versions import current_versions
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import BATCH_COLUMNS
from tillwatch.sources.scratch import temporary_copy

QUARANTINE = "silver_quarantine"
QUARANTINE_REPORT = "silver_quarantine_report"

_REJECT_KEY = ("transaction_id", "source_batch_id", REASON)
# Late-arriving customers or products can resolve these rejects.
_RETRYABLE_REASONS = ("UNKNOWN_CUSTOMER", "UNKNOWN_PRODUCT")


def store_rejects(
    lake: Lake, classified_df: DataFrame, notes: dict | None = None
) -> DataFrame:
    """Insert rejects that are not already in the quarantine table, and return the table."""
    rejects = rejected(classified_df).selectExpr(
        *BATCH_COLUMNS, REASON, "current_timestamp() AS rejected_at"
    )
    return insert_if_absent(lake.table(QUARANTINE), rejects, _REJECT_KEY, notes)


def reconcile_quarantine(lake: Lake, current_df: DataFrame, notes: dict) -> DataFrame:
    """Sync the quarantine table with the classified current versions, and return the table.

    Existing rejects for ids in `current_df` are deleted if they have been resolved or superseded.
    """
    table = lake.table(QUARANTINE)
    rejects = rejected(current_df).select(*BATCH_COLUMNS, REASON)
    if not table.exists():
        return store_rejects(lake, current_df, notes)

    def build_join_key(typed_id: Column) -> Column:
        """Build a join key from the parsed id, falling back to the raw values if it is null."""
        raw_values = F.when(typed_id.isNull(), F.struct(*BATCH_COLUMNS))
        return F.struct(typed_id.alias("id"), raw_values.alias("text")).alias("subject")

    existing_df = table.read().select(
        "*", build_join_key(read_integer("transaction_id"))
    )
    current_keys = current_df.select(build_join_key(F.col("transaction_id_typed")))
    matched_df = join_dimension(existing_df, current_keys, "subject", "left_semi")
    audit_columns = {"rejected_at": F.current_timestamp()}
    return sync_rows(table, matched_df, rejects, BATCH_COLUMNS, audit_columns, notes)


def get_retryable_rejects(lake: Lake, table_version: int | None) -> DataFrame:
    """Return the rows rejected only because of an unknown customer or product."""
    return (
        lake.table(QUARANTINE)
        .read(table_version)
        .where(F.col(REASON).isin(*_RETRYABLE_REASONS))
    )


def count_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejects by batch and reason."""
    return rejects.groupBy("source_batch_id", REASON).agg(F.count("*").alias("rejects"))


def silver_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine rejected transactions with their raw values and reason; a rerun adds no rows.

    Reject counts by batch and reason are written to `silver_quarantine_report`.
    """
    lake = lake or Lake.scratch(spark)
    with temporary_copy(
        _compute_rejects_from_raw(spark, data_dir), "rejects"
    ) as rejects:
        store_rejects(lake, rejects)
        quarantine_df = store_rejects(
            lake, rejects, build_lineage_metadata(lake, QUARANTINE, data_dir)
        )
    lake.table(QUARANTINE_REPORT).replace(count_rejects(quarantine_df))
    return quarantine_df.drop("rejected_at")


def quarantine_by_reason(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count quarantined transactions by batch and reason, so data producers know what to fix."""
    if is_up_to_date(lake, data_dir, QUARANTINE):
        return count_rejects(lake.table(QUARANTINE).read())
    return count_rejects(_compute_rejects_from_raw(spark, data_dir))


def _compute_rejects_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    current_df = current_versions(
        load_raw_versions(spark, data_dir), Dimensions.from_raw(spark, data_dir)
    )
    return rejected(current_df).select(*BATCH_COLUMNS, REASON)
