"""Measure how file format and row order affect transaction storage size and data skipping."""

import contextlib
import io
import logging
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import sum_or_zero
from tillwatch.operators.joins import cross_join_summaries, union_by_name
from tillwatch.plans.medallion.silver import Silver
from tillwatch.session import run_concurrently
from tillwatch.sources.lake import Lake

log = logging.getLogger(__name__)

FORMATS = {"CSV": "csv", "JSON": "json", "Parquet": "parquet"}
FILE_RANGES = "layout_file_ranges"

# The format and layout comparisons both query purchases above this amount.
FILTER_AMOUNT_THRESHOLD = 1900


def summarize_large_purchases(transactions: DataFrame) -> DataFrame:
    """Return one row with the total row count and the count and mean of above-threshold amounts."""
    large_amount = F.when(F.col("amount") > FILTER_AMOUNT_THRESHOLD, F.col("amount"))
    return transactions.agg(
        F.count("*").alias("row_count"),
        F.count(large_amount).alias("large_count"),
        F.try_divide(F.sum(large_amount).cast("double"), F.count(large_amount)).alias(
            "large_average"
        ),
    )


def extract_scan_pushdown(query: DataFrame) -> list[str]:
    """Return the query plan lines that show column pruning and predicate pushdown."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        query.explain("formatted")
    return re.findall(
        r"^(?:ReadSchema|PushedFilters): .*$", plan.getvalue(), re.MULTILINE
    )


def compare_formats(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Export the transactions in each format, and report its size and large-purchase summary."""
    tables = {
        name: lake.table(f"transactions_export_{fmt}") for name, fmt in FORMATS.items()
    }
    parquet = tables["Parquet"].replace(transactions)
    writes = [
        partial(tables[name].replace, parquet, FORMATS[name])
        for name in ("CSV", "JSON")
    ]
    run_concurrently(lake.spark, writes)
    log.info(
        "The question reads from Parquet: %s",
        extract_scan_pushdown(summarize_large_purchases(parquet)),
    )
    return union_by_name(
        [
            cross_join_summaries(
                [
                    summarize_large_purchases(table.read()),
                    table.detail().select("file_count", "size_bytes"),
                ]
            ).select(F.lit(name).alias("format"), "*")
            for name, table in tables.items()
        ]
    )


def compute_file_stats(file_scan: DataFrame) -> DataFrame:
    """Compute the row count, above-threshold count and min/max amount for each non-empty file."""
    return file_scan.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("amount") > FILTER_AMOUNT_THRESHOLD).alias("matching_rows"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def summarize_data_skipping(file_stats: DataFrame, layout: str) -> DataFrame:
    """Summarize in one row how much of a layout the filter can skip using per-file `max_amount`."""
    is_skippable = F.col("max_amount") < FILTER_AMOUNT_THRESHOLD
    return file_stats.where(F.col("layout") == layout).agg(
        F.lit(layout).alias("layout"),
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("matching_rows").alias("matching_rows"),
        F.count("*").cast("int").alias("file_count"),
        F.coalesce(F.max("row_count"), F.lit(0)).alias("largest_file_rows"),
        F.count_if(is_skippable).cast("int").alias("skippable_files"),
        sum_or_zero(F.when(is_skippable, F.col("row_count"))).alias("skipped_rows"),
    )


def compare_layouts(lake: Lake, transactions: DataFrame, num_files: int) -> DataFrame:
    """Write the amounts with round-robin and range partitioning, and compare data skipping."""
    amounts = transactions.select("transaction_id", "amount")
    unclustered = lake.table("layout_random").replace(amounts.repartition(num_files))
    clustered = unclustered.repartitionByRange(
        num_files, "amount"
    ).sortWithinPartitions("amount")
    layouts = {
        "random": unclustered,
        "sorted": lake.table("layout_sorted").replace(clustered),
    }
    file_stats = lake.table(FILE_RANGES).replace(
        union_by_name(
            [
                compute_file_stats(scan).withColumn("layout", F.lit(n))
                for n, scan in layouts.items()
            ]
        )
    )
    return union_by_name(
        [summarize_data_skipping(file_stats, layout) for layout in layouts]
    )


def format_export_comparison(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export transactions as CSV, JSON Lines and Parquet, and compare sizes and query results."""
    transactions = Silver.load(spark, data_dir, lake).transactions
    return compare_formats(lake or Lake.scratch(spark), transactions)


def clustered_layout_skipping(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, num_files: int = 8
) -> DataFrame:
    """Measure how many files an amount filter skips when transactions are clustered by amount.

    Each task writes one file, so increase `num_files` for larger tables.
    """
    transactions = Silver.load(spark, data_dir, lake).transactions
    return compare_layouts(lake or Lake.scratch(spark), transactions, num_files)
