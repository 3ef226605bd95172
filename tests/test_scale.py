"""Tests for cluster scalability: balanced tasks under key skew, and safe retries."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    make_master_tables,
    purchase,
    sample_dir,
    collect_sorted_rows,
    write_raw_tables,
)
from tillwatch.catalog import jobs
from tillwatch.ml.features import TRAIN, FeatureTable, ml_features, purchase_features
from tillwatch.operators import components
from tillwatch.operators.dedup import latest_per_key
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.ordering import with_row_number
from tillwatch.plans.documents import collection, exports
from tillwatch.plans.layout import extract_scan_pushdown
from tillwatch.plans.medallion import validation
from tillwatch.plans.medallion.bronze import Bronze
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.gold import daily_sales
from tillwatch.plans.medallion.silver import Silver, build_silver
from tillwatch.plans.medallion.versions import (
    get_current_outcomes,
    current_versions,
    clear_valid_raw_text,
)
from tillwatch.sources.raw import read_raw
from tillwatch.sources.scratch import materialize

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(NUM_ROWS, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS payload"
    )


@pytest.fixture(scope="module")
def crowded_shop(spark, tmp_path_factory):
    """Extend the smallest sample with hot keys for customer, device and transaction id."""
    hot_customer_rows = [purchase(n, is_fraud="1") for n in range(2000)]
    duplicate_id_rows = [purchase(7, amount=str(n)) for n in range(2000)]
    raw_dir = tmp_path_factory.mktemp("crowded")
    return write_raw_tables(
        raw_dir,
        sample_dir("sf0.001"),
        raw_transactions=hot_customer_rows + duplicate_id_rows,
        **make_master_tables(),
    )


def largest_task_share(df: DataFrame) -> float:
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.length("payload") > 0)
    )
    partition_sizes = [size for _, size in collect_sorted_rows(partition_counts_df)]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


def test_non_broadcast_dimension_join_splits_skewed_partition(skewed, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = join_dimension(skewed, skewed.groupBy("key").count(), "key").where(
        "count > 0"
    )
    assert largest_task_share(joined_df) < 0.15


def test_dedup_applies_partial_window_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, ["key"], ["id"]).where("id < 10"))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_row_numbering_spreads_hot_key_across_tasks(skewed, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = with_row_number(skewed, "number", [F.col("id")], ["key"])
    assert (
        largest_task_share(numbered_df.where("number = if(key = 0, id / 3 + 1, 1)"))
        < 0.2
    )
    task_file_metadata = [
        pq.read_metadata(urlparse(file).path) for file in numbered_df.inputFiles()
    ]
    assert max(metadata.num_rows for metadata in task_file_metadata) < 0.1 * NUM_ROWS


def test_raw_to_silver_shuffles_transactions_once(spark, shop):
    plan = get_executed_plan(
        Silver.from_raw(spark, shop).purchases("country", "category")
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["customer_id", "product_id", "transaction_id_typed"]


def test_large_customer_dimension_does_not_reshuffle_transactions(
    spark, shop, shop_lake
):
    stored_dims = Dimensions.from_lake(shop_lake)
    received_df = Bronze.from_raw(spark, shop).received()
    hinted_dims = Dimensions(stored_dims.customers.hint("merge"), stored_dims.products)
    outcomes_df = clear_valid_raw_text(get_current_outcomes(received_df, hinted_dims))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(outcomes_df)
    )
    assert shuffle_keys == ["transaction_id_typed"]
    assert collect_sorted_rows(outcomes_df) == collect_sorted_rows(
        clear_valid_raw_text(current_versions(received_df, hinted_dims))
    )


def test_pagination_assigns_row_numbers_only_to_multi_page_histories(
    spark, monkeypatch
):
    purchases_df = spark.range(10).selectExpr(
        "least(id div 3, 2) AS _id",
        "id AS position",
        "struct(id, 1D AS amount, 0 AS is_fraud) AS purchase",
    )
    numbered_row_counts = []

    def spy_with_row_number(df: DataFrame, *args) -> DataFrame:
        numbered_row_counts.append(df.count())
        return with_row_number(df, *args)

    monkeypatch.setattr(collection, "with_row_number", spy_with_row_number)
    pages_df = collection.DocumentCollection(
        purchases_df.select("_id").distinct(), purchases_df
    ).pages(3)
    page_rows = collect_sorted_rows(pages_df.select("_id", "page", "transactions.id"))
    assert page_rows == [
        (0, 0, [2, 1, 0]),
        (1, 0, [5, 4, 3]),
        (2, 0, [9, 8, 7]),
        (2, 1, [6]),
    ]
    assert numbered_row_counts == [4]


def test_large_raw_file_is_split_regardless_of_core_count(spark, tmp_path, settings):
    settings({"spark.sql.files.minPartitionNum": "1"})
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "lpad(id, 1000, '0') AS transaction_id"
    )
    writer = df.write.option("compression", "none").option("parquet.block.size", 2**20)
    writer.parquet(str(tmp_path / "raw_transactions.parquet"))
    raw_df = read_raw(spark, str(tmp_path), "raw_transactions")
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            raw_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_gold_prunes_unused_silver_columns(shop_lake):
    scans = " ".join(extract_scan_pushdown(daily_sales(Silver.from_lake(shop_lake))))
    assert "amount" in scans
    assert not re.search("device_id|transaction_id|email|price", scans)


@pytest.fixture
def layers(spark, lake):
    """Return a lake with 100 initial-load and 100 silver rows, including duplicate and null ids."""
    df = spark.range(100).selectExpr(
        "nullif(id % 50, 0) AS transaction_id",
        "if(id % 2 = 0, 'batch_002', 'initial') AS source_batch_id",
        *(f"1.00 AS {name}" for name in ("amount", "total_amount")),
        *(f"1 AS {kind}_transactions" for kind in ("accepted", "rejected")),
        "1 AS transaction_count",
    )
    initial_load_table, *other_tables = map(lake.table, validation.RECONCILED_TABLES)
    initial_load_table.replace(
        df.selectExpr("'0' || (transaction_id % 10) AS transaction_id")
    )
    for table in other_tables:
        table.replace(df.coalesce(1))
    return lake


def test_id_reconciliation_scales_partitions_with_row_count(layers, monkeypatch):
    monkeypatch.setattr(validation, "IDS_PER_TASK", 30)
    plan = get_executed_plan(validation.compute_layer_metrics(layers, "batch_002"))
    shuffles = re.findall(r"Exchange hashpartitioning\(\S+, (\d+)\), (\w+)", plan)
    assert shuffles == [("7", "REPARTITION_BY_NUM")]


def test_duplicate_and_null_ids_are_reconciled_without_join(spark, layers):
    checks_df = jobs()["reconciliation_checks"](spark, "", layers)
    observed = dict(collect_sorted_rows(checks_df.select("control", "observed")))
    assert observed["silver_no_duplicate_ids"] == 49
    assert observed["historical_correction_applied"] == 8
    assert "Join" not in get_executed_plan(checks_df)


def test_feature_and_training_reads_use_partition_pruning(spark, shop, shop_lake):
    plan = get_executed_plan(purchase_features(Silver.from_lake(shop_lake)))
    assert re.search(r"PartitionFilters: \[[^]]*batch_folder#\d+ = initial", plan)
    ml_features(spark, shop, shop_lake)
    plan = get_executed_plan(FeatureTable.from_lake(shop_lake).split(TRAIN))
    assert re.search(r"PartitionFilters: \[[^]]*split#\d+ = train", plan)


def capture_materialised_plans(monkeypatch, module) -> list[str]:
    """Patch the module's `materialize` to record the physical plan of each DataFrame passed in."""
    plans = []

    def spy_materialize(df: DataFrame, label: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return plans


def test_label_propagation_input_paths_stay_bounded_across_iterations(
    spark, monkeypatch
):
    plans = capture_materialised_plans(monkeypatch, components)
    chain_df = spark.range(10, 20).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    components.count_label_propagation_changes(chain_df, 5)
    path_counts = [
        sum(map(int, re.findall(r"InMemoryFileIndex\((\d+) paths", plan)))
        for plan in plans
    ]
    assert path_counts == [0, 1, 3, 3, 3, 3]


def test_field_profiling_avoids_python_udfs_and_shuffles_only_counts(
    spark, shop, monkeypatch
):
    plans = capture_materialised_plans(monkeypatch, exports)
    exports.flexible_document_fields(spark, shop)
    (plan,) = plans
    assert (
        "Python" not in plan and len(re.findall(r"Aggregate\(keys?=\[path", plan)) == 2
    )
