"""Tests for the medallion batch job, end to end (landing to audit table) and per layer."""

import math
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tests.support import (
    make_master_tables,
    purchase,
    records,
    run_sql,
    collect_sorted_rows,
    parse_utc,
    version,
    write_raw_tables,
)
from tillwatch.operators.quality import DataQualityError
from tillwatch.plans.medallion import (
    bronze,
    clickstream,
    gold,
    job,
    quarantine,
    silver,
    validation,
)
from tillwatch.plans.medallion.dimensions import PRODUCTS
from tillwatch.plans.medallion.preflight import check_table_health
from tillwatch.sources.lake import Lake, MissingInputError
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import SCHEMAS, read_raw

SECOND_DAY = "2026-03-08 00:00:00"
THIRD_DAY = "2026-03-09 00:00:00"
# A correction, a new purchase, an unparseable amount and a late-arriving customer.
SECOND_BATCH = [
    version(1, 2, SECOND_DAY, amount="20.00"),
    version(3, 2, SECOND_DAY),
    version(4, 2, SECOND_DAY, amount="N/A"),
    version(5, 2, SECOND_DAY, customer_id="2"),
]
THIRD_BATCH = [
    version(1, 3, THIRD_DAY, amount="30.00"),
    version(6, 3, THIRD_DAY, amount="0"),
    version(None, 3, THIRD_DAY),
]


@pytest.fixture
def landed(spark, lake, tmp_path):
    """Return a lake with two purchases and the second batch in its landing zone."""
    tables = {
        "raw_transactions": [purchase(1), purchase(2)],
        "transaction_batches": SECOND_BATCH,
    }
    raw_dir = write_raw_tables(tmp_path / "raw", **tables, **make_master_tables())
    bronze.land_sales(lake, bronze.Bronze.from_raw(spark, raw_dir))
    return lake


def land_rows(lake, source, raw_table: str, rows: list[tuple]) -> None:
    source.land(lake, create_literal_df(lake.spark, rows, SCHEMAS[raw_table]))


def delete_by_key(table, key: str, value: int) -> None:
    table.change([key], table.read().limit(0), table.read().where(f"{key} = {value}"))


def stop(*_):
    raise InterruptedError


def get_silver_amounts(lake) -> dict[int, Decimal]:
    return dict(
        collect_sorted_rows(
            lake.table(silver.TRANSACTIONS).read().select("transaction_id", "amount")
        )
    )


def test_later_batch_applies_corrections_and_releases_quarantined_rows(landed):
    job.run_medallion(landed, "batch_002", "monday")
    assert get_silver_amounts(landed) == {1: 20, 2: 10, 3: 10}

    land_rows(landed, bronze.BATCHES, "transaction_batches", THIRD_BATCH)
    land_rows(
        landed,
        bronze.CUSTOMERS,
        "raw_customers",
        make_master_tables(2)["raw_customers"],
    )
    audit_df = job.run_medallion(landed, "batch_003", "tuesday")
    assert get_silver_amounts(landed) == {1: 30, 2: 10, 3: 10, 5: 10}
    assert collect_sorted_rows(
        audit_df.select("job_run_id", "quarantine_rows", "idempotence_compared")
    ) == [
        ("monday", 2, False),
        ("tuesday", 3, False),
    ]


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, landed, tmp_path, monkeypatch
):
    def land_product(price: str, day: str) -> None:
        land_rows(
            landed,
            bronze.PRODUCTS,
            "raw_products",
            [("2", "home", Decimal(price), parse_utc(day))],
        )

    land_product("3.00", "2026-03-01")
    land_rows(
        landed, bronze.TRANSACTIONS, "raw_transactions", [purchase(8, product_id="2")]
    )
    land_rows(
        landed, bronze.BATCHES, "transaction_batches", [version(None, 2, SECOND_DAY)]
    )
    bronze.ingest(landed)
    silver.refresh_silver(landed)

    # An invalid correction, a corrected reject, a late-arriving customer and a withdrawn product.
    third_batch = [
        version(2, 3, THIRD_DAY, amount="N/A"),
        version("04", 3, THIRD_DAY),
        *THIRD_BATCH,
    ]
    land_rows(landed, bronze.BATCHES, "transaction_batches", third_batch)
    land_rows(
        landed,
        bronze.CUSTOMERS,
        "raw_customers",
        make_master_tables(2)["raw_customers"],
    )
    land_product("0.00", "2026-03-09")
    bronze.ingest(landed)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(silver, "typed_transactions", stop)
        silver.refresh_silver(landed)
    silver.refresh_silver(landed)

    rebuilt_lake = Lake(spark, str(tmp_path / "at-once"))
    silver.build_silver(rebuilt_lake, bronze.Bronze.from_lake(landed))
    assert get_silver_amounts(landed) == {1: 30, 3: 10, 4: 10, 5: 10}
    for table_name in (silver.TRANSACTIONS, quarantine.QUARANTINE):
        incremental_rows, rebuilt_rows = (
            collect_sorted_rows(
                lake.table(table_name)
                .read()
                .drop("written_in_run", "processed_at", "rejected_at")
            )
            for lake in (landed, rebuilt_lake)
        )
        assert incremental_rows == rebuilt_rows


def test_stored_rows_have_write_timestamps(landed):
    started_at = datetime.now(timezone.utc)
    job.run_medallion(landed, "batch_002", "monday")
    timestamp_columns = {
        silver.TRANSACTIONS: "processed_at",
        quarantine.QUARANTINE: "rejected_at",
        gold.BATCH_SUMMARY: "refreshed_at",
    }
    for table_name, column in timestamp_columns.items():
        timestamps = [row[column] for row in records(landed.table(table_name).read())]
        assert timestamps and all(
            started_at <= ts <= datetime.now(timezone.utc) for ts in timestamps
        )


def test_rerun_recovers_from_interruption_between_table_writes(landed, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(silver, "typed_transactions", stop)
        job.run_medallion(landed, "batch_002", "stopped")
    assert landed.holds(quarantine.QUARANTINE) and not landed.holds(silver.TRANSACTIONS)

    audit_df = job.run_medallion(landed, "batch_002", "again")
    assert collect_sorted_rows(
        audit_df.select("job_run_id", "silver_rows", "quarantine_rows")
    ) == [("again", 3, 2)]


def test_failed_validation_writes_no_audit_row(landed):
    job.run_medallion(landed, "batch_002", "sound")
    with pytest.raises(DataQualityError, match="batch_arrived_in_bronze"):
        validation.validate(landed, "batch_009", "never delivered")

    land_rows(
        landed, bronze.BATCHES, "transaction_batches", [version(7, 2, SECOND_DAY)]
    )
    with pytest.raises(DataQualityError, match="again changed silver_rows"):
        job.run_medallion(landed, "batch_002", "changed")
    assert landed.table(validation.AUDIT).read().count() == 1


def test_reconciliation_detects_stale_gold(spark, landed, tmp_path):
    job.run_medallion(landed, "batch_002", "sound")
    delete_by_key(landed.table(silver.TRANSACTIONS), "transaction_id", 2)
    failed_df = job.reconciliation_checks(spark, str(tmp_path), landed).where(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_df.drop("passed")) == [
        ("gold_reconciles_amount", 40, 30),
        ("gold_reconciles_rows", 3, 2),
    ]


def test_tasks_report_invalid_or_missing_inputs(lake):
    with pytest.raises(ValueError, match="batch_ and 3 to 6 digits"):
        job.run_medallion(lake, "batch_2", "run")
    with pytest.raises(MissingInputError, match="customers_csv, products_parquet"):
        job.run_medallion(lake, "batch_002", "run")
    with pytest.raises(MissingInputError, match="bronze_customers, bronze_products"):
        silver.refresh_silver(lake)
    with pytest.raises(
        MissingInputError, match="silver_transactions, silver_quarantine"
    ):
        gold.build_gold(lake)


def test_preflight_flags_transactions_with_missing_product(landed):
    bronze.ingest(landed)
    silver.refresh_silver(landed)
    assert (
        check_table_health(silver.Silver.from_lake(landed)).where("passed").count() == 3
    )
    delete_by_key(landed.table(PRODUCTS), "product_id", 1)
    failed_df = check_table_health(silver.Silver.from_lake(landed)).where("NOT passed")
    assert collect_sorted_rows(failed_df.select("table_name")) == [
        (PRODUCTS,),
        (silver.TRANSACTIONS,),
    ]


def test_initial_load_keeps_all_rows_and_is_idempotent(spark, shop, lake):
    sources = {
        "customers_csv": ("raw_customers", "customer_id"),
        "events_json": ("web_events", "event_id"),
        "products_parquet": ("raw_products", "product_id"),
        "transactions_csv": ("raw_transactions", "transaction_id"),
    }
    expected = []
    for source, (table, key) in sources.items():
        ids = run_sql(f"SELECT {key} FROM {table}", shop)[key].to_pylist()
        non_empty_ids = [value for value in ids if value not in (None, "")]
        expected.append(
            (source, len(ids), len(ids) - len(non_empty_ids), len(set(non_empty_ids)))
        )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                bronze.bronze_initial_load(spark, shop, lake).drop("file_count")
            )
            == expected
        )

    events_df = read_raw(spark, shop, "web_events")
    assert collect_sorted_rows(
        lake.table("bronze_events").read().select(events_df.columns)
    ) == collect_sorted_rows(events_df)
    details_df = lake.table("bronze_table_details").read()
    assert (
        details_df.where(
            "version = 1 AND format = 'parquet' AND size_bytes > 0"
        ).count()
        == 4
    )


def test_schema_drift_report_compares_batch_with_history(spark):
    history_df = create_literal_df(
        spark,
        [(1, "view", 1, {"platform": "web"})],
        "event_id int, event_type string, price int, context struct<platform: string>",
    )
    batch_df = create_literal_df(
        spark,
        [
            (2, "View", "1", {"a.b": 1}),
            (2, "View", None, None),
            (None, "view", "3", {}),
        ],
        "event_id int, event_type string, price string, context struct<`a.b`: int>",
    )
    assert collect_sorted_rows(
        clickstream.build_schema_drift_report(history_df, batch_df)
    ) == [
        ("batch_total", "all", 3, 1),
        ("changed_type", "price", 2, 1),
        ("missing_field", "context.platform", 0, 0),
        ("new_event_type", "View", 2, 1),
        ("new_field", "context.a.b", 1, 1),
    ]


def test_schema_diff_detects_v2_event_changes(spark, shop):
    findings = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(clickstream.event_schema_diff(spark, shop))
    }
    conditions = {
        ("batch_total", "all"): "true",
        ("new_field", "app_version"): "app_version IS NOT NULL",
        ("new_event_type", "refund"): "event_type = 'refund'",
    }
    for finding, condition in conditions.items():
        count_query = f"SELECT count(*), count(DISTINCT event_id) FROM web_events_v2 WHERE {condition}"
        assert findings[finding] == tuple(
            run_sql(count_query, shop).to_pylist()[0].values()
        )


def test_merge_events_is_idempotent(spark, shop):
    batch_df = read_raw(spark, shop, "web_events_v2")
    merged_df = clickstream.merge_events(read_raw(spark, shop, "web_events"), batch_df)
    assert collect_sorted_rows(
        clickstream.merge_events(merged_df, batch_df)
    ) == collect_sorted_rows(merged_df)
