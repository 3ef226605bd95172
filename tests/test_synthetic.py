"""Test that synthetic data contains exactly the documented faults."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

from tests.support import records, collect_sorted_rows
from tillwatch.plans.documents.exports import classify_orders
from tillwatch.plans.medallion import bronze
from tillwatch.plans.medallion.clickstream import build_schema_drift_report
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.versions import summarize_batch_quality
from tillwatch.plans.synthetic.fault_drills import synthetic_fault_batches
from tillwatch.plans.synthetic.shop_data import ShopGenerator, synthetic_landing_data
from tillwatch.sources.formats import read_files
from tillwatch.sources.raw import read_raw
from tillwatch.streaming.payments import classify_payments, get_payment_topic


def test_synthetic_transactions_follow_generation_rules(spark, shop, lake):
    rows = records(synthetic_landing_data(spark, shop, lake))
    num_customers, num_products, num_transactions = (
        read_raw(spark, shop, f"raw_{name}").count()
        for name in ("customers", "products", "transactions")
    )
    id_counts = Counter(row["transaction_id"] for row in rows)
    assert id_counts == {
        txn_id: 1 if txn_id % 4999 else 2 for txn_id in range(num_transactions)
    }
    assert bronze.TRANSACTIONS.read(lake).count() == len(rows)

    device_by_customer = {}
    for row in rows:
        assert (
            0 <= row["customer_id"] < num_customers
            and 0 <= row["product_id"] < num_products
        )
        assert "2026-03-01" <= row["event_ts"] < "2026-03-08"
        assert (
            device_by_customer.setdefault(row["customer_id"], row["device_id"])
            == row["device_id"]
        )
        assert (row["amount"] == "N/A") == (row["transaction_id"] % 997 == 0)
        if row["amount"] != "N/A":
            amount = Decimal(row["amount"])
            is_sampled_transfer = (
                row["payment_channel"] == "transfer" and row["transaction_id"] % 97 == 0
            )
            assert 1 <= amount < 2001 and row["is_fraud"] == str(
                int(amount > 1750 or is_sampled_transfer)
            )


def test_generated_rows_are_deterministic_per_seed(spark):
    generator = ShopGenerator(spark, 20, 5, 200, 0)
    assert collect_sorted_rows(generator.transactions()) == collect_sorted_rows(
        generator.transactions()
    )
    assert collect_sorted_rows(generator.transactions()) != collect_sorted_rows(
        replace(generator, seed=1).transactions()
    )


def test_next_release_adds_field_event_type_and_one_duplicate(spark):
    generator = ShopGenerator(spark, 20, 5, 0, 300)
    findings = collect_sorted_rows(
        build_schema_drift_report(generator.events(), generator.next_release_events())
    )
    assert [row[1] for row in findings] == ["all", "refund", "app_version"]
    assert findings[0][2:] == (101, 100)


def test_jobs_detect_exactly_the_injected_faults(spark, shop, shop_lake, lake):
    counts_by_kind = Counter(
        row["kind"] for row in records(synthetic_fault_batches(spark, shop, lake))
    )
    num_blocks = counts_by_kind["orders"] // 33
    dimensions = Dimensions.from_lake(shop_lake)
    assert num_blocks > 1
    assert counts_by_kind == {
        "transactions": 156 * num_blocks,
        "payments": 11 * num_blocks,
        "orders": 33 * num_blocks,
    }

    def count_per_block(classified_df, column: str = "quality_reason") -> dict:
        return {
            value: count / num_blocks
            for value, count in collect_sorted_rows(
                classified_df.groupBy(column).count()
            )
        }

    quality_df = summarize_batch_quality(bronze.BATCHES.read(lake), dimensions).drop(
        "rejection_rate"
    )
    expected_counts = (52 * num_blocks, num_blocks, 49 * num_blocks, 2 * num_blocks)
    assert collect_sorted_rows(quality_df) == [
        (f"batch_00{batch_number}", *expected_counts) for batch_number in (2, 3, 4)
    ]

    events_df = classify_payments(get_payment_topic(lake).read(), dimensions)
    assert count_per_block(events_df) == {
        None: 9,
        "INVALID_AMOUNT": 1,
        "UNKNOWN_CUSTOMER": 1,
    }

    lines_df = read_files(spark, [lake.landing("orders_jsonl").path], "text").toDF(
        "raw_json"
    )
    orders_df = classify_orders(lines_df)
    expected_reasons = {
        None: 27,
        "INVALID_JSON": 2,
        "NOT_AN_OBJECT": 1,
        "INVALID_TOTAL": 3,
    }
    expected_coupon_states = {None: 6, "absent": 9, "null": 6, "empty": 6, "set": 6}
    assert (count_per_block(orders_df), count_per_block(orders_df, "coupon_state")) == (
        expected_reasons,
        expected_coupon_states,
    )
