"""Generate input data with injected faults to test how the jobs handle them.

A dataset consists of any number of blocks. Each block contains every fault once, labelled in
`planted_fault`, so the expected result is known at any scale. Valid rows use real customer, product
and transaction ids, and therefore pass validation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.hashing import seeded_randint, seeded_choice
from tillwatch.functions.parsing import read_integer
from tillwatch.functions.utc import format_utc
from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.operators.ordering import with_row_number
from tillwatch.plans.medallion.bronze import land_batches
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.synthetic.shop_data import (
    DAYS,
    LOAD_TIME,
    random_amount,
    generate_ids,
)
from tillwatch.session import run_concurrently
from tillwatch.shop import (
    CATEGORIES,
    COUNTRIES,
    LARGE_PURCHASE_THRESHOLD,
    PAYMENT_CHANNELS,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.landing import land
from tillwatch.sources.raw import BATCH_COLUMNS, read_raw
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.payments import get_payment_topic
from tillwatch.streaming.windows import ALLOWED_LATENESS, SESSION_GAP, WINDOW_STEP

# Layout of a transaction block: each injected fault follows 12 valid purchases.
BATCH_FAULT_TYPES = (
    "repeated_row",
    "unknown_customer",
    "correction",
    "unreadable_amount",
)
BATCH_BLOCK = tuple(row for fault in BATCH_FAULT_TYPES for row in (*[None] * 12, fault))

STREAM_START = LOAD_TIME + timedelta(days=DAYS)


class PaymentSpec(NamedTuple):
    """Spec for one streamed payment record. Records with the same `event` are duplicates."""

    arrival: int
    event: int
    second: int
    buyer: int
    planted_fault: str | None = None


def build_stream_block(
    window: int, lateness: int, session_gap: int
) -> list[PaymentSpec]:
    """Build five arrivals that test both sides of the window, lateness and session boundaries.

    Durations are in seconds. The first arrival leaves the watermark in the middle of a window.
    Event n has an amount of 2**n, so any total identifies exactly which events it includes.
    """
    boundary = window * (1 + math.ceil(session_gap / window))
    watermark = boundary + window // 2
    max_event_time = watermark + lateness
    too_late = min(boundary - 1, watermark - session_gap)
    return [
        PaymentSpec(1, 0, boundary - 1, 1, "last_second_of_window"),
        PaymentSpec(1, 1, boundary, 1, "first_second_of_window"),
        PaymentSpec(1, 2, max_event_time, 2),
        PaymentSpec(2, 3, max_event_time + 10 * lateness, 0, "unknown_customer"),
        PaymentSpec(2, 2, max_event_time, 2, "retry"),
        PaymentSpec(3, 4, too_late, 0, "too_late"),
        PaymentSpec(3, 5, max(boundary, too_late + 1), 0, "late_beside_too_late"),
        PaymentSpec(3, 6, max_event_time, 1, "unreadable_amount"),
        PaymentSpec(4, 7, max_event_time + session_gap, 2, "pause_of_the_gap"),
        PaymentSpec(
            4, 8, max_event_time + 2 * session_gap + 1, 2, "pause_beyond_the_gap"
        ),
        PaymentSpec(
            5,
            9,
            max_event_time + 3 * session_gap + window + lateness,
            0,
            "clock_signal",
        ),
    ]


STREAM_BLOCK = build_stream_block(
    *(
        int(pd.Timedelta(n).total_seconds())
        for n in (WINDOW_STEP, ALLOWED_LATENESS, SESSION_GAP)
    )
)


class OrderSpec(NamedTuple):
    """Spec for one order. `total` and `line` are format strings for its total and JSON line."""

    version: int = 2
    item_count: int = 1
    coupon: str | None = None
    total: str = "%s"
    line: str = "%s"
    planted_fault: str | None = None


# Valid orders in every schema variation, followed by one order for each kind of malformed input.
ORDER_BLOCK = (
    *(OrderSpec(1, item_count) for item_count in range(3)),
    *(
        OrderSpec(2, item_count, coupon, total)
        for item_count in range(3)
        for coupon in ('"THANKS"', '""', "null", None)
        for total in ("%s", '" %s "')
    ),
    OrderSpec(total='"%s USD"', planted_fault="total_with_currency"),
    OrderSpec(total="null", planted_fault="null_total"),
    OrderSpec(total="10000000000%s", planted_fault="total_too_large"),
    OrderSpec(line="[%s]", planted_fault="wrapped_in_array"),
    OrderSpec(line="%.60s", planted_fault="cut_line"),
    OrderSpec(line="%1$s%1$s", planted_fault="missing_line_break"),
)

# The job generates one block of each kind per this many transactions in the initial load.
TRANSACTIONS_PER_BLOCK = 1000

MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class IdPool:
    """The distinct values of an id column, indexed so that generated rows can sample from them.

    `first_unused` is the start of the largest range of unused ids, usually the maximum id plus one.
    """

    column: str
    slots: DataFrame
    size: int
    first_unused: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdPool:
        """Build a pool from a bigint column without collecting its ids to the driver."""
        ids = df.select(column).dropna().distinct()
        slots = materialize(with_row_number(ids, "slot", [F.col(column)]), "id-pool")
        next_ids = slots.selectExpr("slot - 1 AS slot", f"{column} AS next_id")
        gap_sort_key = F.expr(
            f"struct(double(nvl(next_id, {MAX_ID})) - {column}, slot)"
        )
        gaps = slots.join(next_ids, "slot", "left")
        size, last_used = gaps.agg(F.count("*"), F.max_by(column, gap_sort_key)).first()
        return cls(column, slots, size, (last_used or 0) + 1)

    def pick(self, df: DataFrame, key_expr: str) -> DataFrame:
        """Assign each row an id from the pool. Rows with equal `key_expr` get the same id."""
        with_slot = df.withColumn(
            "slot", F.expr(f"pmod({key_expr}, {max(1, self.size)}) + 1")
        )
        return join_dimension(with_slot, self.slots, "slot").drop("slot")


def transaction_batches(
    customers: IdPool,
    products: IdPool,
    transactions: IdPool,
    batch_numbers: Sequence[int],
    blocks: int,
) -> DataFrame:
    """Generate daily batches in the raw string schema, with two invalid versions per block."""
    df = _generate_block_rows(
        customers, blocks * len(batch_numbers), planted_fault=BATCH_BLOCK
    ).selectExpr(
        "*",
        f"array({', '.join(map(str, batch_numbers))})[int(block div {blocks})] AS batch",
        "if(planted_fault <=> 'repeated_row', id - position, id) AS serial",
    )
    df = products.pick(customers.pick(df, "xxhash64(serial, 0)"), "xxhash64(serial, 1)")
    day_start = int(LOAD_TIME.timestamp()) + F.col("batch").cast("bigint") * 86_400
    epoch_seconds = day_start + seeded_randint(86_400, "serial", "second")
    enriched = transactions.pick(df, "block").select(
        "*",
        format_utc(F.timestamp_seconds(epoch_seconds)).alias("event_ts"),
        format_utc(F.timestamp_seconds(epoch_seconds + 3600)).alias("updated_at"),
        random_amount(1, 2000, "serial", "amount").alias("paid"),
        seeded_choice(PAYMENT_CHANNELS, "serial", "channel").alias("payment_channel"),
    )
    new_id = f"{transactions.first_unused} + serial"
    return enriched.selectExpr(
        f"string(if(planted_fault = 'correction', transaction_id, {new_id})) AS transaction_id",
        f"{_customer_id_expr(customers)} AS customer_id",
        "string(product_id) AS product_id",
        "event_ts",
        "if(planted_fault = 'unreadable_amount', 'N/A', string(paid)) AS amount",
        "payment_channel",
        "'drill-' || customer_id AS device_id",
        f"if(paid > {LARGE_PURCHASE_THRESHOLD}, '1', '0') AS is_fraud",
        "format_string('batch_%03d', batch) AS source_batch_id",
        "updated_at",
        "planted_fault",
    )


def generate_stream_arrivals(
    customers: IdPool, products: IdPool, blocks: int
) -> DataFrame:
    """Generate payment JSON lines from `STREAM_BLOCK`, once per block, with a channel per buyer."""
    df = _generate_block_rows(customers, blocks, **_transpose_block(STREAM_BLOCK))
    is_control = "planted_fault <=> 'clock_signal'"
    event_time = F.timestamp_seconds(int(STREAM_START.timestamp()) + F.col("second"))
    enriched = df.withColumns(
        {
            "event_ts": format_utc(event_time),
            "channel": F.lit(list(PAYMENT_CHANNELS))[F.col("buyer")],
            "batch": F.format_string("stream_%03d", "arrival"),
        }
    )
    buyer_key = f"{len(PAYMENT_CHANNELS)} * block + buyer"
    return products.pick(customers.pick(enriched, buyer_key), "block").selectExpr(
        "id AS line_id",
        "arrival",
        "batch || '.jsonl' AS source_file",
        f"""to_json(struct(
            format_string('drill-%d-%d', block, event) AS event_id, event_ts,
            {_customer_id_expr(customers)} AS customer_id, string(product_id) AS product_id,
            CASE WHEN {is_control} THEN '0' WHEN planted_fault = 'unreadable_amount' THEN '12,50'
                 ELSE string(shiftleft(1, event)) END AS amount,
            if({is_control}, 'control', channel) AS payment_channel, '0' AS is_fraud,
            if({is_control}, 'control', 'purchase') AS event_type, batch AS source_batch_id
        )) AS raw_json""",
        "planted_fault",
    )


def generate_order_lines(customers: IdPool, products: IdPool, blocks: int) -> DataFrame:
    """Generate nested orders as JSON lines, covering each `ORDER_BLOCK` case once per block."""
    df = _generate_block_rows(customers, blocks, **_transpose_block(ORDER_BLOCK))
    epoch_seconds = int(LOAD_TIME.timestamp()) + seeded_randint(86_400, "id", "second")
    enriched = products.pick(
        customers.pick(df, "xxhash64(id, 0)"), "xxhash64(id, 1)"
    ).select(
        "*",
        format_utc(F.timestamp_seconds(epoch_seconds)).alias("created_at"),
        (1 + seeded_randint(4, "id", "quantity")).alias("quantity"),
        random_amount(1, 2000, "product_id", "price").alias("unit_price"),
        seeded_choice(CATEGORIES, "product_id", "category").alias("category"),
        seeded_choice(COUNTRIES, "customer_id", "country").alias("country"),
        seeded_choice(PAYMENT_CHANNELS, "id", "method").alias("method"),
        (seeded_randint(100, "id", "score") / 100).alias("score"),
    )
    # SQL nulls are omitted from the JSON, while a variant can be a number, string or explicit null.
    order_expr = """to_json(struct(
        'drill-' || id AS order_id, version AS schema_version, created_at, 'drill' AS status,
        string(customer_id) AS customer_id,
        struct('Buyer ' || customer_id AS name, country,
               if(version = 2, 'none', NULL) AS loyalty_level) AS customer_snapshot,
        struct(country, 'Testville' AS city) AS shipping,
        array_repeat(
            struct(string(product_id) AS product_id, 'Article ' || product_id AS name, category,
                   quantity, unit_price),
            item_count) AS items,
        parse_json(format_string(total, string(item_count * quantity * unit_price))) AS total,
        'USD' AS currency, struct(method) AS payment, struct(score) AS risk,
        if(version = 2, struct('drill-' || customer_id AS id, 'web' AS platform), NULL) AS device,
        parse_json(coupon) AS coupon
    ))"""
    line_expr = f"format_string(line, {order_expr}) AS raw_json"
    return enriched.selectExpr("id AS line_id", line_expr, "planted_fault")


def synthetic_fault_batches(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land three transaction batches, five stream arrivals and an order export with known faults.

    Their size scales with the initial load. Returns every generated line with its `kind`,
    `delivery` and `planted_fault`.
    """
    lake, dimensions = lake or Lake.scratch(spark), Dimensions.from_raw(spark, data_dir)
    initial_load = read_raw(spark, data_dir, "raw_transactions")
    sources = {
        "customer_id": dimensions.customers,
        "product_id": dimensions.products,
        "transaction_id": initial_load.withColumn(
            "transaction_id", read_integer("transaction_id")
        ),
    }
    pool_tasks = [partial(IdPool.of, df, column) for column, df in sources.items()]
    customers, products, transactions = run_concurrently(spark, pool_tasks)
    blocks = max(1, math.ceil(transactions.size / TRANSACTIONS_PER_BLOCK))

    batches = transaction_batches(customers, products, transactions, (2, 3, 4), blocks)
    arrivals = generate_stream_arrivals(customers, products, blocks)
    orders = generate_order_lines(customers, products, blocks)
    run_concurrently(
        spark,
        [
            lambda: list(land_batches(lake, batches.select(*BATCH_COLUMNS))),
            lambda: get_payment_topic(lake).publish_all(
                arrivals.drop("planted_fault"), "arrival"
            ),
            lambda: land(
                lake, orders.select("raw_json"), lake.landing("orders_jsonl"), "text"
            ),
        ],
    )
    csv_line = f"to_csv(struct({', '.join(BATCH_COLUMNS)}))"
    outputs = [
        batches.selectExpr(
            "'transactions'", "source_batch_id", "planted_fault", csv_line
        ),
        arrivals.selectExpr("'payments'", "source_file", "planted_fault", "raw_json"),
        orders.selectExpr("'orders'", "'orders_jsonl'", "planted_fault", "raw_json"),
    ]
    return union_by_name(
        [df.toDF("kind", "delivery", "planted_fault", "line") for df in outputs]
    )


def _generate_block_rows(pool: IdPool, blocks: int, **columns: Sequence) -> DataFrame:
    """Generate a row per position in each block, with `id`, `block`, `position` and `columns`."""
    (block_size,) = {len(values) for values in columns.values()}
    column_exprs = {
        name: F.lit(list(values))[F.col("position")] for name, values in columns.items()
    }
    return (
        generate_ids(pool.slots.sparkSession, blocks * block_size)
        .selectExpr(
            "id", f"id div {block_size} AS block", f"int(id % {block_size}) AS position"
        )
        .withColumns(column_exprs)
    )


def _transpose_block(block: Sequence[NamedTuple]) -> dict[str, tuple]:
    return dict(zip(block[0]._fields, zip(*block)))


def _customer_id_expr(customers: IdPool) -> str:
    return f"string(if(planted_fault = 'unknown_customer', {customers.first_unused}, customer_id))"
