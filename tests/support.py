"""Helpers for comparing results and for building small raw tables."""

import json
import math
import os
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.catalog import jobs
from tillwatch.sources.raw import SCHEMAS
from tillwatch.statements import get_sql_statement

EVENT_SCHEMA = (
    "event_id bigint, customer_id bigint, product_id bigint, event_type string, "
    "event_ts timestamp, context struct<platform: string, session_id: string>"
)
RAW_SCHEMAS = SCHEMAS | {
    "web_events": EVENT_SCHEMA,
    "web_events_v2": f"{EVENT_SCHEMA}, app_version string",
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_raw_tables(
    output_dir: Path, base_dir: str | None = None, **tables: list[tuple]
) -> str:
    """Write every raw table as Parquet, appending the given rows to those from `base_dir`, if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in RAW_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            pq.read_table(f"{base_dir}/{name}.parquet").to_pylist() if base_dir else []
        )
        rows += [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def purchase(transaction_id: int | str | None, **changes: str | None) -> tuple:
    """Build an initial-load transaction row, valid by default, for customer 1 and product 1."""
    defaults = {
        "customer_id": "1",
        "product_id": "1",
        "event_ts": "2026-03-02 10:00:00",
        "amount": "10.00",
        "payment_channel": "card",
        "device_id": "phone",
        "is_fraud": "0",
    }
    return (
        None if transaction_id is None else str(transaction_id),
        *(defaults | changes).values(),
    )


def version(
    transaction_id: int | str | None, batch: int, updated_at: str | None, **changes
) -> tuple:
    """Build a transaction row for an incremental batch."""
    return (*purchase(transaction_id, **changes), f"batch_{batch:03d}", updated_at)


def make_payment(line_id: int, batch: int, clock: str, **changes) -> tuple:
    """Build a raw payment row dated 2026-03-12, valid by default, for customer 1 and product 1."""
    event = {
        "event_id": f"event-{line_id}",
        "event_ts": f"2026-03-12T{clock}Z",
        "customer_id": "1",
        "product_id": "1",
        "amount": "10.00",
        "payment_channel": "card",
        "is_fraud": "0",
        "event_type": "purchase",
        "source_batch_id": f"stream_{batch:03d}",
    }
    return (line_id, batch, f"in/stream_{batch:03d}.jsonl", json.dumps(event | changes))


def make_master_tables(num_customers: int = 1) -> dict[str, list[tuple]]:
    """Build raw master data with customer IDs starting at 1 and a single product with ID 1."""
    loaded_at = parse_utc("2026-03-01")
    return {
        "raw_customers": [
            (str(customer_id), "AR", "new", "2025-01-01", None, loaded_at)
            for customer_id in range(1, num_customers + 1)
        ],
        "raw_products": [("1", "books", Decimal("5.00"), loaded_at)],
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query and return its rows with UTC timestamps."""
    table = run_sql(get_sql_statement(name), data_dir)
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def run_jobs(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Return a future per job. Jobs run concurrently because small ones leave most cores idle."""

    def run_job(name: str) -> pa.Table:
        return jobs()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples with UTC timestamps."""
    return sorted((tuple(row.values()) for row in records(df)), key=_order)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for doubles only."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = (
        sorted(map(_normalise_value, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(get_sql_statement(name), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _order(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_order, value)))
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
