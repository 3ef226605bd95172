"""Store each purchase exactly once despite producer retries, restarts and checkpoint loss."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.dedup import earliest_per_key
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.merge import insert_if_absent
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.lake import Lake, Table
from tillwatch.streaming.clock import with_watermarked_clock
from tillwatch.streaming.payments import load_payments, filter_valid_purchases
from tillwatch.streaming.tables import RunReport, StreamTable, Topic, run_foreach_batch
from tillwatch.streaming.windows import ALLOWED_LATENESS

PURCHASE_COLUMNS = (
    "event_id",
    "event_ts",
    "customer_id",
    "amount",
    "payment_channel",
    "source_batch_id",
)
_STREAM_ORDER_COLUMNS = ("arrival", "line_id")

Sink = Callable[[DataFrame, Table, HadoopPath], RunReport]


def deduplicate_events(purchases: DataFrame) -> DataFrame:
    """Deduplicate a stream by event id, keeping each id in state until the watermark passes.

    Spark shuffles every duplicate to the task that holds the id's state. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a retry storm does not skew one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Keep the latest record per id so that this step does not hold back the watermark.
            ordered = batch.sort_by([("event_ts", "descending")])
            ids = ordered["event_id"]
            yield ordered.take(pc.index_in(ids.unique(), value_set=ids))

    watermarked = with_watermarked_clock(
        purchases.mapInArrow(deduplicate_batches, purchases.schema), ALLOWED_LATENESS
    )
    return watermarked.dropDuplicatesWithinWatermark(["event_id"]).drop("clock")


def append_all(purchases: DataFrame, table: Table, progress: HadoopPath) -> RunReport:
    """Append every micro-batch to the table. Losing the checkpoint duplicates the rows."""
    return run_foreach_batch(purchases, lambda batch, _: table.append(batch), progress)


def merge_new(purchases: DataFrame, table: Table, progress: HadoopPath) -> RunReport:
    """Insert the first record for each event id not yet in the table, however late it arrives.

    Ids are checked against the target table, so replaying any part of the stream is idempotent.
    """

    def merge_batch(batch: DataFrame, _: int) -> None:
        deduplicated = earliest_per_key(batch, ["event_id"], _STREAM_ORDER_COLUMNS)
        insert_if_absent(table, deduplicated.select(*PURCHASE_COLUMNS), ["event_id"])

    return run_foreach_batch(purchases, merge_batch, progress)


def audit_delivery_guarantees(lake: Lake, purchases: DataFrame) -> DataFrame:
    """Write a purchase stream to three sinks and count their rows after each scenario."""

    def run_scenarios(
        sink: Sink, stream: DataFrame, name: str, scenarios: dict[str, str]
    ) -> DataFrame:
        table, metrics = lake.table(name), []
        for scenario, checkpoint_name in scenarios.items():
            sink(stream, table, lake.progress(f"{name}_{checkpoint_name}"))
            metrics.append(
                table.read().selectExpr(
                    f"'{scenario}' AS scenario",
                    "count(*) AS sink_rows",
                    "count(DISTINCT event_id) AS distinct_events",
                    "count(*) - count(DISTINCT event_id) AS excess_rows",
                )
            )
        return union_by_name(metrics)

    events = purchases.select(*PURCHASE_COLUMNS)
    # Map each scenario to the checkpoint it starts from.
    naive_scenarios = {"naive_append": "first"}
    dedup_scenarios = {
        "deduplicated": "first",
        "restart": "first",
        "lost_progress_append": "fresh",
    }
    merge_scenarios = {"merge_first": "first", "merge_lost_progress": "fresh"}
    audits = [
        lambda: run_scenarios(
            append_all, events, "purchases_appended", naive_scenarios
        ),
        lambda: run_scenarios(
            append_all,
            deduplicate_events(events),
            "purchases_deduplicated",
            dedup_scenarios,
        ),
        lambda: run_scenarios(
            merge_new, purchases, "purchases_merged", merge_scenarios
        ),
    ]
    return union_by_name(run_concurrently(lake.spark, audits))


def stream_dedup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate producer retries in a purchase backlog; a subsequent restart adds no rows."""
    lake = lake or Lake.scratch(spark)
    backlog = _read_backlog_stream(spark, data_dir, lake).select(*PURCHASE_COLUMNS)
    table = StreamTable(lake, "purchases_without_retries", deduplicate_events(backlog))
    table.catch_up()
    table.catch_up()
    return table.read()


def stream_idempotent_sink(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge purchases one arrival at a time, then replay the stream with a fresh checkpoint."""
    lake = lake or Lake.scratch(spark)
    purchases = _load_purchases(spark, data_dir)
    topic = Topic(lake, "purchases", purchases.schema)
    table = lake.table("purchases_stored_once")
    for _ in topic.publish_each(purchases, "arrival"):
        merge_new(topic.stream(), table, lake.progress(table.name))
    merge_new(topic.stream(), table, lake.progress("replays").unique_child())
    return table.read() if table.exists() else topic.read().select(*PURCHASE_COLUMNS)


def stream_delivery_guarantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how retries, a restart and checkpoint loss affect append and merge sinks."""
    lake = Lake.scratch(spark)
    return audit_delivery_guarantees(lake, _read_backlog_stream(spark, data_dir, lake))


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = filter_valid_purchases(load_payments(spark, data_dir))
    return purchases.select(*_STREAM_ORDER_COLUMNS, *PURCHASE_COLUMNS)


def _read_backlog_stream(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Publish all unpublished purchases as one delivery and return the backlog topic's stream."""
    purchases = _load_purchases(spark, data_dir)
    topic = Topic(lake, "purchase_backlog", purchases.schema)
    if delivery_count := len(topic.folder.names()):
        purchases = purchases.join(
            topic.read(), [*_STREAM_ORDER_COLUMNS, "event_id"], "left_anti"
        )
    topic.publish(purchases, delivery_count)
    return topic.stream()
