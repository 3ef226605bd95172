"""End-to-end payment pipeline: JSON Lines files to bronze, silver, gold windows and a run log."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import money_sum_or_zero, sum_or_zero
from tillwatch.operators.dedup import earliest_per_key
from tillwatch.operators.joins import cross_join_summaries
from tillwatch.operators.quality import REASON, accepted
from tillwatch.plans.medallion.dimensions import ensure_dimensions
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw
from tillwatch.streaming.payments import refresh_bronze_and_silver
from tillwatch.streaming.tables import (
    StreamTable,
    Topic,
    run_foreach_batch,
    small_state_session,
    read_text_stream,
)
from tillwatch.streaming.windows import tumbling_totals

PAYMENT_FILES = "payment_files"
BRONZE = "bronze_payment_files"
SILVER = "silver_payment_files"
GOLD = "gold_payment_windows"
RUN_LOG = "payment_stream_runs"

_EVENT_COLUMNS = ("event_id", "event_ts", "amount", "payment_channel", "event_type")

# File names that are valid on any file system and that Spark treats as neither hidden nor compressed.
_READABLE_FILENAME_PATTERN = r"\A[^_.:\p{Cntrl}][^:\p{Cntrl}]{0,80}\.jsonl\z"


def process_payment_files(
    lake: Lake, landing_dir: HadoopPath, arrival: int | None = None
) -> DataFrame:
    """Process new files under `landing_dir` through all layers, stop, and return the run log.

    Gateways name their files `<source_batch_id>.jsonl`. Every stored row is tagged with its run
    number and the logged metrics are computed from those rows, so an interrupted run is completed
    by the next one under the same number.
    """
    run_log = lake.table(RUN_LOG)
    run_number = F.lit(len(run_log.version_numbers()) + 1).alias("run_number")
    lines = read_text_stream(landing_dir.make_folder()).selectExpr(
        "source_file", "value AS raw_json", "current_timestamp() AS ingested_at"
    )
    bronze = StreamTable(lake, BRONZE, lines.select("*", run_number))
    silver = refresh_bronze_and_silver(lake, bronze, SILVER)
    events = _deduplicate_to_topic(lake, silver).stream(small_state_session(lake.spark))
    gold = StreamTable(lake, GOLD, tumbling_totals(events).select("*", run_number))
    report = gold.catch_up()

    def read_current_run(table: StreamTable) -> DataFrame:
        return table.read().where(F.col("run_number") == run_number)

    metrics = [
        read_current_run(bronze).selectExpr("count(*) AS bronze_added"),
        read_current_run(silver).selectExpr(
            "count(*) AS silver_added", f"count({REASON}) AS rejected"
        ),
        read_current_run(gold).agg(
            F.count("*").alias("windows_added"),
            sum_or_zero("purchases").alias("purchases"),
            money_sum_or_zero("total_amount").alias("total_amount"),
        ),
    ]
    # A run with no new input reports no watermark, so carry the previous one forward.
    watermark = (
        report.watermark.isoformat()
        if report.watermark
        else run_log.last_note("watermark")
    )
    log_entry = cross_join_summaries(metrics).select(
        run_number,
        F.lit(arrival).cast("int").alias("arrival"),
        "*",
        F.lit(watermark).cast("timestamp").alias("watermark"),
        F.lit(report.dropped_by_watermark).cast("bigint").alias("dropped_rows"),
    )
    return run_log.append(log_entry, notes={"watermark": watermark})


def deliver_files(
    lake: Lake, lines: DataFrame, landing_dir: HadoopPath
) -> Iterator[int]:
    """Rebuild source files from recorded lines and yield each arrival once its files have landed.

    Original file names are preserved unless Spark cannot read them. Arrivals that were already
    delivered are skipped.
    """
    basename = F.substring_index("source_file", "/", -1)
    file_lines = lines.select(
        "arrival",
        F.md5("source_file").alias("origin"),
        F.when(basename.rlike(_READABLE_FILENAME_PATTERN), basename)
        .otherwise("misnamed.txt")
        .alias("name"),
        F.translate("raw_json", "\r\n", "  ").alias("value"),
    )
    files_by_arrival = file_lines.groupBy("arrival").agg(
        F.collect_set(F.struct("origin", "name"))
    )
    with (lake.root / "staging").temporary_child("files-") as staging_dir:
        partitioned = file_lines.drop("name").repartition("arrival", "origin")
        partitioned.write.partitionBy("arrival", "origin").text(staging_dir.path)
        for arrival, files in files_by_arrival.orderBy("arrival").toLocalIterator():
            source_dir, target_dir = (
                staging_dir / f"arrival={arrival}",
                landing_dir / f"arrival-{arrival}",
            )
            if not target_dir.exists():
                for path_hash, file_name in files:
                    _rename_part_file(source_dir / f"origin={path_hash}", file_name)
                source_dir.publish_as(target_dir)
                yield arrival


def payment_stream_job(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the pipeline from raw files to closed windows after each arrival, logging each run.

    Ends with an extra run that has no new input.
    """
    lake = lake or Lake.scratch(spark)
    ensure_dimensions(lake, data_dir)
    landing_dir = lake.landing(PAYMENT_FILES)
    for arrival in deliver_files(
        lake, read_raw(spark, data_dir, "payment_lines"), landing_dir
    ):
        process_payment_files(lake, landing_dir, arrival)
    return process_payment_files(lake, landing_dir)


def _deduplicate_to_topic(lake: Lake, silver: StreamTable) -> Topic:
    """Publish each valid event id once, keeping the lowest `raw_json` within a micro-batch."""
    valid_events = accepted(silver.stream()).select(*_EVENT_COLUMNS, "raw_json")
    topic = Topic(lake, "payment_events", valid_events.drop("raw_json").schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = earliest_per_key(batch, ["event_id"], ["raw_json"]).drop(
            "raw_json"
        )
        existing = topic.read().join(deduplicated, "event_id", "left_semi")
        topic.publish(deduplicated.join(existing, "event_id", "left_anti"), batch_id)

    run_foreach_batch(valid_events, publish_batch, lake.progress("payment_events"))
    return topic


def _rename_part_file(partition_dir: HadoopPath, file_name: str) -> None:
    (part_file,) = (
        entry for entry in partition_dir.names() if entry.startswith("part-")
    )
    (partition_dir / part_file).publish_as(partition_dir / file_name)
