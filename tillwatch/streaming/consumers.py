"""Independent consumers of the payment topic, each tracking its own offset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import money_sum
from tillwatch.operators.joins import union_by_name
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import read_raw
from tillwatch.streaming.payments import parse_payments, get_payment_topic
from tillwatch.streaming.tables import (
    StreamTable,
    Topic,
    run_foreach_batch,
    small_state_session,
)

CONSUMER_RUNS = "consumer_runs"
REPLAY_TOTALS = "replay_channel_totals"

# The fraud consumer runs after every arrival; the reports consumer only after this and the last.
REPORTS_RUN_ARRIVAL = 3


def consumer(topic: Topic, name: str, arrival: int) -> StreamTable:
    """Return a consumer's copy of the topic. Newly consumed rows are tagged with `arrival`."""
    audit_columns = {
        "consumer": F.lit(name),
        "consumed_at": F.current_timestamp(),
        "read_after_arrival": F.lit(arrival),
    }
    return StreamTable(
        topic.lake, f"consumer_{name}", topic.stream().withColumns(audit_columns)
    )


def compute_lag_by_arrival(
    messages: DataFrame, fraud: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute cumulative topic and consumer message counts and the reports lag per arrival."""
    tagged = [
        messages.selectExpr("arrival", "'log' AS place"),
        *(
            consumed.selectExpr("read_after_arrival AS arrival", "consumer AS place")
            for consumed in (fraud, reports)
        ),
    ]
    sources = ("log", "fraud", "reports")
    counts = (F.count_if(F.col("place") == name).alias(name) for name in sources)
    arrival_window = Window.orderBy("arrival")
    return (
        union_by_name(tagged)
        .groupBy("arrival")
        .agg(*counts)
        .select(
            "arrival",
            F.col("log").alias("published"),
            F.sum("log").over(arrival_window).alias("topic_messages"),
            F.sum("fraud").over(arrival_window).alias("fraud_read"),
            F.sum("reports").over(arrival_window).alias("reports_read"),
        )
        .withColumn("reports_lag", F.col("topic_messages") - F.col("reports_read"))
    )


def aggregate_by_channel(lines: DataFrame) -> DataFrame:
    """Count messages and sum parseable amounts per payment channel, without quality checks."""
    return (
        parse_payments(lines)
        .where("is_object")
        .groupBy("payment_channel")
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("total_amount"))
    )


def replay_channel_totals(topic: Topic) -> DataFrame:
    """Replay the topic from the earliest offset, as a new consumer, into a channel totals table."""
    lake = topic.lake
    table = lake.table(REPLAY_TOTALS)
    run_foreach_batch(
        aggregate_by_channel(topic.stream(small_state_session(lake.spark))),
        lambda totals, _: table.replace(totals),
        lake.progress("replays").unique_child(),
        output_mode="complete",
    )
    return table.read() if table.exists() else aggregate_by_channel(topic.read())


def stream_consumer_lag(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run a fast and a slow consumer on one topic and track the slow consumer's lag.

    Each run's input row count and end offset are appended to `consumer_runs`.
    """
    lake = lake or Lake.scratch(spark)
    topic, runs = get_payment_topic(lake), []

    def consume(name: str, arrival: int) -> None:
        report = consumer(topic, name, arrival).catch_up()
        runs.append((name, arrival, report.input_rows, report.end_position))

    arrival = 0
    arrivals = topic.publish_each(read_raw(spark, data_dir, "payment_lines"), "arrival")
    for run_number, arrival in arrivals:
        consume("fraud", arrival)
        if run_number == REPORTS_RUN_ARRIVAL:
            consume("reports", arrival)
    consume("reports", arrival)

    schema = "consumer string, arrival int, input_rows bigint, end_position string"
    lake.table(CONSUMER_RUNS).append(create_literal_df(spark, runs, schema))
    fraud, reports = (
        consumer(topic, name, arrival).read() for name in ("fraud", "reports")
    )
    return compute_lag_by_arrival(topic.read(), fraud, reports)


def stream_replay_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the whole payment topic with new logic, without changing other consumers' offsets."""
    topic = get_payment_topic(lake or Lake.scratch(spark))
    topic.publish_all(read_raw(spark, data_dir, "payment_lines"), "arrival")
    return replay_channel_totals(topic)
