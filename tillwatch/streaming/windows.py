"""Watermarked event-time window aggregations over the payment stream.

Control events must reach the aggregation to advance the watermark. Purchases are therefore
counted conditionally, and windows with no purchases are filtered out afterwards.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import money_sum
from tillwatch.operators.dedup import earliest_per_key
from tillwatch.operators.joins import join_dimension, union_by_name
from tillwatch.operators.quality import accepted
from tillwatch.session import new_session_with_conf
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw
from tillwatch.streaming.clock import clock_to_event_time, with_watermarked_clock
from tillwatch.streaming.payments import load_payments
from tillwatch.streaming.tables import (
    StreamTable,
    Topic,
    append_batch_idempotent,
    run_foreach_batch,
    small_state_session,
)

ALLOWED_LATENESS = "10 minutes"
WINDOW_STEP = "5 minutes"
HOPPING_LENGTH = "10 minutes"
SESSION_GAP = "5 minutes"

# Merge sessions locally before the shuffle to reduce skew from high-volume customers.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

Windowing = Callable[[DataFrame], DataFrame]


def tumbling_totals(events: DataFrame) -> DataFrame:
    """Aggregate purchases per channel in tumbling windows."""
    return _aggregate_windows(
        events, F.window("clock", WINDOW_STEP), "window", "payment_channel"
    )


def hopping_totals(events: DataFrame) -> DataFrame:
    """Aggregate purchases in hopping (sliding) windows. Each event falls into two windows."""
    return _aggregate_windows(
        events, F.window("clock", HOPPING_LENGTH, WINDOW_STEP), "window"
    )


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate purchases per customer in sessions that end after `SESSION_GAP` of inactivity."""
    sessions = _aggregate_windows(
        events, F.session_window("clock", SESSION_GAP), "session", "customer_id"
    )
    return sessions.selectExpr("customer_id", "* EXCEPT (customer_id)")


def distinct_events(classified: DataFrame) -> DataFrame:
    """Return the first valid record per event id, with the columns needed for windowing."""
    valid_events = accepted(classified).select(
        "event_id",
        "arrival",
        "line_id",
        "event_ts",
        "customer_id",
        "amount",
        "payment_channel",
        "event_type",
    )
    return earliest_per_key(valid_events, ["event_id"], ["arrival", "line_id"]).drop(
        "event_id", "line_id"
    )


def replay_closed_windows(
    topic: Topic, events: DataFrame, windowing: Windowing, table_name: str
) -> DataFrame:
    """Publish the events one arrival at a time and append the windows that each one closes.

    Each arrival gets a separate run. Spark filters late events using the previous micro-batch's
    watermark, and the no-data batch at the end of a run brings that watermark up to date.
    """
    totals = windowing(topic.stream(small_state_session(topic.lake.spark)))

    def build_sink(arrival: int) -> StreamTable:
        return StreamTable(
            topic.lake,
            table_name,
            totals.withColumn("closed_in_arrival", F.lit(arrival)),
        )

    for _, arrival in topic.publish_each(events, "arrival"):
        build_sink(arrival).catch_up()
    return build_sink(0).read()


def replay_sessions(topic: Topic, events: DataFrame, table_name: str) -> DataFrame:
    """Publish the events one arrival at a time and append the sessions that each one closes.

    Spark checks lateness only after merging sessions locally, so an event that is too late could
    survive by merging with an on-time one. Such events are therefore filtered out first. The cutoff
    is derived from the arrivals already in the topic, so it survives a restart.
    """
    stream = topic.stream(
        new_session_with_conf(topic.lake.spark, _LOCAL_SESSION_MERGE_CONF)
    )
    cutoff_expr = f"unix_micros(max(event_ts) - INTERVAL {ALLOWED_LATENESS} - INTERVAL {SESSION_GAP})"
    cutoff_micros, previous_arrival = None, None
    for _, arrival in topic.publish_each(events, "arrival"):
        # The first iteration reads all earlier arrivals; later ones read only the previous arrival.
        prior_events = topic.read(previous_arrival).where(F.col("arrival") < arrival)
        (cutoff_micros,) = prior_events.agg(
            F.greatest(F.expr(cutoff_expr), F.lit(cutoff_micros))
        ).first()
        is_on_time = F.lit(cutoff_micros is None) | (
            F.unix_micros("event_ts") > F.lit(cutoff_micros)
        )
        StreamTable(
            topic.lake, table_name, aggregate_sessions(stream.where(is_on_time))
        ).catch_up()
        previous_arrival = arrival
    return StreamTable(topic.lake, table_name, aggregate_sessions(stream)).read()


def replay_window_updates(
    topic: Topic, events: DataFrame, table_name: str
) -> DataFrame:
    """Publish the events one arrival at a time and append every updated tumbling window."""
    lake = topic.lake
    totals = tumbling_totals(topic.stream(small_state_session(lake.spark)))
    table = lake.table(table_name)

    def with_emitted_arrival(updates: DataFrame, arrival: int) -> DataFrame:
        keys = updates.columns[:-2]
        metrics = updates.columns[-2:]
        return updates.select(
            *keys, F.lit(arrival).alias("emitted_in_arrival"), *metrics
        )

    def write_batch(arrival: int, updates: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(table, with_emitted_arrival(updates, arrival), batch_id)

    for _, arrival in topic.publish_each(events, "arrival"):
        run_foreach_batch(
            totals, partial(write_batch, arrival), lake.progress(table_name), "update"
        )
    return (
        table.read()
        if table.exists()
        else with_emitted_arrival(tumbling_totals(topic.read()), 0)
    )


def compute_watermarks_by_arrival(events: DataFrame) -> DataFrame:
    """Compute each arrival's event count, running maximum event time and resulting watermark."""
    arrival_window = Window.orderBy("arrival")
    return (
        events.groupBy("arrival")
        .agg(
            F.count("event_ts").alias("events"), F.max("event_ts").alias("max_event_ts")
        )
        .withColumn("max_event_ts", F.max("max_event_ts").over(arrival_window))
        .withColumn("watermark", F.expr(f"max_event_ts - INTERVAL {ALLOWED_LATENESS}"))
    )


def with_closing_arrival(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Add the first arrival whose watermark reached each window's end; null if none did."""
    timeline = (
        compute_watermarks_by_arrival(events)
        .selectExpr("collect_list(struct(arrival, watermark))")
        .scalar()
    )
    closing_arrival_expr = (
        "array_min(filter(timeline, step -> step.watermark >= window_end).arrival)"
    )
    return windows.withColumn("timeline", timeline).selectExpr(
        *windows.columns, f"{closing_arrival_expr} AS closed_in_arrival"
    )


def build_watermark_log(
    arrivals: DataFrame, events: DataFrame, closed_windows: DataFrame
) -> DataFrame:
    """Report each arrival's watermark, late and dropped events, and cumulative closed windows."""
    arrival_window = Window.orderBy("arrival")
    watermarks = compute_watermarks_by_arrival(union_by_name([events, arrivals]))
    prior_watermarks = watermarks.select(
        "arrival", F.lag("watermark").over(arrival_window).alias("standing")
    )
    late_counts = (
        join_dimension(
            events.withColumn("span", F.window("event_ts", WINDOW_STEP)),
            prior_watermarks,
            "arrival",
        )
        .groupBy("arrival")
        .agg(
            F.expr("count_if(event_ts < standing) AS late_events"),
            F.expr("count_if(span.end <= standing) AS dropped_events"),
        )
    )
    emitted_counts = closed_windows.groupBy(
        F.col("closed_in_arrival").alias("arrival")
    ).count()
    return (
        watermarks.join(late_counts, "arrival", "left")
        .join(emitted_counts, "arrival", "left")
        .fillna(0, ["late_events", "dropped_events", "count"])
        .withColumn("windows_emitted", F.sum("count").over(arrival_window))
        .drop("count")
    )


def stream_tumbling_windows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate purchases per channel in five-minute windows, each emitted once when it closes."""
    return _run_window_replay(
        spark, data_dir, lake, tumbling_totals, "gold_tumbling_windows"
    )


def stream_hopping_windows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate purchases in ten-minute windows that slide every five minutes."""
    return _run_window_replay(
        spark, data_dir, lake, hopping_totals, "gold_hopping_windows"
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group each customer's purchases into sessions that end after five minutes of inactivity."""
    table_name = "gold_sessions"
    return replay_sessions(
        *_prepare_topic_and_events(spark, data_dir, lake, table_name), table_name
    )


def stream_window_updates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Emit early window totals, update them for late events, and report when each window closed."""
    table_name = "gold_window_updates"
    topic, events = _prepare_topic_and_events(spark, data_dir, lake, table_name)
    updates = replay_window_updates(topic, events, table_name)
    return with_closing_arrival(updates, topic.read())


def stream_watermark_log(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the stream and log the watermark, late events and closed windows per arrival."""
    table_name = "gold_tumbling_windows"
    topic, events = _prepare_topic_and_events(spark, data_dir, lake, table_name)
    closed_windows = replay_closed_windows(topic, events, tumbling_totals, table_name)
    arrivals = read_raw(spark, data_dir, "payment_lines").select("arrival")
    return build_watermark_log(arrivals, topic.read(), closed_windows)


def _aggregate_windows(
    events: DataFrame, window: Column, prefix: str, *keys: str
) -> DataFrame:
    purchase_amount = F.when(F.col("event_type") == "purchase", F.col("amount"))
    bounds = [
        clock_to_event_time(f"span.{bound}").alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]
    return (
        with_watermarked_clock(events, ALLOWED_LATENESS)
        .groupBy(window, *keys)
        .agg(F.count(purchase_amount), money_sum(purchase_amount))
        .toDF("span", *keys, "purchases", "total_amount")
        .where("purchases > 0")
        .select(*bounds, *keys, "purchases", "total_amount")
    )


def _prepare_topic_and_events(
    spark: SparkSession, data_dir: str, lake: Lake | None, table_name: str
) -> tuple[Topic, DataFrame]:
    events = distinct_events(load_payments(spark, data_dir))
    return (
        Topic(lake or Lake.scratch(spark), f"{table_name}_events", events.schema),
        events,
    )


def _run_window_replay(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    windowing: Windowing,
    table_name: str,
) -> DataFrame:
    topic, events = _prepare_topic_and_events(spark, data_dir, lake, table_name)
    return replay_closed_windows(topic, events, windowing, table_name).drop(
        "closed_in_arrival"
    )
