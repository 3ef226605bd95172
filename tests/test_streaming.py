"""Streams against a scripted hour of payments and against event-by-event replays."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    make_master_tables,
    make_payment,
    records,
    sample_dir,
    run_reference_sql,
    collect_sorted_rows,
    parse_utc,
    write_raw_tables,
)
from tillwatch.plans.medallion.bronze import Bronze
from tillwatch.plans.medallion.dimensions import CUSTOMERS, store_dimensions
from tillwatch.plans.synthetic.fault_drills import (
    STREAM_START,
    IdPool,
    generate_stream_arrivals,
)
from tillwatch.session import CLUSTER_STREAM_DEFAULTS, LOCAL_DEFAULTS, SQL_DEFAULTS
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import read_raw
from tillwatch.streaming import consumers, delivery, payment_files, payments, windows
from tillwatch.streaming.tables import (
    StreamTable,
    Topic,
    append_batch_idempotent,
    run_foreach_batch,
)

GAP = timedelta(minutes=5)
LATENESS = timedelta(minutes=10)


def at(clock: str):
    return parse_utc(f"2026-03-12 {clock}")


def event_time_at(minutes: float, seconds: int = 0):
    return STREAM_START + timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture(scope="module")
def drill(spark, tmp_path_factory):
    """Raw tables with one block of the fault drill: a retry, two late events and a clock signal."""
    customers = IdPool.of(spark.range(1, 4).toDF("customer_id"), "customer_id")
    products = IdPool.of(spark.range(1, 2).toDF("product_id"), "product_id")
    lines = collect_sorted_rows(
        generate_stream_arrivals(customers, products, blocks=1).drop("planted_fault")
    )
    return write_raw_tables(
        tmp_path_factory.mktemp("drill"), payment_lines=lines, **make_master_tables(3)
    )


def test_a_late_event_counts_until_the_watermark_has_passed_its_window(
    spark, drill, lake
):
    expected = [
        (event_time_at(5), event_time_at(10), "wallet", 1, 1),
        (event_time_at(10), event_time_at(15), "card", 1, 32),
        (event_time_at(10), event_time_at(15), "wallet", 1, 2),
        (event_time_at(20), event_time_at(25), "transfer", 1, 4),
        (event_time_at(25), event_time_at(30), "transfer", 1, 128),
        (event_time_at(30), event_time_at(35), "transfer", 1, 256),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(windows.stream_tumbling_windows(spark, drill, lake))
            == expected
        )


@pytest.mark.parametrize(
    "changes", [{}, CLUSTER_STREAM_DEFAULTS], ids=["local", "cluster"]
)
def test_a_pause_of_exactly_the_gap_does_not_end_a_session(
    spark, drill, settings, changes
):
    settings(changes)
    assert collect_sorted_rows(windows.stream_sessions(spark, drill)) == [
        (1, event_time_at(10), event_time_at(15), 1, 32),
        (2, event_time_at(10, -1), event_time_at(15), 2, 1 + 2),
        (3, event_time_at(22.5), event_time_at(32.5), 2, 4 + 128),
        (3, event_time_at(32.5, 1), event_time_at(37.5, 1), 1, 256),
    ]


@pytest.mark.parametrize(
    "job", [windows.stream_watermark_log, windows.stream_window_updates]
)
def test_a_job_that_stopped_before_an_arrival_was_read_resumes_there(drill, lake, job):
    publish_each = Topic.publish_each

    def stop_at_the_third(*arguments):
        for published in publish_each(*arguments):
            if published.number == 3:
                raise InterruptedError
            yield published

    with pytest.MonkeyPatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Topic, "publish_each", stop_at_the_third)
        job(lake.spark, drill, lake)
    assert_matches_reference_sql(job(lake.spark, drill, lake), job.__name__, drill)


def test_no_event_of_the_first_arrival_is_late_however_old_it_is(spark, tmp_path):
    lines = [
        make_payment(1, 1, "", event_ts="1950-06-01T08:01:00Z"),
        make_payment(2, 2, "", event_ts="1950-06-01T08:02:00Z"),
        make_payment(3, 2, "", event_ts="1950-06-01T07:00:00Z"),
        make_payment(4, 3, "", event_ts="9000-01-01T00:10:00Z"),
    ]
    raw = write_raw_tables(tmp_path, payment_lines=lines, **make_master_tables())
    start = parse_utc("1950-06-01 08:00")
    first = parse_utc("1950-06-01 08:01")

    closed = windows.stream_tumbling_windows(spark, raw)
    assert collect_sorted_rows(closed) == [(start, start + GAP, "card", 2, 20)]
    sessions = windows.stream_sessions(spark, raw)
    assert collect_sorted_rows(sessions) == [
        (1, first, parse_utc("1950-06-01 08:07"), 2, 20)
    ]
    log = collect_sorted_rows(
        payment_files.payment_stream_job(spark, raw).select("run_number", "watermark")
    )
    assert (log[0], log[-1]) == ((1, first - LATENESS), (4, parse_utc("9000-01-01")))


def find_expected_bursts(events: list[dict]) -> list[list[dict]]:
    found = []
    for event in sorted(events, key=lambda event: event["event_ts"]):
        if not found or event["event_ts"] - found[-1][-1]["event_ts"] > GAP:
            found.append([])
        found[-1].append(event)
    return found


def test_a_too_late_event_joins_no_timely_one_even_after_a_restart(
    spark, lake, tmp_path
):
    lines = [
        make_payment(1, 1, "12:20:00", customer_id="2"),
        make_payment(2, 2, "12:03:00"),
        make_payment(3, 2, "12:07:00"),
        make_payment(4, 3, "13:00:00", customer_id="2"),
    ]
    first = write_raw_tables(
        tmp_path / "first", payment_lines=lines[:1], **make_master_tables(2)
    )
    whole = write_raw_tables(
        tmp_path / "whole", payment_lines=lines, **make_master_tables(2)
    )
    windows.stream_sessions(spark, first, lake)
    for kept in (None, lake):
        assert collect_sorted_rows(windows.stream_sessions(spark, whole, kept)) == [
            (1, at("12:07"), at("12:12"), 1, 10),
            (2, at("12:20"), at("12:25"), 1, 10),
        ]


def test_sessions_are_chained_in_tasks_without_touching_the_callers_session(
    spark, drill, monkeypatch
):
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    used = set()
    monkeypatch.setattr(
        StreamTable,
        "catch_up",
        lambda table: used.add(table.query.sparkSession.conf.get(setting)),
    )
    windows.stream_sessions(spark, drill)
    assert (used, spark.conf.get(setting)) == ({"true"}, "false")


def test_a_stream_job_leaves_only_the_balancing_settings_in_the_callers_session(
    spark, drill
):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "2")
    before = own.conf.getAll
    assert delivery.stream_dedup(own, drill).sparkSession is own
    assert own.conf.getAll == before | SQL_DEFAULTS | LOCAL_DEFAULTS


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_sessions_match_a_replay_of_the_arrivals(spark, shop, scale):
    shop = sample_dir(scale) if scale else shop
    events = run_reference_sql("first_event_copies", shop)
    watermark = parse_utc("0001-01-01")
    pending = defaultdict(list)
    closed = []
    for arrival in sorted({event["arrival"] for event in events}):
        arrived = [event for event in events if event["arrival"] == arrival]
        for event in arrived:
            if event["event_ts"] + GAP > watermark:
                pending[event["customer_id"]].append(event)
        watermark = max(watermark, *(event["event_ts"] - LATENESS for event in arrived))
        for customer in list(pending):
            for burst in find_expected_bursts(pending.pop(customer)):
                start = burst[0]["event_ts"]
                end = burst[-1]["event_ts"] + GAP
                paid = [
                    event["amount"]
                    for event in burst
                    if event["event_type"] == "purchase"
                ]
                if end > watermark:
                    pending[customer] += burst
                elif paid:
                    closed.append((customer, start, end, len(paid), sum(paid)))
    assert collect_sorted_rows(windows.stream_sessions(spark, shop)) == sorted(closed)


def test_bronze_stores_every_line_once_in_the_run_of_its_arrival(spark, shop):
    lines = collect_sorted_rows(read_raw(spark, shop, "payment_lines"))
    arrivals = sorted({line[1] for line in lines})
    stored = payments.stream_bronze_ingest(spark, shop).drop("ingested_at")
    assert collect_sorted_rows(stored) == [
        (*line, arrivals.index(line[1]) + 1) for line in lines
    ]


def test_dedup_keeps_one_whole_copy_of_each_purchase(spark, shop):
    copies = {
        tuple(event[name] for name in delivery.PURCHASE_COLUMNS)
        for event in run_reference_sql("stream_classified", shop)
        if event["quality_reason"] is None and event["event_type"] == "purchase"
    }
    kept = collect_sorted_rows(delivery.stream_dedup(spark, shop))
    assert set(kept) <= copies
    assert [row[0] for row in kept] == sorted({copy[0] for copy in copies})


def test_dedup_takes_up_new_purchases_in_a_kept_lake(spark, lake, tmp_path):
    lines = [make_payment(1, 1, "12:00:00"), make_payment(2, 1, "12:01:00")]
    for count in (1, 2, 2):
        raw = write_raw_tables(
            tmp_path / "raw", payment_lines=lines[:count], **make_master_tables()
        )
        assert delivery.stream_dedup(spark, raw, lake).count() == count


def test_dedup_forgets_an_id_once_the_watermark_has_passed(spark, lake):
    topic = Topic(lake, "events", "event_id string, event_ts timestamp")
    table = StreamTable(
        lake, "deduplicated", delivery.deduplicate_events(topic.stream())
    )
    deliveries = [[("a", "12:00")], [("a", "12:01"), ("b", "13:00")], [("a", "13:01")]]
    for number, events in enumerate(deliveries):
        rows = [(name, at(clock)) for name, clock in events]
        topic.publish(create_literal_df(spark, rows, topic.schema), number)
        report = table.catch_up()
    assert collect_sorted_rows(table.read()) == [
        ("a", at("12:00")),
        ("a", at("13:01")),
        ("b", at("13:00")),
    ]
    assert (report.input_rows, report.watermark) == (1, at("12:51"))


def test_dropped_files_meet_the_customers_of_their_day(spark, drill, lake):
    def drop(gateway: str, arrival: int, *lines: str) -> None:
        folder = Path(files.path, gateway)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"stream_{arrival:03d}.jsonl").write_text("\n".join(lines))

    files = lake.landing(payment_files.PAYMENT_FILES)
    store_dimensions(lake, Bronze.from_raw(spark, drill))
    # The second line is made up to be broken.
    drop("north", 1, make_payment(1, 1, "12:00:00")[3], '{"event_id": "cut')
    payment_files.process_payment_files(lake, files)
    lake.table(CUSTOMERS).replace(
        lake.table(CUSTOMERS).read().withColumn("country", F.lit("UY"))
    )
    drop(
        "south + 50%",
        2,
        make_payment(2, 2, "12:01:00")[3],
        make_payment(3, 1, "12:02:00")[3],
    )

    for _ in range(2):
        payment_files.process_payment_files(lake, files)
        stored = spark.read.parquet(
            (lake.root / "streams" / payment_files.SILVER / "data").path
        )
        assert collect_sorted_rows(
            stored.select("event_id", "country", "quality_reason")
        ) == [
            (None, None, "INVALID_JSON"),
            ("event-1", "AR", None),
            ("event-2", "UY", None),
            ("event-3", "UY", "SOURCE_BATCH_MISMATCH"),
        ]


def test_the_run_log_of_the_drill_shows_the_watermark_and_the_dropped_event(
    spark, drill
):
    assert collect_sorted_rows(payment_files.payment_stream_job(spark, drill)) == [
        (1, 1, 3, 3, 0, 1, 1, 1, event_time_at(12.5), 0),
        (2, 2, 2, 2, 1, 0, 0, 0, event_time_at(12.5), 0),
        (3, 3, 3, 3, 1, 0, 0, 0, event_time_at(12.5), 1),
        (4, 4, 2, 2, 0, 2, 2, 2 + 32, event_time_at(22.5, 1), 0),
        (5, 5, 1, 1, 0, 3, 3, 4 + 128 + 256, event_time_at(42.5), 0),
        (6, None, 0, 0, 0, 0, 0, 0, event_time_at(42.5), 0),
    ]


def test_the_run_log_accounts_for_every_line_and_window(spark, shop):
    *runs, idle = records(
        payment_files.payment_stream_job(spark, shop).orderBy("run_number")
    )
    lines = run_reference_sql("stream_classified", shop)
    closed = run_reference_sql("stream_tumbling_windows", shop)
    clock = {
        row["arrival"]: row for row in run_reference_sql("stream_watermark_log", shop)
    }
    assert [run["arrival"] for run in runs] == sorted(clock)
    for run in runs:
        reasons = [
            line["quality_reason"]
            for line in lines
            if line["arrival"] == run["arrival"]
        ]
        assert run["bronze_added"] == run["silver_added"] == len(reasons)
        assert run["rejected"] == len(reasons) - reasons.count(None)
        assert run["watermark"] == clock[run["arrival"]]["watermark"]
        ignored = clock[run["arrival"]]["dropped_events"]
        assert min(ignored, 1) <= run["dropped_rows"] <= ignored
    assert sum(run["windows_added"] for run in runs) == len(closed)
    assert sum(run["purchases"] for run in runs) == sum(
        row["purchases"] for row in closed
    )
    assert (idle["bronze_added"], idle["watermark"]) == (0, runs[-1]["watermark"])


def test_a_batch_that_comes_again_after_a_stop_is_stored_once(spark, lake):
    topic = Topic(lake, "numbers", "id bigint")
    table = lake.table("copy")
    topic.publish(spark.range(5), "first")

    def write(rows, number):
        append_batch_idempotent(table, rows, number)

    def write_and_stop(rows, number):
        write(rows, number)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_foreach_batch(topic.stream(), write_and_stop, lake.progress("copy"))
    topic.publish(spark.range(5, 8), "second")
    run_foreach_batch(topic.stream(), write, lake.progress("copy"))
    assert collect_sorted_rows(table.read()) == [(number,) for number in range(8)]


def test_consumers_report_their_runs_and_a_replay_leaves_them_in_place(
    spark, drill, lake
):
    lag = consumers.stream_consumer_lag(spark, drill, lake)
    assert [row[-1] for row in collect_sorted_rows(lag)] == [3, 5, 0, 2, 0]
    runs = records(
        lake.table(consumers.CONSUMER_RUNS).read().orderBy("consumer", "arrival")
    )
    assert [run["input_rows"] for run in runs] == [3, 2, 3, 2, 1, 8, 3]
    assert json.loads(runs[-1]["end_position"]) == {"logOffset": 1}

    topic = payments.get_payment_topic(lake)
    assert (
        sum(row["payments"] for row in records(consumers.replay_channel_totals(topic)))
        == 11
    )
    assert consumers.consumer(topic, "reports", 5).catch_up().input_rows == 0
