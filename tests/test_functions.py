"""Tests for column expressions: strict parsers, JSON, UTC dates, rounding and seeded sampling."""

import hashlib
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import records, collect_sorted_rows, parse_utc
from tillwatch.functions.arithmetic import divide_and_round
from tillwatch.functions.hashing import (
    seeded_uniform,
    seeded_choice,
    partition_hash,
    partition_hash_str,
)
from tillwatch.functions.json_values import with_json, with_json_fields
from tillwatch.functions.parsing import read_amount, read_date, read_integer, read_time
from tillwatch.functions.utc import to_utc_date, format_utc
from tillwatch.sources.literals import create_literal_df


def evaluate_expression(spark, expression, texts) -> dict:
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return {
        row["text"]: row["read"] for row in records(df.withColumn("read", expression))
    }


def assert_parses(spark, parser, valid: dict, invalid: list) -> None:
    expected = valid | dict.fromkeys([None, "", " ", *invalid])
    assert evaluate_expression(spark, parser("text"), expected) == expected


def test_read_integer_accepts_only_signed_digits_in_bigint_range(spark):
    valid = {
        " 7 ": 7,
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid = [str(2**63), "7.0", "1e3", "\t7", "7\n", "- 7", "0x7", "٧", "7L"]
    assert_parses(spark, read_integer, valid, invalid)


def test_read_amount_parses_plain_decimals_and_rounds_half_up(spark):
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        " +.5 ": Decimal("0.50"),
        "3.": Decimal("3.00"),
        "0" * 50 + "2": Decimal("2.00"),
        "9999999999.994": Decimal("9999999999.99"),
    }
    invalid = ["9999999999.995", "12,50", "1e3", "N/A", "NaN", ".", "9" * 60]
    assert_parses(spark, read_amount, valid, invalid)


def test_read_date_accepts_only_valid_iso_dates(spark):
    invalid = ["2026-02-29", "2026-3-1", "01/03/2026", "2026", "2026-03-01 10:00"]
    assert_parses(spark, read_date, {" 2024-02-29 ": date(2024, 2, 29)}, invalid)


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_read_time_defaults_to_utc_without_offset(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    valid = {
        "2026-03-01": parse_utc("2026-03-01"),
        "2026-03-01Z": parse_utc("2026-03-01"),
        "2026-03-01 10:30": parse_utc("2026-03-01 10:30"),
        " 2026-03-01T10:30:15.25 ": parse_utc("2026-03-01 10:30:15.250"),
        "2026-03-01T23:30:00-03:00": parse_utc("2026-03-02 02:30"),
        "2026-03-01 01:00+0530": parse_utc("2026-02-28 19:30"),
    }
    invalid = [
        "2026-02-30",
        "2026-03-01 24:00:00",
        "2026",
        "10:30:00",
        "now",
        "1772323200",
    ]
    assert_parses(spark, read_time, valid, invalid)


def test_utc_helpers_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps_df = create_literal_df(
        spark, [(parse_utc("2026-03-01 23:59:59.9"),)], "at timestamp"
    )
    result_df = timestamps_df.select(
        to_utc_date("at").alias("day"), format_utc("at").alias("text")
    )
    assert collect_sorted_rows(result_df) == [(date(2026, 3, 1), "2026-03-01 23:59:59")]


def test_json_parsing_requires_exactly_one_value_per_line(spark):
    # Synthetic input lines, most of them deliberately invalid.
    objects = ["{}", ' {"a": "x"} ', '{"a": 1, "b": {"c": [1]}}']
    non_objects = ["null", "7", '"text"', "[]", '[{"a": 1}]']
    malformed = [
        "",
        "{",
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    texts = objects + non_objects + malformed
    lines_df = create_literal_df(spark, [(text,) for text in texts], "raw_json string")

    parsed_df = with_json(lines_df).selectExpr(
        "raw_json", "is_json", "document IS NOT NULL AS found"
    )
    assert set(collect_sorted_rows(parsed_df)) == {
        (text, text not in malformed, text in objects) for text in texts
    }
    fields_df = with_json_fields(lines_df, "a string").where("fields IS NOT NULL")
    assert {row["raw_json"] for row in records(fields_df)} == set(objects)


def test_division_rounds_half_up(spark):
    pairs = [(Decimal("69884.01"), 2), (Decimal("0.01"), 3), (Decimal("1.00"), 0)]
    df = create_literal_df(spark, pairs, "total decimal(18,2), count bigint")
    means_df = df.select(
        divide_and_round(F.col("total"), F.col("count"), "decimal(18,2)")
    )
    assert collect_sorted_rows(means_df) == [
        (None,),
        (Decimal("0.00"),),
        (Decimal("34942.01"),),
    ]


def test_partition_hash_matches_md5_prefix(spark):
    texts = ["", "customer:42", "ñ😀"]
    expected = {
        text: int.from_bytes(hashlib.md5(text.encode()).digest()[:4]) for text in texts
    }
    assert evaluate_expression(spark, partition_hash("text"), texts) == expected
    assert {text: partition_hash_str(text) for text in texts} == expected


def test_seeded_sampling_is_uniform_and_independent_of_partitioning(spark):
    def generate_samples(num_partitions: int) -> list[tuple]:
        ids_df = spark.range(6000, numPartitions=num_partitions)
        return collect_sorted_rows(
            ids_df.select(
                "id", seeded_choice("abc", "id", 1), seeded_uniform("id", 2) < 0.5
            )
        )

    samples = generate_samples(1)
    assert samples == generate_samples(7)
    counts = Counter(row[1:] for row in samples)
    assert len(counts) == 6 and all(850 < count < 1150 for count in counts.values())
