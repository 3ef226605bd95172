"""Fuzz tests comparing the JSON jobs with Python's parser on randomly corrupted synthetic lines."""

import json
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import collect_sorted_rows
from tillwatch.plans.documents.exports import (
    classify_orders,
    check_email_presence,
    profile_json_fields,
)
from tillwatch.sources.literals import create_literal_df
from tillwatch.streaming.payments import parse_payments

KEYS = (
    "_id",
    "event_id",
    "customer_id",
    "amount",
    "total",
    "coupon",
    "profile",
    "email",
    "Total",
)
SCALARS = (
    *(
        "null",
        "true",
        "7",
        "-0",
        "7.0",
        "1.50",
        "0.005",
        "1e3",
        "25E-3",
        "1" + "0" * 40,
    ),
    *("9999999999.994", "9999999999.995", "0.00000001", str(2**63 - 1), str(2**63)),
    *('""', '" 7 "', '"1.005"', '"1e3"', '"null"', r'"ñ\n\""', '"{}"'),
)
MALFORMED = object()


class RawJsonNumber(str):
    """The original source text of a JSON number."""


def parsed(line: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def to_bigint_or_none(value) -> int | None:
    is_integer = isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+ *", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def amount(value, any_number: bool = True) -> Decimal | None:
    is_plain_decimal = isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+) *", value
    )
    if (is_plain_decimal or any_number and isinstance(value, RawJsonNumber)) and abs(
        float(value)
    ) < 1e11:
        rounded = Decimal(value.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**10 else None
    return None


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(9)

    def generate_json(depth: int) -> str:
        if depth and rng.random() < 0.4 + 0.2 * depth:
            return rng.choice(SCALARS)
        if rng.random() < 0.15:
            return f"[{generate_json(depth + 1)}]"
        keys = rng.choices(KEYS, k=rng.randrange(5))
        return (
            "{" + ",".join(f'"{key}":{generate_json(depth + 1)}' for key in keys) + "}"
        )

    def maybe_mutate(line: str) -> str:
        pos = rng.randrange(len(line) + 1)
        mutations = [
            line[:pos],
            line[:pos] + line[pos + 1 :],
            line + rng.choice([" ", ",", "]", "}"]),
        ]
        return rng.choice(
            [line] * 4 + mutations + [line[:pos] + rng.choice(' ,"{[\t') + line[pos:]]
        )

    return [maybe_mutate(generate_json(0)) for _ in range(6000)]


@pytest.fixture(scope="module")
def objects(texts) -> dict[int, dict]:
    return {
        line_id: value
        for line_id, value in enumerate(map(parsed, texts))
        if isinstance(value, dict)
    }


@pytest.fixture
def lines(spark, texts):
    return create_literal_df(spark, enumerate(texts), "line_id bigint, raw_json string")


def test_payment_fields_match_reference(lines, objects):
    payments_df = parse_payments(lines).where("is_object")
    assert collect_sorted_rows(
        payments_df.select("line_id", "customer_id", "amount")
    ) == [
        (
            line_id,
            to_bigint_or_none(event.get("customer_id")),
            amount(event.get("amount"), any_number=False),
        )
        for line_id, event in objects.items()
    ]
    for line_id, event_id in collect_sorted_rows(
        payments_df.select("line_id", "event_id")
    ):
        expected_id = objects[line_id].get("event_id")
        if isinstance(expected_id, str | None):
            assert event_id == expected_id


def test_numeric_payment_fields_are_parsed_from_source_text(spark):
    cases = [
        ('{"event_id": 1.50, "amount": 1e3}', "1.50", None),
        ('{"event_id": 1.5, "amount": "1e3"}', "1.5", None),
        (
            '{"event_id": 12345678901234567890.1, "amount": 1.005}',
            "12345678901234567890.1",
            "1.01",
        ),
        (
            '{"event_id": -0, "amount": 12345678.9, "more": [1.0, {"n": 2}]}',
            "-0",
            "12345678.90",
        ),
        (r'{"event_id": "\": 1.50,", "amount": 0.0000001}', '": 1.50,', "0.00"),
    ]
    lines_df = create_literal_df(
        spark, [(line,) for line, *_ in cases], "raw_json string"
    )
    payments_df = parse_payments(lines_df).selectExpr(
        "raw_json", "event_id", "string(amount)"
    )
    assert collect_sorted_rows(payments_df) == sorted(cases)


def test_dotted_key_and_nested_field_with_same_path_are_counted_once(spark):
    lines_df = create_literal_df(
        spark, [('{"a.b": 1, "a": {"b": null}}',), ("{}",)], "raw_json string"
    )
    assert collect_sorted_rows(profile_json_fields(lines_df)) == [
        ("a", "object", 1, 0, 1),
        ("a.b", "number", 1, 1, 1),
    ]


def test_order_quality_reasons_and_totals_match_reference(lines, texts):
    expected = []
    for line_id, order in enumerate(map(parsed, texts)):
        if isinstance(order, dict):
            total = amount(order.get("total"))
            expected.append(
                (line_id, "INVALID_TOTAL" if total is None else None, total)
            )
        else:
            expected.append(
                (
                    line_id,
                    "INVALID_JSON" if order is MALFORMED else "NOT_AN_OBJECT",
                    None,
                )
            )
    assert (
        collect_sorted_rows(
            classify_orders(lines).select("line_id", "quality_reason", "total")
        )
        == expected
    )


def test_email_presence_matches_reference(lines, objects):
    expected = []
    for line_id, document in objects.items():
        key = document.get("_id")
        profile = document.get("profile")
        has_email = isinstance(profile, dict) and "email" in profile
        expected.append(
            (
                line_id,
                to_bigint_or_none(key) if isinstance(key, RawJsonNumber) else None,
                has_email,
            )
        )
    assert collect_sorted_rows(check_email_presence(lines).drop("email")) == expected


def test_field_profile_matches_reference(lines, objects):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
    }
    type_counts_by_path = defaultdict(Counter)

    def count_field_types(prefix: str, fields: dict) -> None:
        for key, value in fields.items():
            type_counts_by_path[prefix + key][type_names.get(type(value))] += 1
            if isinstance(value, dict):
                count_field_types(f"{prefix}{key}.", value)

    for document in objects.values():
        count_field_types("", document)
    expected = []
    for path, type_counts in sorted(type_counts_by_path.items()):
        present_count = type_counts.total()
        null_count = type_counts.pop(None, 0)
        inferred_type = next(iter(type_counts)) if len(type_counts) == 1 else "string"
        expected.append(
            (
                path,
                inferred_type,
                present_count,
                null_count,
                len(objects) - present_count,
            )
        )
    assert collect_sorted_rows(profile_json_fields(lines)) == expected
