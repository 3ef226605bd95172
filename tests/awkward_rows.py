"""Synthetic rows covering the edge cases of every rule. Malformed values are intentional."""

import json
from decimal import Decimal

from tests.support import make_payment, purchase, parse_utc, version

EARLIER = parse_utc("2026-04-01")
LATER = parse_utc("2026-04-02")
MAX_BIGINT_ID = str(2**63 - 1)
SPECIAL_CHARS_TEXT = ' a "quoted",\\ text\nñ 😀 '
BASE_LINE_ID = 10**12

_CUSTOMERS = [
    ("1", "AR", "premium", "2025-01-01", " Ana@Example.TEST ", LATER),
    ("001", "BR", "new", "2020-01-01", "superseded@example.test", EARLIER),
    ("2", "ar", None, "2026-02-30", None, LATER),
    (" 2 ", None, "new", "2026-02-01", "ÑANDÚ@example.test", LATER),
    ("-3", "😀", "premium", " 2026-03-04 ", "", LATER),
    ("-3", "￮", "premium", "2026-03-04", "", LATER),
    ("-4", None, "premium", None, None, LATER),
    (MAX_BIGINT_ID, SPECIAL_CHARS_TEXT, "Premium", "4/3/2026", None, LATER),
    (str(2**63), "AR", "new", "2025-01-01", None, LATER),
    ("5.0", "AR", "new", "2025-01-01", None, LATER),
    (None, None, None, None, None, LATER),
]

_PRODUCTS = [
    ("1", "books", Decimal("0.03"), LATER),
    ("+1", "books", Decimal("0.02"), LATER),
    ("2", None, Decimal("9999999999.99"), LATER),
    ("3", "home", Decimal("5.00"), EARLIER),
    ("3", "home", Decimal("0.00"), LATER),
    ("4", "home", None, LATER),
    (None, "home", Decimal("1.00"), LATER),
]

_AMOUNTS = (
    "0.005",
    "0.004",
    " +7. ",
    ".5",
    "1e3",
    "12,50",
    "9999999999.99",
    "9999999999.995",
    "",
)
_TIMESTAMPS = (
    "2026-03-05T23:30:00-03:00",
    "2026-03-07 01:00+05:30",
    "2026-03-06",
    " 2026-03-06 05:59:59.999999 ",
    "2026-02-29 10:00:00",
    "2026-03-06 24:00:00",
    "2026",
    "today",
)

_INITIAL_LOAD = [
    *(purchase(100 + n, amount=amount) for n, amount in enumerate(_AMOUNTS)),
    *(
        purchase(200 + n, event_ts=ts, customer_id="2")
        for n, ts in enumerate(_TIMESTAMPS)
    ),
    *(
        purchase(300 + n, customer_id="-3", is_fraud="1", device_id=None)
        for n in range(3)
    ),
    *(
        purchase(310 + n, customer_id=MAX_BIGINT_ID, is_fraud=" 01", product_id="2")
        for n in range(3)
    ),
    purchase(320, customer_id=MAX_BIGINT_ID, device_id=SPECIAL_CHARS_TEXT),
    purchase(321, customer_id="-3", device_id=SPECIAL_CHARS_TEXT, amount="1750.00"),
    purchase(322, product_id="3"),
    purchase(323, payment_channel="Card", is_fraud="2"),
    purchase(324, customer_id="-999", product_id="x"),
    purchase(325, device_id=""),
    *[purchase(None), purchase("\t7")] * 2,
    purchase(None, amount="11.00"),
    *(purchase(400 + n) for n in range(6)),
    (None,) * 8,
]

_BATCHES = [
    version(400, 2, "2026-03-08 00:00:00", amount="20.00"),
    version("0400", 3, "2026-03-07 21:00:00-03:00", amount="30.00"),
    version(401, 2, "2026-03-01 00:00:00", amount="20.00"),
    version(402, 2, "2026-03-02 10:00:00", amount="20.00"),
    version(403, 3, "2026-03-09 00:00:00", amount="N/A"),
    version(403, 4, "2026-03-08 00:00:00", amount="40.00"),
    version(404, 4, "pending", amount="20.00"),
    version(405, 3, "2026-03-09 00:00:00", customer_id="42"),
    version(406, 2, "2026-03-08 00:00:00", customer_id="42"),
    version(406, 3, "2026-03-09 00:00:00"),
    version(407, 2, "2026-03-08 00:00:00", amount="9.00"),
    version(407, 2, "2026-03-08 00:00:00", amount="10.00"),
    version(408, 4, None),
    *[version(None, 3, None)] * 2,
]

_CONTROL_EVENT = {"event_type": "control", "payment_channel": "control", "amount": "0"}
_PAYMENT_OVERRIDES = [
    {"amount": 12345678.905, "customer_id": 1, "is_fraud": 1},
    {"event_id": "retried", "extra": {"event_id": "nested"}},
    {"event_id": "retried", "amount": "99.00"},
    {"event_id": "  "},
    {"event_ts": "2031-01-01T00:00:00Z", "amount": "-1"},
    {"event_ts": "2026-03-12T09:01:00Z"},
    {"event_ts": None},
    {"customer_id": 1.0},
    {"product_id": "3"},
    {"amount": "1e3"},
    {"amount": True},
    {"payment_channel": None},
    {"source_batch_id": "stream_001"},
    _CONTROL_EVENT,
    _CONTROL_EVENT | {"amount": "1"},
    _CONTROL_EVENT | {"is_fraud": "1"},
]
_VALID_LINE = make_payment(0, 4, "10:45:00")[3]
_MALFORMED_LINES = (
    "",
    "null",
    "{}",
    f"[{_VALID_LINE}]",
    _VALID_LINE[:-1],
    f"{_VALID_LINE} {{}}",
)

_PAYMENTS = [
    *(
        make_payment(BASE_LINE_ID + n, 4, "10:45:00", **overrides)
        for n, overrides in enumerate(_PAYMENT_OVERRIDES)
    ),
    *(
        (2 * BASE_LINE_ID + n, 4, "stream_004.jsonl", line)
        for n, line in enumerate(_MALFORMED_LINES)
    ),
    (3 * BASE_LINE_ID, 9, "stream_009.jsonl", "an arrival without any event"),
]

_DOCUMENTS = [
    (
        "profile",
        json.dumps({"_id": "7", "profile": None, "email": "outside@example.test"}),
    ),
    (
        "profile",
        json.dumps({"_id": 7.5, "profile": {"Email": "x", "note": '"email": 1'}}),
    ),
    (
        "profile",
        json.dumps(
            {"_id": 8, "profile": {"email": None}, "a": {"b": {"c": [{"d": 1}]}}}
        ),
    ),
    (
        "profile",
        json.dumps({"_id": 9, "profile": {"email": "ñ\n"}, "a": True, "only": None}),
    ),
    ("profile", "{}"),
    ("profile", '{"_id": 10} trailing'),
    ("Profile", '{"_id": 11}'),
    ("order", json.dumps({"total": " 1.005 ", "items": None, "coupon": ""})),
    ("order", json.dumps({"total": 2, "items": [{"quantity": 3}, {}], "coupon": None})),
    ("order", '{"order_id": "o-1", "total": 1.5e2, "shipping": null, "coupon": " "}'),
    ("order", json.dumps({"total": 1e10})),
    ("order", json.dumps({"total": {"amount": 1}})),
    *(("order", line) for line in ("", " ", "7", '"text"', "[]", "{'total': 1}")),
]

_EDITS = [
    (0, "update", -1, "AR", None, None),
    (0, "insert", -1, None, None, None),
    (1, "insert", -1, "BR", "new", "ignored@example.test"),
    (1, "update", -1, "CL", None, None),
    (2, "delete", -1, None, None, None),
    (2, "update", -1, "MX", None, None),
    (2, "insert", -1, "CL", None, None),
    (3, "DELETE", -1, None, None, None),
    (4, "delete", -1, None, None, None),
    (5, "insert", -1, None, "premium", ""),
    (3, "insert", -2, "UY", "new", None),
    (3, "delete", -2, None, None, None),
    (9, "delete", -3, None, None, None),
]

_WEB = {"platform": "web", "session_id": SPECIAL_CHARS_TEXT}
_NO_CONTEXT = {}
_MODEL_METRICS = {
    "train_pr_auc": 0.9,
    "test_pr_auc": 0.7,
    "test_accuracy": float("nan"),
}

EDGE_CASE_ROWS = {
    "raw_customers": _CUSTOMERS,
    "raw_products": _PRODUCTS,
    "raw_transactions": _INITIAL_LOAD,
    "transaction_batches": _BATCHES,
    "chargebacks": [
        (" 0200 ", None),
        ("200", LATER),
        ("202.0", LATER),
        ("310", None),
        (None, None),
    ],
    "web_events": [
        (-1, 1, 1, "view", parse_utc("2026-03-01 00:00:00.000001"), _WEB),
        (-1, 2, 1, "view", None, None),
        (None, 1, 1, None, EARLIER, None),
    ],
    "web_events_v2": [
        (-1, 1, 1, "refund", LATER, _WEB, "9.9"),
        (-2, None, None, "View", parse_utc("2026-03-08 00:00:00.000999"), None, "1.0"),
        (
            -2,
            None,
            None,
            "View",
            parse_utc("2026-03-08 00:00:00.000999"),
            _NO_CONTEXT,
            "0.9",
        ),
        (None, 1, 1, "refund", LATER, _WEB, None),
    ],
    "payment_lines": _PAYMENTS,
    "document_lines": [(BASE_LINE_ID + n, *line) for n, line in enumerate(_DOCUMENTS)],
    "customer_edits": [(BASE_LINE_ID + n, *edit) for n, edit in enumerate(_EDITS)] * 2,
    "replica_entries": [
        ("odd", "replica_x", -(2**63), "oldest"),
        ("odd", "replica_x", 2**63 - 1, None),
        ("odd", "replica_y", 2**63 - 1, "loses to the lower replica"),
        ("tied", "replica_y", 1, "a"),
        ("tied", "replica_y", 1, "b"),
    ],
    "model_runs": [
        ("odd-1", -1, None, "modelo", EARLIER, None, None),
        (
            "odd-2",
            -1,
            None,
            "modelo",
            EARLIER,
            {"model_type": "random_forest"},
            _MODEL_METRICS,
        ),
        ("odd-3", -1, None, "modelo", EARLIER, {}, _MODEL_METRICS),
        ("odd-4", -1, None, "Modelo", LATER, {}, _MODEL_METRICS),
    ],
}
