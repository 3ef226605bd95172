"""Test line deduplication against in-memory document frequency counts."""

import random
from collections import Counter

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    SMALL_PARTITION_CONF,
    ascii_lower,
    assert_query_matches,
    make_corpus,
    sort_rows,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillwatch.llm import queries, statements
from tillwatch.llm.line_dedup import drop_common_lines


def key(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def test_drops_common_lines_from_all_documents_and_preserves_order(
    spark, settings, checkpoints
):
    settings(SMALL_PARTITION_CONF)
    rng = random.Random(6)
    line_pool = [
        "Menu",
        " menu\r",
        "\vMENU\f",
        "menu ",
        "",
        "  ",
        "é",
        "ÉÉ",
        "éé",
        "a  b",
        "a b",
    ]
    line_pool += [f"line {i}" for i in range(40)]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randrange(7)))) for i in range(40)
    ]
    rows += [
        (40, "only here\n" * 9),
        (41, "menu\nrare\n" * 30_000),
        (42, "Menu"),
        *EDGE_CASE_DOCUMENTS,
    ]

    doc_freq = Counter(
        k for _, text in set(rows) for k in {*map(key, (text or "").split("\n"))}
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if len(key(line)) < 2 or doc_freq[key(line)] < 3
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    docs = make_corpus(spark, rows)
    cleaned_df = drop_common_lines(
        docs.withColumn("n_lines", docs.key), min_documents=3, min_length=2
    )
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_sorted_rows(cleaned_df.drop(*CONFLICTING_COLUMN_NAMES)) == sort_rows(
        expected
    )
    assert {
        value
        for row in collect_sorted_rows(cleaned_df.select(CONFLICTING_COLUMN_NAMES))
        for value in row
    } == {"extra"}
    plans = [get_executed_plan(cleaned_df), *(step.plan for step in checkpoints)]
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_empty_input_returns_empty_output(spark):
    assert drop_common_lines(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    assert_query_matches(spark, queries.line_dedup, statements.LINE_DEDUP)
