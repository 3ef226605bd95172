"""Test token budgets against hand-computed values and sampling against a per-leaf sort."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, random_text
from tests.support import records, collect_sorted_rows
from tillwatch.llm import mixing
from tillwatch.llm.mixing import MixtureConfig, compute_leaf_budgets, mix_sources

HIERARCHY_COLUMNS = ", lang string, source string"


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark):
    available_tokens = {
        ("en", "a"): 10,
        ("en", "b"): 900,
        ("de", "a"): 900,
        ("en", "c"): 900,
    }
    rows = [(0, "x " * tokens, *leaf) for leaf, tokens in available_tokens.items()]
    docs = make_corpus(spark, [*rows, (0, "x", "xx", "c")], HIERARCHY_COLUMNS)
    weights = {"domain": {"web": 3}, "lang": {"xx": 0}}
    config = MixtureConfig(
        {"a": "web", "b": "web"}, weights, "books", tokens=400, max_epochs=1
    )

    def get_budgets(tokens: int) -> list[int]:
        return [
            row[-1]
            for row in collect_sorted_rows(
                compute_leaf_budgets(docs, replace(config, tokens=tokens))
            )
        ]

    # Leaf order: books/en/c, books/xx/c, web/de/a, web/en/a and web/en/b.
    assert get_budgets(400) == [100, 0, 150, 10, 140]
    assert get_budgets(2600) == [790, 0, 900, 10, 900]
    assert get_budgets(10**6) == [900, 0, 900, 10, 900]


def test_selects_shortest_prefix_across_epochs_that_fills_each_leaf_budget(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr(mixing, "BITS_PER_STEP", 3)
    rng = random.Random(4)
    texts = [
        (i, random_text(rng.randrange(30), i)) for i in range(600)
    ] + EDGE_CASE_DOCUMENTS
    sources = ["hot"] * 4 + ["a", None]
    rows = [(*row, rng.choice(["en", None]), rng.choice(sources)) for row in texts]
    docs = make_corpus(spark, rows + rows[:50], HIERARCHY_COLUMNS)
    config = MixtureConfig(
        {"a": "books"}, {"source": {"hot": 2}}, tokens=9000, max_epochs=3
    )

    def leaf_key(row: dict) -> tuple:
        return row["domain"], row["lang"], row["source"]

    rows_by_sort_key = defaultdict(list)
    remaining_budget = {}
    for row in records(mix_sources(docs, replace(config, tokens=10**9))):
        rows_by_sort_key[row["epoch"], row["draw"], str(leaf_key(row))].append(row)
    assert (
        sum(map(len, rows_by_sort_key.values()))
        == 3 * docs.where(r"text RLIKE '\\S'").count()
    )
    for row in records(compute_leaf_budgets(docs, config)):
        remaining_budget[leaf_key(row)] = row["budget"]
    assert sum(remaining_budget.values()) == pytest.approx(9000, abs=3)
    expected = []
    for _, tied_rows in sorted(rows_by_sort_key.items()):
        if remaining_budget[leaf_key(tied_rows[0])] > 0:
            remaining_budget[leaf_key(tied_rows[0])] -= sum(
                row["n_tokens"] for row in tied_rows
            )
            expected += tied_rows

    actual = records(mix_sources(docs.repartition(5), config))
    assert Counter(map(str, actual)) == Counter(map(str, expected))
    assert {row["epoch"] for row in actual} == {0, 1, 2} and actual[0][
        "leaf"
    ] == "extra"
    assert not any(
        "Python" in step.plan or "Arrow" in step.plan for step in checkpoints
    )


def test_sample_depends_on_seed_and_token_count_expression(spark):
    docs = make_corpus(
        spark, [(i, "x", "en", "a") for i in range(100)], HIERARCHY_COLUMNS
    )
    sample_a, sample_b = (
        collect_sorted_rows(
            mix_sources(docs, MixtureConfig(tokens=100, seed=seed), F.lit(10)).select(
                "doc_id"
            )
        )
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 10 and sample_a != sample_b


def test_empty_input_returns_empty_mixture_and_invalid_config_raises(spark):
    assert mix_sources(
        make_corpus(spark, [], HIERARCHY_COLUMNS), MixtureConfig()
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(weights={"lang": {"en": -1}})
