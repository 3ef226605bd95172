"""Test n-gram automaton scores against a per-token evaluation of the smoothing formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SMALL_PARTITION_CONF,
    make_corpus,
    random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, records, sample_dir, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.language_model import score_documents

START, END = "start mark", "end mark"


class ReferenceNgramModel:
    """Reference model that stores all training n-gram counts in a single dictionary."""

    def __init__(self, texts: list[str | None], order: int, prior: float):
        self.order = order
        self.prior = prior
        self.counts = Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(n))))
        unigram_counts = [
            c
            for ngram, c in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return (START, *tokenize_words(text), END)

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        pseudocount = self.prior * self.chance(ngram[1:])
        return (self.counts[ngram] + pseudocount) / (
            self.counts[ngram[:-1]] + self.prior
        )

    def describe(self, text: str | None) -> dict:
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": self.total,
            "base_score": math.fsum(
                math.log10(self.chance(ngram[-1:])) for ngram in ngrams
            ),
            "score": math.fsum(math.log10(self.chance(ngram)) for ngram in ngrams),
        }


def expected_scores(
    rows: list[tuple], is_train, order: int, prior: float
) -> list[dict]:
    model = ReferenceNgramModel(
        [text for doc_id, text, *_ in rows if is_train(doc_id)], order, prior
    )
    return [
        {"doc_id": doc_id, "held_out": not is_train(doc_id)} | model.describe(text)
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_lanes(spark, settings, order):
    settings(SMALL_PARTITION_CONF)
    rows = [(i, random_text(i * 9, i, 12)) for i in range(60)] + EDGE_CASE_DOCUMENTS
    scored_df = score_documents(
        make_corpus(spark, rows), F.col("doc_id") % 3 != 0, order, 2.5, 2000
    )
    expected = expected_scores(
        rows, lambda doc_id: bool(doc_id and doc_id % 3), order, 2.5
    )
    assert_same_rows(records(scored_df), expected)


def test_probabilities_sum_to_one_for_any_context():
    model = ReferenceNgramModel(["a b a b c", "b", ""], 3, 2.5)
    for context in [(START,), (START, "a"), ("a", "b"), ("c", "a"), ("new", "new")]:
        probs = [
            model.chance((*context, word)) for word in ("a", "b", "c", END, "unknown")
        ]
        assert sum(probs) == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_split(spark):
    sf_dir = sample_dir("sf0.001")
    actual = records(queries.language_model_scores(spark, sf_dir))
    rows = collect_sorted_rows(read_corpus(spark, sf_dir))
    expected = expected_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1, 3, 1000
    )
    assert_same_rows(actual, expected)
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    scored_df = score_documents(
        make_corpus(spark, [(1, "two words")]), F.lit(False), order=2
    )
    assert collect_sorted_rows(scored_df) == [(1, True, 3, 0, 0, 0, 0)]
    assert score_documents(make_corpus(spark, []), F.lit(True), order=1).isEmpty()
