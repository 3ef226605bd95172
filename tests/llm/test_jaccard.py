"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_query_matches,
    make_corpus,
    sort_rows,
    random_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows
from tillwatch.llm import queries, statements
from tillwatch.llm.jaccard import near_duplicates, find_similar_pairs
from tillwatch.sources.scratch import get_scratch_dir, temporary_scratch


def shingle_set(text: str | None, width: int) -> set:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(
    rows: list[tuple], threshold: str, width: int
) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in components
    ]
    return sort_rows(
        (doc_id, len(shingles), min(ids, default=None), len(members))
        for (doc_id, _), shingles, ids, members in zip(
            rows, shingle_sets, member_ids, components
        )
    )


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, vocab_size: int
) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        inserted = random_text(rng.randrange(2), rng.random(), vocab_size)
        words[pos : pos + rng.randrange(2)] = inserted.split()
    return " ".join(words)


def make_near_duplicate_texts(width: int, vocab_size: int) -> list[str]:
    """Generate chains of near-duplicates, a pair with 4/5 similarity, and very short texts."""
    rng = random.Random(1)
    texts = [
        random_text(rng.randrange(8, 16) * width, seed, vocab_size)
        for seed in range(25)
    ]
    for _ in range(250):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randrange(5), rng, vocab_size)
        )
    return [*texts, "A b c d e f g h", "a  B c d e f g h\ni", "x y", "X\ty", "y x", "x"]


def test_query_matches_reference_sql(spark):
    assert_query_matches(
        spark, queries.jaccard_components, statements.JACCARD_COMPONENTS
    )


@pytest.mark.parametrize(
    ("threshold", "width", "vocabulary"), [("0.8", 5, 500), ("0.6", 1, 45)]
)
def test_clusters_near_threshold_match_brute_force(
    spark, checkpoints, threshold, width, vocabulary
):
    rows = [
        *enumerate(make_near_duplicate_texts(width, vocabulary)),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = near_duplicates(
        make_corpus(spark, rows), float(threshold), width, tile_side=4
    )

    actual = collect_sorted_rows(result_df)
    assert [row[:4] for row in actual] == brute_force_components(rows, threshold, width)
    canonical_rows = [row for row in actual if row[4]]
    assert all(row[0] == row[2] for row in canonical_rows) and sum(
        row[3] for row in canonical_rows
    ) == len(rows)
    num_leader_edges, num_other_edges = (
        step.size for step in checkpoints if step.label == "links"
    )
    assert num_leader_edges and num_other_edges


def test_unique_pairs_and_link_counts_match_brute_force(spark):
    texts = [*make_near_duplicate_texts(5, 500), "", ""]
    result = find_similar_pairs(make_corpus(spark, list(enumerate(texts))), tile_side=4)
    shingles = {
        key: shingle_set(texts[doc_id], 5)
        for doc_id, key, _ in collect_sorted_rows(result.texts)
    }
    assert len(shingles) == len(set(texts))
    all_pairs = [
        (
            left,
            right,
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right]),
        )
        for left, right in itertools.combinations(sorted(shingles), 2)
    ]
    assert collect_sorted_rows(result.pairs) == [
        pair for pair in all_pairs if pair[2] >= 0.8
    ]

    doc_shingles = [shingle_set(text, 5) for text in texts]
    match_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in doc_shingles)
        for a in doc_shingles
    ]
    expected_counts = [
        count - 1 if a else 0 for a, count in zip(doc_shingles, match_counts)
    ]
    assert collect_sorted_rows(result.link_counts()) == list(enumerate(expected_counts))


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark, checkpoints):
    rng = random.Random(2)
    original = random_text(200, "original")
    variants = [apply_random_edits(original, 2, rng, 10**6) for _ in range(1500)]
    rows = list(enumerate([*variants, original, random_text(200, "other")]))
    result_df = near_duplicates(make_corpus(spark, rows))

    assert Counter(
        row[0] for row in collect_sorted_rows(result_df.select("component_id"))
    ) == {0: 1501, 1501: 1}
    assert sum(step.size for step in checkpoints if step.label == "pairs") < 3 * 1500


def test_empty_input_has_no_components_and_retains_only_final_checkpoint(spark):
    with temporary_scratch(spark):
        assert near_duplicates(make_corpus(spark, [])).isEmpty()
        assert len(get_scratch_dir(spark).names()) == 1
