"""Test the cuckoo filter and exact deduplication against in-memory reference implementations."""

import hashlib
import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SMALL_PARTITION_CONF,
    assert_query_matches,
    make_corpus,
    sort_rows,
)
from tests.support import collect_sorted_rows
from tillwatch.llm import queries, statements
from tillwatch.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from tillwatch.llm.exact_dedup import DigestIndex, exact_duplicates
from tillwatch.operators.quality import DataQualityError


def random_keys(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )


def test_filter_membership_is_exact_after_resizes_and_deletes():
    keys = random_keys(6000)
    rng = np.random.default_rng(1)
    cuckoo = CuckooFilter(buckets=2)
    live_mask = np.zeros(len(keys), bool)
    for _ in range(25):
        inserted = rng.integers(len(keys), size=700)
        deleted = rng.integers(len(keys), size=250)
        indices = cuckoo.insert(keys[inserted])
        assert np.array_equal(cuckoo.keys[indices], keys[inserted])
        cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
        cuckoo.delete(keys[deleted])
        live_mask[inserted], live_mask[deleted] = True, False
        indices = cuckoo.find(keys)
        assert (
            np.array_equal(indices >= 0, live_mask)
            and len(cuckoo.keys) == live_mask.sum()
        )
        assert np.array_equal(cuckoo.keys[indices[live_mask]], keys[live_mask])
    assert live_mask.sum() > 0.4 * SLOTS_PER_BUCKET * cuckoo.buckets


def test_fingerprint_and_bucket_collisions_are_resolved_and_trigger_resize():
    keys = random_keys(12)
    keys[:, 1], keys[:, 2] = np.arange(12) * 64, 7
    cuckoo = CuckooFilter(buckets=16)
    cuckoo.insert(keys[:8])
    assert (
        cuckoo.buckets == 16
        and (cuckoo.find(keys) >= 0).tolist() == [True] * 8 + [False] * 4
    )
    cuckoo.insert(keys)
    assert cuckoo.buckets > 16 and np.array_equal(cuckoo.keys[cuckoo.find(keys)], keys)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, settings):
    settings(SMALL_PARTITION_CONF)
    variants = ["ab c", "a\tbc", "abc", " a b c\r\n", "ABC", "a bc", "😀 😀", "😀😀  "]
    rows = [(i, variants[i % 8]) for i in range(90)] + EDGE_CASE_DOCUMENTS
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    expected = [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    ]
    result_df = exact_duplicates(make_corpus(spark, rows), digests_per_shard=5)
    assert collect_sorted_rows(result_df.drop("text_hash")) == sort_rows(expected)
    assert exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    original = DigestIndex.empty(spark, 3).insert(
        make_corpus(spark, [(1, "a b"), (2, "c"), (3, "d")])
    )
    original.filters.write.parquet(str(tmp_path / "filters"))
    updated = replace(original, filters=spark.read.parquet(str(tmp_path / "filters")))
    updated = updated.delete(
        make_corpus(spark, [(0, " c "), (0, "d"), (0, "never there")])
    )
    updated = updated.insert(make_corpus(spark, [(4, "a  b"), (5, "d")]))

    probe_df = make_corpus(spark, [(7, "ab"), (8, "c"), (9, "d")])
    assert collect_sorted_rows(updated.find(probe_df)) == [
        (7, 4, 2),
        (8, None, 0),
        (9, 5, 1),
    ]
    assert collect_sorted_rows(original.find(probe_df)) == [
        (7, 1, 1),
        (8, 2, 1),
        (9, 3, 1),
    ]


def test_digest_match_with_different_content_raises(spark):
    index = DigestIndex.empty(spark, 1).insert(make_corpus(spark, [(1, "a b")]))
    # Intentionally corrupt the stored text.
    corrupted = replace(
        index, contents=index.contents.selectExpr("digest", "'ba' AS content")
    )
    with pytest.raises(DataQualityError, match="1 documents differ"):
        corrupted.find(make_corpus(spark, [(2, "ab"), (3, "new")]))


def test_query_matches_reference_sql(spark):
    assert_query_matches(spark, queries.exact_dedup, statements.EXACT_DEDUP)
