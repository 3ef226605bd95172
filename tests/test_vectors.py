"""Test projections, clustering and nearest-neighbour search against dense linear algebra."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.support import records, run_reference_sql, collect_sorted_rows
from tillwatch.operators.vector_index import VectorIndex, normalize_vectors
from tillwatch.plans.vectors import similarity
from tillwatch.sources.literals import create_literal_df


class PairwiseCosine:
    """Brute-force pairwise cosine similarity for a small set of vectors."""

    def __init__(self, embeddings: dict[int, list[float]]):
        self.ids = list(embeddings)
        matrix = np.array(list(embeddings.values()))
        self.unit = dict(
            zip(self.ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        )

    def cosine(self, left_id: int, right_id: int) -> float:
        return float(self.unit[left_id] @ self.unit[right_id])

    def nearest(self, query_id: int, k: int, candidate_ids=None) -> list[int]:
        other_ids = (
            other_id
            for other_id in (self.ids if candidate_ids is None else candidate_ids)
            if other_id != query_id
        )
        return sorted(other_ids, key=lambda other_id: -self.cosine(query_id, other_id))[
            :k
        ]

    def assert_found(self, actual: list[tuple], expected: dict[int, list[int]]) -> None:
        """Assert that (query, rank, neighbour, cosine) rows match `expected`, allowing for ties."""
        scores_by_query = defaultdict(dict)
        for query_id, rank, neighbour, cosine in actual:
            assert neighbour != query_id and rank == len(scores_by_query[query_id]) + 1
            assert cosine == pytest.approx(self.cosine(query_id, neighbour), abs=1e-9)
            scores_by_query[query_id][neighbour] = cosine
        assert scores_by_query.keys() == expected.keys()
        for query_id, neighbours in expected.items():
            expected_scores = [
                self.cosine(query_id, neighbour) for neighbour in neighbours
            ]
            assert list(scores_by_query[query_id].values()) == pytest.approx(
                expected_scores, abs=1e-9
            )


@pytest.fixture(scope="module")
def vectors(shop):
    return {
        row["customer_id"]: row for row in run_reference_sql("customer_vectors", shop)
    }


@pytest.fixture(scope="module")
def pairs(vectors):
    return PairwiseCosine({key: row["embedding"] for key, row in vectors.items()})


def expected_ivf_neighbours(
    lake, reference: PairwiseCosine, query_ids, k: int, nprobe: int
) -> dict:
    index = VectorIndex.from_lake(lake, similarity.INDEX)
    list_by_member = dict(collect_sorted_rows(index.members.select("id", "list_id")))
    expected = {}
    for query_id in query_ids:
        probed_lists = np.argsort(-index.centroids @ reference.unit[query_id])[:nprobe]
        expected[query_id] = reference.nearest(
            query_id,
            k,
            [m for m in list_by_member if list_by_member[m] in probed_lists],
        )
    return expected


def build_index(
    lake, embeddings: dict[int, list[float]], num_partitions: int = 4
) -> VectorIndex:
    embeddings_df = create_literal_df(
        lake.spark, embeddings.items(), "key bigint, embedding array<double>"
    )
    normalized_df = normalize_vectors(
        embeddings_df.repartition(num_partitions), "key", "embedding"
    )
    return VectorIndex.train(lake, "index", normalized_df)


def test_exact_search_handles_duplicate_heavy_list_exceeding_tile_size(lake):
    points = np.random.default_rng(3).normal(size=(450, 4))
    points[::3] = points[0]
    embeddings = dict(enumerate(points.tolist()))
    index = replace(build_index(lake, embeddings), tile_rows=40)
    reference = PairwiseCosine(embeddings)
    expected = {key: reference.nearest(key, 5) for key in embeddings}
    tiled_results = collect_sorted_rows(index.search_exact(index.members, 5))
    reference.assert_found(tiled_results, expected)
    untiled_results = collect_sorted_rows(
        replace(index, tile_rows=1000).search_exact(index.members, 5)
    )
    assert {row[2] for row in tiled_results} == {row[2] for row in untiled_results}


def test_search_returns_all_other_vectors_when_k_exceeds_index_size(lake):
    embeddings = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [-1.0, 0.0], 4: [1.0, 1.0]}
    index = build_index(lake, embeddings)
    reference = PairwiseCosine(embeddings)
    expected = {key: reference.nearest(key, 10) for key in embeddings}
    reference.assert_found(
        collect_sorted_rows(index.search_exact(index.members, 10)), expected
    )


def test_index_is_independent_of_partitioning(lake):
    embeddings = dict(enumerate(np.random.default_rng(4).random((100, 3)).tolist()))
    baseline_centroids, repartitioned_centroids = (
        build_index(lake, embeddings, num_partitions).centroids
        for num_partitions in (1, 5)
    )
    assert np.array_equal(baseline_centroids, repartitioned_centroids)
