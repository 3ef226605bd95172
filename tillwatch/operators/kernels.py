"""NumPy kernels that tasks run on bounded blocks of rows.

The module is pickled by value with the tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of similarity matrix cells that a task holds in memory at once.
MAX_CELLS = 2**21


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of approximately `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest index in each node's component, given a 2 x n zero-indexed edge array."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def bucketize_scores(scores: np.ndarray) -> np.ndarray:
    """Return each score's bucket ID. Bucket width is less than 0.1% of the score."""
    return (scores + 0.0).view(np.int64) >> 42


def merge_score_steps(
    scores: np.ndarray,
    row_counts: np.ndarray,
    positives: np.ndarray,
    thresholds: Sequence[float],
) -> list[np.ndarray]:
    """Sum the counts of equal scores, then merge adjacent scores that have no positives.

    A merged step keeps its lowest score and never crosses a bucket boundary or a threshold.
    """

    def sum_segments(
        steps: list[np.ndarray], starts_segment: np.ndarray
    ) -> list[np.ndarray]:
        starts = np.flatnonzero(np.append(True, starts_segment))
        return [
            steps[0][starts],
            *(np.add.reduceat(counts, starts) for counts in steps[1:]),
        ]

    order = np.argsort(scores)
    sorted_steps = [scores[order], row_counts[order], positives[order]]
    scores, _, positives = distinct_steps = sum_segments(
        sorted_steps, np.diff(sorted_steps[0]) != 0
    )
    threshold_indices = np.searchsorted(sorted(thresholds), scores, side="right")
    is_boundary = (np.diff(bucketize_scores(scores)) != 0) | (
        np.diff(threshold_indices) != 0
    )
    return sum_segments(
        distinct_steps, is_boundary | (positives[1:] + positives[:-1] > 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def with_similarities(
    batches: Iterable[pa.RecordBatch], targets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices, each with the dot products of its `vector` column and `targets`."""
    chunk_size = max(1, MAX_CELLS // max(1, len(targets)))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, as_matrix(chunk["vector"]) @ targets.T


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, highest score first."""
    k = min(k, scores.shape[1])
    top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)


def cosine_to_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * similarity, 0))


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def find_tile_neighbors(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's top `k` candidates with similarity >= its `floor`, excluding itself."""
    schema = pa.schema(
        {
            "id": "int64",
            "probe_rank": "int32",
            "neighbor_id": "int64",
            "similarity": "float64",
        }
    )
    if not candidates.num_rows:
        return schema.empty_table()
    candidate_ids = candidates["id"].to_numpy()
    result_batches = []
    for chunk, similarity in with_similarities(
        queries.to_batches(), as_matrix(candidates["vector"])
    ):
        similarity[chunk["id"].to_numpy()[:, None] == candidate_ids] = -np.inf
        top_indices = top_k_indices(similarity, k)
        scores = np.take_along_axis(similarity, top_indices, axis=1)
        meets_floor = scores >= chunk["floor"].to_numpy()[:, None]
        query_keys = chunk.select(["id", "probe_rank"]).take(np.nonzero(meets_floor)[0])
        columns = [
            *query_keys.columns,
            candidate_ids[top_indices[meets_floor]],
            scores[meets_floor],
        ]
        result_batches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(result_batches, schema)
