"""Spherical k-means: cluster unit vectors by cosine similarity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.kernels import as_matrix, with_similarities

MAX_ITERATIONS = 15
# Training stops once updating the centroids would improve the mean similarity by less than this.
MIN_GAIN = 0.0005

# The centroids are broadcast to every task. With sqrt(n) clusters for n vectors, this limit
# allows for ten trillion 10-dimensional vectors.
MAX_CENTROID_BYTES = 256 * 1024**2

# Coordinates are summed as fixed-point integers with this scale, so that the sums, and therefore
# the clusters, do not depend on how the rows are partitioned.
_FIXED_POINT_SCALE = 2**28


def fit_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Fit unit centroids to the normalized `vector` column, dropping any empty clusters.

    Each iteration is one scan. Tasks pre-aggregate their vectors by cluster and only the partial
    sums are shuffled, so a large cluster does not cause skew.
    """
    centroids = _init_centroids(vectors, num_clusters, seed)
    for _ in range(MAX_ITERATIONS):
        cluster_ids, sums, row_count = _compute_cluster_sums(vectors, centroids)
        centroids = centroids[cluster_ids]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        if norms.sum() - np.vdot(sums, centroids) < MIN_GAIN * row_count:
            break
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each row's nearest centroid as `list_id`, along with its `centroid_similarity`."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, similarity in with_similarities(batches, centroids_bc.value):
            assigned = batch.append_column(
                "list_id", pa.array(similarity.argmax(axis=1), pa.int32())
            )
            yield assigned.append_column(
                "centroid_similarity", pa.array(similarity.max(axis=1))
            )

    schema = f"{vectors.schema.toDDL()}, list_id int, centroid_similarity double"
    return vectors.mapInArrow(assign_partition, schema)


def _init_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    dimensions = len(vectors.select("vector").first()["vector"])
    if num_clusters * dimensions * 8 > MAX_CENTROID_BYTES:
        raise ValueError(
            f"{num_clusters} centroids of {dimensions} dimensions are too large to share"
        )
    shuffled = (
        vectors.select("vector").distinct().orderBy(F.xxhash64(F.lit(seed), "vector"))
    )
    return as_matrix(shuffled.limit(num_clusters).toArrow()["vector"])


def _compute_cluster_sums(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the IDs of the non-empty clusters, their vector sums, and the total row count."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    axis_cols = [f"axis_{index}" for index in range(centroids.shape[1])]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids_bc.value.shape, np.int64)
        counts = np.zeros(len(sums), np.int64)
        for batch, similarity in with_similarities(batches, centroids_bc.value):
            labels = similarity.argmax(axis=1)
            quantized = np.rint(as_matrix(batch["vector"]) * _FIXED_POINT_SCALE).astype(
                np.int64
            )
            np.add.at(sums, labels, quantized)
            np.add.at(counts, labels, 1)
        ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [ids, counts[ids], *sums[ids].T], ["cluster", "members", *axis_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ("cluster", "members", *axis_cols))
    exact_sums = ", ".join(
        f"double(sum(cast({axis} AS decimal(19, 0))))" for axis in axis_cols
    )
    totals = (
        vectors.select("vector")
        .mapInArrow(sum_partition, schema)
        .groupBy("cluster")
        .agg(
            F.sum("members").alias("members"),
            F.expr(f"array({exact_sums})").alias("sums"),
        )
        .toArrow()
        .sort_by("cluster")
    )
    centroids_bc.unpersist()
    sums = as_matrix(totals["sums"]) / _FIXED_POINT_SCALE
    return totals["cluster"].to_numpy(), sums, int(totals["members"].to_numpy().sum())
