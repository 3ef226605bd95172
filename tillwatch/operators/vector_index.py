"""Approximate and exact cosine nearest-neighbour search using an inverted-file (IVF) index.

The index clusters n vectors into about sqrt(n) lists. A search routes each query to a few lists,
compares it with their members, and keeps the top matches. Only per-list statistics are ever
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.kernels import (
    as_matrix,
    top_k_indices,
    cosine_to_distance,
    build_list_array,
    find_tile_neighbors,
    with_similarities,
)
from tillwatch.operators.kmeans import assign_clusters, fit_centroids
from tillwatch.operators.merge import insert_if_absent
from tillwatch.sources.lake import Lake, Table
from tillwatch.sources.scratch import materialize, temporary_copy

# Approximate upper limit on both the queries and the list members compared in one tile.
TILE_ROWS = 32_768

# A threshold below any cosine, and a tolerance that keeps rounding from excluding a true neighbour.
_NO_SIMILARITY_THRESHOLD = -2.0
_EPSILON = 1e-9

ListSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.ListArray]


def normalize_vectors(df: DataFrame, key: str, embedding_col: str) -> DataFrame:
    """Return the index input columns: `id`, and the non-zero embedding L2-normalized as `vector`."""
    norm = f"sqrt(aggregate({embedding_col}, 0D, (total, x) -> total + x * x))"
    normalized = f"zip_with({embedding_col}, array_repeat({norm}, size({embedding_col})), (x, y) -> x / y)"
    return df.selectExpr(f"bigint({key}) AS id", f"{normalized} AS vector")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: centroids and a table of `id`, `vector`, `list_id` and `centroid_similarity`.

    Empty lists have no centroid, so there may be fewer centroids than `n_lists`.
    """

    n_lists: int
    centroids: np.ndarray
    table: Table
    members: DataFrame
    tile_rows: int = TILE_ROWS

    @classmethod
    def train(
        cls, lake: Lake, name: str, vectors: DataFrame, seed: int = 42
    ) -> VectorIndex:
        """Index the unit vectors, overwriting the tables `<name>` and `<name>_centroids`.

        Training is deterministic. The member table's commit metadata records the centroid
        version, so a failure between the two commits leaves the previous index intact.
        """
        table = lake.table(name)
        centroid_table = lake.table(f"{name}_centroids")
        with temporary_copy(vectors, "vectors") as materialized:
            n_lists = math.isqrt(materialized.count())
            centroids = (
                fit_centroids(materialized, n_lists, seed)
                if n_lists
                else np.empty((0, 0))
            )
            centroid_table.replace(
                _build_centroid_table(lake.spark, centroids).coalesce(1)
            )
            metadata = {
                "n_lists": n_lists,
                "centroid_version": centroid_table.version().number,
            }
            members = table.replace(
                assign_clusters(materialized, centroids), notes=metadata
            )
        return cls(n_lists, centroids, table, members)

    @classmethod
    def from_lake(cls, lake: Lake, name: str) -> VectorIndex:
        """Load a stored index."""
        table = lake.table(name)
        latest = table.version()
        centroids_df = lake.table(f"{name}_centroids").read(
            latest.notes["centroid_version"]
        )
        centroid_array = centroids_df.toArrow().sort_by("list_id")["centroid"]
        centroids = (
            as_matrix(centroid_array) if len(centroid_array) else np.empty((0, 0))
        )
        return cls(latest.notes["n_lists"], centroids, table, table.read(latest.number))

    def insert(self, vectors: DataFrame) -> tuple[VectorIndex, DataFrame]:
        """Append vectors with new IDs to their nearest lists; return the index and the new rows."""
        if not self.n_lists and not vectors.isEmpty():
            raise ValueError(
                "An index that was trained on no vectors has no list to insert into"
            )
        previous_version = self.table.version()
        assigned = assign_clusters(vectors, self.centroids)
        members = insert_if_absent(self.table, assigned, ["id"], previous_version.notes)
        return replace(self, members=members), self.table.written_since(
            previous_version.number
        )

    def centroid_table(self) -> DataFrame:
        """Return the `list_id` and `centroid` of each list."""
        return _build_centroid_table(self.members.sparkSession, self.centroids)

    def search(self, queries: DataFrame, k: int, nprobe: int) -> DataFrame:
        """Find each query's top k neighbours, excluding itself, in its `nprobe` nearest lists.

        Returns `id`, `neighbor_rank`, `neighbor_id` and the exact cosine `similarity`.
        """
        return _top_k_matches(self.matches(self.probes(queries, nprobe), k), k)

    def search_exact(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact k nearest neighbours, with the same output schema as `search`.

        The first pass gives each query a lower bound on its kth neighbour's similarity. The second
        probes every list that could geometrically contain a member above that bound.
        """
        kth_neighbors = self.search(queries, k, nprobe=1).where(
            F.col("neighbor_rank") == k
        )
        thresholds = kth_neighbors.select(
            "id", (F.col("similarity") - _EPSILON).alias("floor")
        )
        bounded_queries = queries.join(thresholds, "id", "left").fillna(
            _NO_SIMILARITY_THRESHOLD, ["floor"]
        )
        radii = self._radii

        def select_candidate_lists(
            similarity: np.ndarray, threshold: np.ndarray, centroids: np.ndarray
        ):
            search_radius = cosine_to_distance(threshold)[:, None]
            # A list lies inside a bounding ball around its centroid, and beyond the hyperplane
            # halfway between that centroid and the query's nearest centroid.
            intersects_ball = cosine_to_distance(
                similarity
            ) - radii <= search_radius + math.sqrt(_EPSILON)
            centroid_dist = cosine_to_distance(
                centroids[similarity.argmax(axis=1)] @ centroids.T - _EPSILON
            )
            crosses_plane = (
                similarity.max(axis=1, keepdims=True) - similarity
                <= search_radius * centroid_dist
            )
            probe_mask = intersects_ball & crosses_plane
            return build_list_array(
                np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
            )

        return _top_k_matches(
            self.matches(self._route(bounded_queries, select_candidate_lists), k), k
        )

    def nearest_lists(self, vector: Sequence[float], nprobe: int) -> DataFrame:
        """Return the members of the `nprobe` lists whose centroids are most similar to `vector`."""
        (list_ids,) = top_k_indices(np.array([self.centroids @ vector]), nprobe)
        return self.members.where(F.col("list_id").isin(list_ids.tolist()))

    def probes(self, queries: DataFrame, nprobe: int) -> DataFrame:
        """Return one row per query and list to probe; `probe_rank` is 0 for the nearest list."""

        def select_nearest_lists(
            similarity: np.ndarray, *_: np.ndarray
        ) -> pa.ListArray:
            list_ids = top_k_indices(similarity, nprobe).astype(np.int32)
            return build_list_array(
                list_ids.ravel(), np.full(len(list_ids), list_ids.shape[1])
            )

        return self._route(
            queries.withColumn("floor", F.lit(_NO_SIMILARITY_THRESHOLD)),
            select_nearest_lists,
        )

    def matches(self, probes: DataFrame, k: int) -> DataFrame:
        """Return a superset of each probe's top k: `id`, `probe_rank`, `neighbor_id`, `similarity`.

        To handle skew, each list's members are split into blocks and its queries into shards. Each
        (block, shard) pair is processed as a separate tile of bounded size.
        """
        members = self._candidates(k)
        tile_counts = self._pieces(members, "blocks").join(
            self._pieces(probes, "shards"), "list_id"
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            salted = df.join(F.broadcast(tile_counts), "list_id").selectExpr(
                *df.columns,
                f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
            )
            return salted.groupBy("list_id", "block", "shard")

        def search_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
            return find_tile_neighbors(tile_queries, tile_members, k)

        schema = "id bigint, probe_rank int, neighbor_id bigint, similarity double"
        tiles = group_by_tile(probes, "shard", "block").cogroup(
            group_by_tile(members, "block", "shard")
        )
        return tiles.applyInArrow(search_tile, schema)

    @cached_property
    def _radii(self) -> np.ndarray:
        """The distance from each list's centroid to its farthest member."""
        list_stats = self.members.groupBy("list_id").agg(F.min("centroid_similarity"))
        list_ids, min_similarities = (
            column.to_numpy() for column in list_stats.toArrow().columns
        )
        similarities = np.ones(len(self.centroids))
        similarities[list_ids] = min_similarities
        return cosine_to_distance(similarities)

    def _candidates(self, k: int) -> DataFrame:
        """Return the members that can be in a query's top k, breaking ties by lowest ID.

        Clustering cannot split duplicate vectors, but only the first k + 1 of them can qualify.
        """
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        members = self.members.select(
            "id", "vector", "list_id", duplicate_rank.alias("copy")
        )
        return members.where(F.col("copy") <= k + 1).drop("copy")

    def _pieces(self, df: DataFrame, output_col: str) -> DataFrame:
        """Count the blocks or shards each list needs; the result has at most one row per centroid."""
        return df.groupBy("list_id").agg(
            F.ceil(F.count("*") / self.tile_rows).alias(output_col)
        )

    def _route(self, queries: DataFrame, select_lists: ListSelector) -> DataFrame:
        centroids_bc = queries.sparkSession.sparkContext.broadcast(self.centroids)

        def route_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, similarity in with_similarities(batches, centroids_bc.value):
                list_ids = select_lists(
                    similarity, batch["floor"].to_numpy(), centroids_bc.value
                )
                yield batch.append_column("lists", list_ids)

        schema = "id bigint, vector array<double>, floor double, lists array<int>"
        routes = queries.select("id", "vector", "floor").mapInArrow(
            route_partition, schema
        )
        return materialize(routes, "routes").selectExpr(
            "id", "vector", "floor", "posexplode(lists) AS (probe_rank, list_id)"
        )


def _build_centroid_table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    count, dimensions = centroids.shape
    columns = {
        "list_id": np.arange(count, dtype=np.int32),
        "centroid": build_list_array(centroids.ravel(), np.full(count, dimensions)),
    }
    return spark.createDataFrame(pa.table(columns))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    similarity_window = Window.partitionBy("id").orderBy(
        F.desc("similarity"), "neighbor_id"
    )
    rank = F.row_number().over(similarity_window).alias("neighbor_rank")
    return matches.select("id", rank, "neighbor_id", "similarity").where(
        f"neighbor_rank <= {k}"
    )
