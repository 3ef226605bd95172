"""Find a customer's nearest neighbours using the stored behaviour vectors and index."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import union_by_name
from tillwatch.operators.vector_index import VectorIndex
from tillwatch.plans.vectors.behaviour import (
    DIMENSIONS,
    AMOUNT_SCALE,
    VECTORS,
    customer_vectors,
)
from tillwatch.plans.vectors.similarity import (
    INDEX,
    NUM_NEIGHBORS,
    SEARCH_PROBES,
    directions,
)
from tillwatch.sources.lake import Lake

log = logging.getLogger(__name__)


class NeighborLookupResult(NamedTuple):
    """The neighbours found by each search, and the number of vectors in the probed lists."""

    neighbours: DataFrame
    probed_vectors: int


def find_customer_neighbors(
    lake: Lake,
    customer_id: int | None,
    k: int = NUM_NEIGHBORS,
    nprobe: int = SEARCH_PROBES,
) -> NeighborLookupResult:
    """Find the k most similar customers by full scan (`exact`) and in the nearest lists (`probed`).

    Each search is a single scan in which every task keeps its top k. The lookup is read-only and
    does not train the index. A customer without a vector has no neighbours.
    """
    vectors, _ = lake.require(VECTORS, INDEX)
    index = VectorIndex.from_lake(lake, INDEX)
    query_row = directions(
        vectors.where(F.col("customer_id") == F.lit(customer_id))
    ).first()
    query_vector = query_row.vector if query_row else [0.0]
    probed = (
        index.nearest_lists(query_vector, nprobe)
        if query_row
        else index.members.limit(0)
    )
    elementwise_products = F.zip_with("vector", F.lit(query_vector), lambda x, y: x * y)
    cosine = F.aggregate(elementwise_products, F.lit(0.0), lambda acc, x: acc + x)
    sort_order = [F.desc("similarity"), F.asc("neighbor_id")]

    def get_top_k(search_type: str, candidates: DataFrame) -> DataFrame:
        return (
            candidates.where(
                F.lit(query_row is not None) & (F.col("id") != F.lit(customer_id))
            )
            .select(F.col("id").alias("neighbor_id"), cosine.alias("similarity"))
            .orderBy(*sort_order)
            .limit(k)
            .withColumn(
                "neighbor_rank", F.row_number().over(Window.orderBy(*sort_order))
            )
            .withColumn("search", F.lit(search_type))
        )

    matches = union_by_name(
        [get_top_k("exact", directions(vectors)), get_top_k("probed", probed)]
    )
    mean_ticket_idx, high_share_idx = (
        list(DIMENSIONS).index(name) for name in ("mean_ticket", "high_ticket_share")
    )
    neighbours = vectors.join(matches, F.expr("customer_id = neighbor_id")).select(
        "search",
        "neighbor_rank",
        F.lit(customer_id).cast("bigint").alias("customer_id"),
        "neighbor_id",
        "similarity",
        F.col("flagged").alias("neighbor_flagged"),
        (F.col("embedding")[mean_ticket_idx] * AMOUNT_SCALE).alias("avg_amount"),
        F.col("embedding")[high_share_idx].alias("high_ticket_share"),
    )
    return NeighborLookupResult(neighbours, probed.count())


def customer_neighbors_lookup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the vectors and their index, then look up the first flagged customer's neighbours."""
    lake = lake or Lake.scratch(spark)
    vectors = customer_vectors(spark, data_dir, lake)
    VectorIndex.train(lake, INDEX, directions(vectors))
    (flagged_customer_id,) = vectors.where("flagged").agg(F.min("customer_id")).first()
    return log_and_get_neighbors(find_customer_neighbors(lake, flagged_customer_id))


def log_and_get_neighbors(result: NeighborLookupResult) -> DataFrame:
    """Log the number of vectors a lookup probed, and return its neighbours."""
    log.info("The probed lists hold %d vectors", result.probed_vectors)
    return result.neighbours
