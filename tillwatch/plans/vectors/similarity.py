"""Customer similarity search on behaviour vectors, and search quality evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension
from tillwatch.operators.vector_index import VectorIndex, normalize_vectors
from tillwatch.plans.medallion.dimensions import Dimensions
from tillwatch.plans.medallion.silver import Silver
from tillwatch.plans.vectors.behaviour import build_behaviour_vectors, customer_vectors
from tillwatch.sources.lake import Lake

INDEX = "customer_vector_index"

NUM_NEIGHBORS = 10
SEARCH_PROBES = 4
INSERT_PROBES = 2
RECALL_CURVE_PROBES = (1, 2, 4, 8, 16)
RECALL_CURVE_QUERIES = 200
# Similarities within this tolerance are treated as ties when computing recall.
TIE_TOLERANCE = 1e-6
NEW_CUSTOMER_CUTOFF_DATE = date(2026, 2, 1)


def directions(vectors: DataFrame) -> DataFrame:
    """Normalize customer embeddings into the input format of `VectorIndex`."""
    return normalize_vectors(vectors, "customer_id", "embedding")


def with_neighbor_flags(neighbors: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `neighbor_flagged` to search results and rename `id` to `customer_id`."""
    flags = vectors.selectExpr(
        "customer_id AS neighbor_id", "flagged AS neighbor_flagged"
    )
    return join_dimension(neighbors, flags, "neighbor_id").withColumnRenamed(
        "id", "customer_id"
    )


def evaluate_knn_vote(vectors: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row of metrics comparing the k-NN majority vote to an always-negative baseline."""
    neighbor_flag_rates = (
        with_neighbor_flags(neighbors, vectors)
        .groupBy("customer_id")
        .agg(F.expr("avg(int(neighbor_flagged)) AS rate"))
    )
    return vectors.join(neighbor_flag_rates, "customer_id", "left").selectExpr(
        "count(*) AS customers",
        "avg(int(flagged)) AS base_rate",
        "1 - avg(int(flagged)) AS majority_accuracy",
        "avg(rate) FILTER (WHERE flagged) AS rate_if_flagged",
        "avg(rate) FILTER (WHERE NOT flagged) AS rate_if_not",
        "avg(int((nvl(rate, 0) >= 0.5) = flagged)) AS vote_accuracy",
    )


def compute_recall_curve(
    index: VectorIndex, num_queries: int = RECALL_CURVE_QUERIES, seed: int = 42
) -> DataFrame:
    """Compute recall and percentage of vectors scanned per `nprobe`, for sampled index members.

    Each query probes every inverted list once to get its exact neighbours. The probe rank of each
    neighbour's list then gives the minimum `nprobe` needed to retrieve it.
    """
    query_vectors = index.members.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(
        num_queries
    )
    probes = index.probes(query_vectors, index.n_lists)
    nprobe_col = F.explode(F.lit(sorted({*RECALL_CURVE_PROBES, index.n_lists}))).alias(
        "nprobe"
    )

    similarity_window = Window.partitionBy("id").orderBy(F.desc("similarity"))
    kth_similarity = F.nth_value("similarity", NUM_NEIGHBORS).over(similarity_window)
    hits, expected = (
        F.sum(F.least(name, F.lit(NUM_NEIGHBORS))) for name in ("found", "wanted")
    )
    recall_df = (
        index.matches(probes, NUM_NEIGHBORS)
        .withColumn("bar", kth_similarity - TIE_TOLERANCE)
        .where("bar IS NULL OR similarity >= bar")
        .select("id", "probe_rank", nprobe_col)
        .groupBy("id", "nprobe")
        .agg(
            F.expr("count_if(probe_rank < nprobe) AS found"),
            F.count("*").alias("wanted"),
        )
        .groupBy("nprobe")
        .agg((hits / expected).alias("recall"))
    )
    scanned_pct_df = (
        probes.join(index.members.groupBy("list_id").count(), "list_id")
        .select("probe_rank", "count", nprobe_col)
        .groupBy("nprobe")
        .agg(
            F.expr(
                "100 * (sum(if(probe_rank < nprobe, count, 0)) / sum(count)) AS scanned_pct"
            )
        )
    )
    return scanned_pct_df.join(recall_df, "nprobe", "left").selectExpr(
        "nprobe",
        f"{index.n_lists} AS n_lists",
        "nvl(recall, 1) AS recall_at_10",
        "scanned_pct",
    )


def similar_customers_exact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find the ten exact nearest neighbours of each flagged customer by behaviour vector."""
    lake = lake or Lake.scratch(spark)
    vectors = customer_vectors(spark, data_dir, lake)
    index = VectorIndex.train(lake, INDEX, directions(vectors))
    neighbors = index.search_exact(directions(vectors.where("flagged")), NUM_NEIGHBORS)
    return with_neighbor_flags(neighbors, vectors)


def knn_vote_quality(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Evaluate how well an exact k-NN majority vote (k=10) predicts each customer's flag."""
    lake = lake or Lake.scratch(spark)
    vectors = customer_vectors(spark, data_dir, lake)
    index = VectorIndex.train(lake, INDEX, directions(vectors))
    return evaluate_knn_vote(vectors, index.search_exact(index.members, NUM_NEIGHBORS))


def ivf_index(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and persist an IVF index by clustering the normalized customer vectors."""
    index = _train_customer_index(spark, data_dir, lake)
    return join_dimension(index.members, index.centroid_table(), "list_id").selectExpr(
        "id AS customer_id",
        f"{index.n_lists} AS n_lists",
        "list_id",
        "centroid",
        "centroid_similarity",
    )


def ivf_search(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find ten approximate nearest neighbours per customer, probing the four closest IVF lists."""
    index = _train_customer_index(spark, data_dir, lake)
    neighbors = index.search(index.members, NUM_NEIGHBORS, SEARCH_PROBES)
    return neighbors.withColumnRenamed("id", "customer_id")


def ivf_recall_curve(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Measure recall against the percentage of vectors scanned, for tuning `nprobe`."""
    return compute_recall_curve(_train_customer_index(spark, data_dir, lake))


def ivf_insert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Insert new customers into an index trained without them and find each one's nearest match."""
    lake, dimensions = lake or Lake.scratch(spark), Dimensions.load(
        spark, data_dir, lake
    )
    is_new = (
        (F.col("created_date") >= NEW_CUSTOMER_CUTOFF_DATE)
        .eqNullSafe(True)
        .alias("is_new")
    )
    vectors = dimensions.with_customer(customer_vectors(spark, data_dir, lake), is_new)
    base_index = VectorIndex.train(lake, INDEX, directions(vectors.where("NOT is_new")))
    index, new_members = base_index.insert(directions(vectors.where("is_new")))
    neighbors = index.search(new_members, 1, INSERT_PROBES)
    return new_members.join(neighbors, "id", "left").selectExpr(
        "id AS customer_id",
        f"{index.n_lists} AS n_lists",
        "list_id",
        "neighbor_id",
        "similarity",
    )


def _train_customer_index(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> VectorIndex:
    vectors = build_behaviour_vectors(Silver.load(spark, data_dir, lake))
    return VectorIndex.train(lake or Lake.scratch(spark), INDEX, directions(vectors))
