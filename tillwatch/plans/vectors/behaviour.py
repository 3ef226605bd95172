"""Build a ten-dimensional feature vector of each customer's purchase behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.pca import fit_components
from tillwatch.plans.medallion.silver import Silver
from tillwatch.shop import MIN_ALERTS_TO_FLAG, CATEGORIES, PAYMENT_CHANNELS
from tillwatch.sources.lake import Lake
from tillwatch.sources.literals import create_literal_df

VECTORS = "customer_vectors"
FIRST_COMPONENT = "vector_first_component"

# The mean amount is divided by this to put it on the same scale as the ratio features.
AMOUNT_SCALE = 2000
HIGH_AMOUNT_THRESHOLD = 1500

# Maps each feature name to the SQL aggregate that computes it from a customer's purchases.
DIMENSIONS = {
    **{
        f"spend_{category}": f"double(sum(if(category = '{category}', amount, 0BD))) / sum(amount)"
        for category in CATEGORIES
    },
    **{
        f"pays_{name}": f"avg(int(payment_channel = '{name}'))"
        for name in PAYMENT_CHANNELS
    },
    "mean_ticket": f"double(sum(amount)) / count(*) / {AMOUNT_SCALE}",
    "high_ticket_share": f"avg(int(amount > {HIGH_AMOUNT_THRESHOLD}))",
}


def build_behaviour_vectors(silver: Silver) -> DataFrame:
    """Return `customer_id`, `embedding` and `flagged` for each customer with a purchase."""
    return (
        silver.purchases("category")
        .groupBy("customer_id")
        .agg(
            F.expr(f"array({', '.join(DIMENSIONS.values())})").alias("embedding"),
            (F.sum("is_fraud") >= MIN_ALERTS_TO_FLAG).alias("flagged"),
        )
    )


def customer_vectors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and store each customer's behaviour vector for similarity search."""
    vectors = build_behaviour_vectors(Silver.load(spark, data_dir, lake))
    return (lake or Lake.scratch(spark)).table(VECTORS).replace(vectors)


def vector_pca(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Project the customer vectors onto their first two principal components.

    Also writes the first component's loadings, by feature name, to `vector_first_component`.
    """
    lake = lake or Lake.scratch(spark)
    vectors = customer_vectors(spark, data_dir, lake)
    components = fit_components(vectors, "embedding", len(DIMENSIONS))
    loadings = zip(DIMENSIONS, components.directions[0])
    loadings_df = create_literal_df(spark, loadings, "dimension string, weight double")
    lake.table(FIRST_COMPONENT).replace(loadings_df)
    return vectors.select(
        "customer_id",
        "flagged",
        *(components.coordinate("embedding", n).alias(f"pc{n + 1}") for n in range(2)),
        *(
            F.lit(float(components.explained[n])).alias(f"explained{n + 1}")
            for n in range(2)
        ),
    )
