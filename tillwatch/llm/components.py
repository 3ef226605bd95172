"""Connected components using only DataFrame operations, for ids of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import checkpoint, checkpoint_with_count
from tillwatch.operators.joins import join_dimension


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a `node` to `root` mapping for `with_root`, in which connected nodes share a root.

    The `src`, `dst` graph is contracted iteratively (Bögeholz et al., 2020). Each node with an
    outgoing edge is relabelled as one of its targets, and the relabelled edges, minus self-loops,
    form the next graph. The first iteration uses the input direction, which collapses any number
    of nodes pointing to one hub. Later iterations orient the edges by a reseeded hash, so even a
    chain converges in a logarithmic number of iterations. Each iteration is checkpointed.
    """
    mappings: list[DataFrame] = []
    edges_remaining = True
    while edges_remaining:
        seed = F.lit(len(mappings))
        target = F.min(F.struct(F.xxhash64(seed, "dst"), "dst"))["dst"]
        mapping = edges.groupBy(F.col("src").alias("node")).agg(target.alias("root"))
        mappings.append(mapping := checkpoint(mapping, "renaming"))
        relabelled = with_root(
            with_root(edges, mapping, "src", "src"), mapping, "dst", "dst"
        )
        endpoints = [
            F.struct(
                F.xxhash64(seed + 1, endpoint).alias("rank"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        ]
        directed = relabelled.where("src != dst").select(
            F.greatest(*endpoints)["node"].alias("src"),
            F.least(*endpoints)["node"].alias("dst"),
        )
        edges, edges_remaining = checkpoint_with_count(
            directed.distinct(), "contracted"
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = with_root(mapping, roots, "root", "root")
        roots = checkpoint(
            resolved.unionByName(roots.join(mapping, "node", "left_anti")), "roots"
        )
    return roots


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `node_col`. A node missing from `roots` is its own root."""
    joined = join_dimension(
        df, roots.selectExpr(f"node AS {node_col}", "root AS _root"), node_col
    )
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")
