"""Sample a training mixture from a corpus by a weighted tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import WHITE_SPACE, checkpoint, document_key, text_or_empty
from tillwatch.operators.joins import join_dimension

LEVELS = ("domain", "lang", "source")

_DRAW_BITS = 62

# Number of bits of the cutoff resolved by each step of the search.
BITS_PER_STEP = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a training mixture.

    `domains` maps sources to domains; unmapped and null sources fall back to `other_domain`.
    `weights` holds, for each of `LEVELS`, each name's weight relative to its siblings. Unlisted and
    null names default to 1, and a weight of 0 excludes the whole branch. `tokens` is the mixture
    size and defaults to the corpus size. Each document is used at most `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    other_domain: str = "other"
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"Weights belong to the levels {LEVELS}")
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("Weights cannot be negative")
        if self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "A mixture needs an epoch at least, and a size of 0 or more"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with four columns added or replaced.

    These are `domain`, `n_tokens`, `epoch` (zero-based) and `draw`, the seeded hash that orders
    documents within that epoch. `tokens` gives a document's size and defaults to its word count.

    See `compute_leaf_budgets` for each leaf's token budget. A leaf contributes as many full epochs
    as fit, then the shortest prefix of the next epoch's order that reaches its budget. Documents
    without tokens are never sampled. A null `lang` or `source` is treated like any other value.
    Rows with the same id (including null) and text each count, and are sampled or skipped together.
    The result does not depend on how the input is partitioned.

    Leaves are not sorted: each cutoff is found by summing tokens over successively narrower hash
    ranges. Texts are only filtered by that cutoff, and are not shuffled as long as the leaf table
    is small enough to broadcast.
    """
    leaf_docs = _assign_leaves(docs, config, tokens)
    doc_sizes = checkpoint(leaf_docs.drop("row"), "sizes")
    plans = checkpoint(
        _allocate_budgets(doc_sizes, config).select(
            "leaf",
            F.expr("budget DIV tokens").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            "documents",
        ),
        "budgets",
    )

    def hash_document(epoch_col: str) -> Column:
        seeded_hash = F.xxhash64(
            F.lit(config.seed), F.col(epoch_col).cast("int"), "document"
        )
        return F.shiftrightunsigned(seeded_hash, 64 - _DRAW_BITS)

    last_epoch = join_dimension(doc_sizes, plans, "leaf").withColumn(
        "draw", hash_document("whole_epochs")
    )
    (max_leaf_docs,) = plans.agg(F.zeroifnull(F.max("documents"))).first()
    plans = checkpoint(
        join_dimension(plans, _find_cutoffs(last_epoch, max_leaf_docs), "leaf"),
        "cutoffs",
    )
    within_cutoff = (hash_document("whole_epochs") <= F.col("cutoff")).eqNullSafe(True)
    n_epochs = (F.col("whole_epochs") + within_cutoff.cast("int")).cast("int")
    added_columns = ("domain", "n_tokens", "epoch", "draw")
    passthrough_columns = [
        F.col("row")[name].alias(name) for name in docs.drop(*added_columns).columns
    ]
    return (
        join_dimension(leaf_docs, plans, "leaf")
        .withColumn("uses", F.when(F.col("n_tokens") > 0, n_epochs))
        .select(
            "*", F.posexplode(F.array_repeat(F.lit(0), "uses")).alias("epoch", "filler")
        )
        .select(
            *passthrough_columns,
            "leaf.domain",
            "n_tokens",
            "epoch",
            hash_document("epoch").alias("draw"),
        )
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's `domain`, `lang`, `source`, `documents`, `tokens` and token `budget`.

    A node splits its budget among its children by weight. If a child cannot fill its share within
    `max_epochs`, the shortfall is redistributed to its siblings, also by weight. Only their
    combined shortfall passes to the parent's siblings, and so on up the tree. If the whole corpus
    is too small, the mixture is smaller than requested. Budgets are rounded to whole tokens.
    """
    budgets = _allocate_budgets(_assign_leaves(docs, config, tokens), config)
    return budgets.select("leaf.*", "documents", "tokens", "budget")


def _assign_leaves(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    domain = _map_values(source, config.domains, config.other_domain)
    return docs.select(
        F.struct("*").alias("row"),
        F.struct(
            domain.alias("domain"), lang.alias("lang"), source.alias("source")
        ).alias("leaf"),
        document_key(),
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
    )


def _allocate_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down, one level at a time. Nodes are keyed by `path`."""
    weights = F.array(
        *(
            _map_values(F.col(f"leaf.{level}"), config.weights.get(level, {}), 1.0)
            for level in LEVELS
        )
    )
    supply = F.when(
        F.array_min(weights) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    leaves = checkpoint(
        doc_sizes.where("n_tokens > 0")
        .groupBy("leaf")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .withColumns({"path": F.array("leaf.*"), "weights": weights, "supply": supply}),
        "leaves",
    )
    total_budget = F.coalesce(F.lit(config.tokens), F.sum("tokens"))
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth in range(len(LEVELS)):
        nodes = (
            leaves.where("supply > 0")
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(
                F.sum("supply").alias("supply"),
                F.max(F.get("weights", depth)).alias("weight"),
            )
            .withColumn("parent", F.slice("path", 1, depth))
        )
        budgets = _water_fill(
            nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


def _water_fill(nodes: DataFrame) -> DataFrame:
    """Allocate each sibling `weight` times a common water level, capped at its `supply`.

    Siblings saturate in order of supply per weight. Each computes a candidate level by assuming
    that all earlier siblings are saturated. This never overestimates the level and is exact for
    the first unsaturated sibling, so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_budget = (
        F.col("budget") - F.sum("supply").over(asc_window) + F.col("supply")
    )
    levels = nodes.withColumn(
        "level", remaining_budget / F.sum("weight").over(desc_window)
    )
    allocation = F.least(
        F.col("weight") * F.max("level").over(sibling_window), "supply"
    )
    return levels.select("path", F.round(allocation).cast("bigint").alias("budget"))


def _find_cutoffs(last_epoch: DataFrame, max_leaf_docs: int) -> DataFrame:
    """For each leaf with a nonzero `rest`, find the `draw` where cumulative tokens first reach it.

    Each step buckets a leaf's candidates by range of `draw` and keeps the bucket that exhausts the
    remaining budget. A task handles only a few hundred totals per leaf, regardless of leaf size.
    """
    candidates = last_epoch.select("leaf", "rest", "draw", "n_tokens")
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("range")
    )
    for bits in [
        *range(BITS_PER_STEP, max_leaf_docs.bit_length(), BITS_PER_STEP),
        _DRAW_BITS,
    ]:
        bucketed = candidates.withColumn(
            "range", F.shiftright("draw", _DRAW_BITS - bits)
        )
        cutoff_ranges = checkpoint(
            bucketed.groupBy("leaf", "rest", "range")
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("rest", F.col("rest") - cumulative_tokens + F.col("tokens"))
            .where("rest BETWEEN 1 AND tokens")
            .drop("tokens"),
            "last-ranges",
        )
        candidates = bucketed.drop("rest").join(cutoff_ranges, ["leaf", "range"])
    return cutoff_ranges.selectExpr("leaf", "range AS cutoff")


def _map_values(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default))
