"""Group near-duplicate documents by an exact Jaccard join of their word shingles.

The join is a grouped prefix join (Bouros et al., 2012). With shingles sorted by ascending
frequency, two similar sets must share a shingle in their prefixes. Sets with the same size and
prefix are collapsed into a group, pairs of groups are filtered by size and position, and only then
are their members expanded and verified.

A million near-duplicates would produce half a trillion pairs, so the join runs in two passes. The
first compares each group with a single leader, which connects nearly all duplicates. The second
verifies every pair that passes the filters and is not yet connected, so no match is missed.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import find_component_roots, with_root
from tillwatch.llm.corpus import (
    join_without_broadcast,
    checkpoint,
    document_key,
    leaves_only_result,
    short_digest,
    text_or_empty,
)
from tillwatch.llm.shingles import with_shingles
from tillwatch.operators.joins import join_dimension

# Approximate side length of the tiles used to self-join groups that share a prefix shingle.
PAIR_BLOCK_SIZE = 1000

# The prefilter samples this multiple of the number of shingles that a similar set may lack.
PREFILTER_MARGIN = 1.6


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct texts, and the mapping from documents to texts.

    `pairs` has `text_key`, `other_key` and `similarity`. `texts` has `doc_id`, `text_key` and
    `n_shingles`.
    """

    pairs: DataFrame
    texts: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows similar to it.

        Exact duplicates are counted without generating pairs. Texts without words have no links.
        """
        text_counts = self.texts.where("n_shingles > 0").groupBy("text_key").count()
        symmetric_pairs = self.pairs.selectExpr(
            "stack(2, text_key, other_key, other_key, text_key) AS (own_key, text_key)"
        )
        links_per_text = (
            join_dimension(symmetric_pairs, text_counts, "text_key", "inner")
            .selectExpr("own_key AS text_key", "count")
            .union(text_counts.selectExpr("text_key", "count - 1"))
            .groupBy("text_key")
            .agg(F.sum("count").alias("n_links"))
        )
        links_per_doc = join_dimension(self.texts, links_per_text, "text_key")
        return links_per_doc.select("doc_id", F.zeroifnull("n_links").alias("n_links"))


@leaves_only_result
def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_side: int = PAIR_BLOCK_SIZE,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their sets of `width`-word shingles.

    Two documents are linked if their similarity is greater than or equal to `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `text_hash`.
    `component_id` is the smallest id in the document's connected component. Exactly one row per
    component is `kept`: the one with that id, with null ids sorted last. A null, empty or blank
    text has no shingles and forms a singleton component, even if its row is repeated; other
    repeated rows are duplicates of each other.
    """
    ratio = _to_fraction(threshold)
    rows, members, shingle_sets = _prepare_shingle_sets(docs, ratio, width)
    leader_links = _verify_pairs(
        _pairs_with_leaders(shingle_sets, ratio), shingle_sets, "group", "member", ratio
    )
    initial_roots = find_component_roots(leader_links)
    cell_sets = checkpoint(
        _assign_cells(with_root(shingle_sets, initial_roots, "member", "component")),
        "cells",
    )
    remaining_pairs = _unconnected_pairs(cell_sets, ratio, tile_side)
    remaining_links = _verify_pairs(remaining_pairs, cell_sets, "cell", "cell", ratio)
    component_links = with_root(
        with_root(remaining_links, initial_roots, "src", "src"),
        initial_roots,
        "dst",
        "dst",
    )
    member_components = with_root(members, initial_roots, "member", "component")
    return _label_components(
        rows,
        with_root(
            member_components,
            find_component_roots(component_links),
            "component",
            "component",
        ),
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_side: int = PAIR_BLOCK_SIZE,
) -> SimilarPairs:
    """Return each similar pair of distinct texts once, using the criteria of `near_duplicates`.

    Already connected pairs are not skipped, so the cost grows with the number of links.
    """
    ratio = _to_fraction(threshold)
    rows, members, shingle_sets = _prepare_shingle_sets(docs, ratio, width)
    cell_sets = _assign_cells(shingle_sets.withColumn("component", F.col("group")))
    intra_cell_pairs = cell_sets.selectExpr("cell AS one", "cell AS other").distinct()
    pairs = _unconnected_pairs(cell_sets, ratio, tile_side).union(intra_cell_pairs)
    links = _verify_pairs(pairs, cell_sets, "cell", "cell", ratio)
    for endpoint in ("src", "dst"):
        text_keys = members.selectExpr(
            f"member AS {endpoint}", f"text_key AS {endpoint}_key"
        )
        links = join_dimension(links, text_keys, endpoint, "inner")
    canonical_pairs = links.selectExpr(
        "least(src_key, dst_key) AS text_key",
        "greatest(src_key, dst_key) AS other_key",
        "similarity",
    )
    membership = rows.selectExpr("document.doc_id", "text_key", "size AS n_shingles")
    return SimilarPairs(canonical_pairs.distinct(), membership)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and up to 1")
    return Fraction(threshold).limit_denominator(10_000)


def _prepare_shingle_sets(
    docs: DataFrame, ratio: Fraction, width: int
) -> tuple[DataFrame, ...]:
    """Return all rows without their text, the distinct candidate texts, and their shingle sets."""
    keyed = docs.select(document_key(), text_or_empty().alias("text"))
    hashed = keyed.withColumn("text_key", short_digest(F.col("text")))
    sampled = with_shingles(hashed, width, PREFILTER_MARGIN * (1 - ratio))
    rows = checkpoint(
        sampled.withColumn("serial", F.monotonically_increasing_id()), "screen"
    )
    members = checkpoint(_select_candidate_members(rows, ratio), "members")
    member_texts = join_without_broadcast(keyed, members, "document", "inner").select(
        "member", "text"
    )
    shingled = with_shingles(member_texts.dropDuplicates(["member"]), width)
    return rows, members, _build_ordered_sets(shingled, ratio)


def _assign_cells(shingle_sets: DataFrame) -> DataFrame:
    """Add a `cell` key that identifies the members of one group within one component."""
    return shingle_sets.withColumn("cell", F.struct("group", "component"))


def _max_missing_shingles(ratio: Fraction) -> Column:
    """Return the maximum number of a set's `size` shingles that a similar set can lack."""
    return F.expr(
        f"size * {ratio.denominator - ratio.numerator} DIV {ratio.denominator}"
    )


def _select_candidate_members(rows: DataFrame, ratio: Fraction) -> DataFrame:
    """Select one `member` for each distinct text that may have a match.

    A shingle that is unique to one document cannot match. Most documents have too many unique
    shingles in their sample alone, so they are pruned without shuffling their remaining shingles.
    """
    unique_counts = (
        rows.select("serial", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("documents"), F.min("serial").alias("serial"))
        .where("documents = 1")
        .groupBy("serial")
        .agg(F.count("*").alias("own"))
    )
    return (
        rows.join(unique_counts, "serial", "left")
        .where(
            (F.col("size") > 0) & (F.zeroifnull("own") <= _max_missing_shingles(ratio))
        )
        .groupBy("text_key")
        .agg(
            F.min(F.struct("document", F.col("serial").alias("member"))).alias("first")
        )
        .select("text_key", "first.*")
    )


def _build_ordered_sets(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each member's `size`, `shared` shingles (rarest first), `prefix`, `group` and `rank`.

    Shingles unique to a member would sort first and match nothing, so they only shorten its
    prefix. The most representative members get the lowest `rank`, as they make the best leaders.
    """
    postings = checkpoint(members, "shingles").selectExpr(
        "member", "size", "explode(shingles) AS shingle"
    )
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    ordered_sets = (
        join_without_broadcast(
            postings, frequencies.where("frequency > 1"), "shingle", "inner"
        )
        .repartition("member")
        .groupBy("member", "size")
        .agg(
            sorted_shingles.alias("shared"),
            (-F.sum("frequency") / F.col("size")).alias("rarity"),
        )
        .withColumn(
            "length",
            _max_missing_shingles(ratio) + 1 - (F.col("size") - F.size("shared")),
        )
        .where("length > 0")
        .withColumn("prefix", F.slice("shared", 1, F.col("length").cast("int")))
    )
    group_key = F.struct(
        "size", F.get("prefix", 0).alias("first"), F.xxhash64("prefix").alias("all")
    )
    rank = F.struct("rarity", "member")
    return checkpoint(
        ordered_sets.select(
            "member",
            "size",
            "shared",
            "prefix",
            group_key.alias("group"),
            rank.alias("rank"),
        ),
        "sets",
    )


def _prefix_postings(shingle_sets: DataFrame, key: str, ratio: Fraction) -> DataFrame:
    """Group the sets by `key` and return one posting per `shingle` of their prefix.

    `reach` is the maximum size of a similar set if this is the first shingle in common. Comparing
    it with the other set's size applies both the length filter and the positional filter.
    """
    grouped = shingle_sets.groupBy(
        key, "size", "prefix", F.size("shared").alias("shareable")
    ).agg(F.min("rank").alias("head"))
    max_total_size = f"(shareable - position) * {sum(ratio.as_integer_ratio())} DIV {ratio.numerator}"
    return grouped.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).selectExpr("shingle", key, "head", "size", f"{max_total_size} - size AS reach")


def _pairs_with_leaders(shingle_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each group with its best-ranked member and the best leader that passes the filters."""
    postings = _prefix_postings(shingle_sets, "group", ratio)
    leaders = postings.groupBy("shingle").agg(
        F.min(F.struct("head", "size", "reach")).alias("leader")
    )
    passes_filters = F.expr("size <= leader.reach AND leader.size <= reach")
    return (
        join_without_broadcast(postings, leaders, "shingle", "inner")
        .groupBy("group", "head")
        .agg(
            F.min(
                F.when(passes_filters, F.col("leader.head")).otherwise(F.col("head"))
            ).alias("leader")
        )
        .selectExpr(
            "group AS one",
            "explode(array_distinct(array(head.member, leader.member))) AS other",
        )
    )


def _unconnected_pairs(
    cell_sets: DataFrame, ratio: Fraction, tile_side: int
) -> DataFrame:
    """Return all pairs of cells that pass the filters and belong to different components.

    For each shingle, only cells outside its largest component are on the left side of the join.
    """
    postings = _prefix_postings(cell_sets, "cell", ratio).drop("head")
    size_bounds = [
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    ]
    cross_component_shingles = (
        postings.withColumnsRenamed({"size": "smallest", "reach": "farthest"})
        .groupBy("shingle", "cell.component")
        .agg(F.count("*").alias("cells"), *size_bounds)
        .groupBy("shingle")
        .agg(
            F.max(F.struct("cells", "component")).alias("main"),
            F.sum("cells").alias("cells"),
            *size_bounds,
        )
        .where("cells > main.cells AND smallest <= farthest")
    )
    candidates = checkpoint(
        join_without_broadcast(postings, cross_component_shingles, "shingle", "inner")
        .where("size <= farthest AND smallest <= reach")
        .selectExpr(
            "shingle",
            "struct(cell, size, reach, cell.component = main.component AS in_main) AS posting",
            f"ceil((cells - main.cells) / {tile_side}) AS rows",
            f"ceil(cells / {tile_side}) AS columns",
        ),
        "rivals",
    )
    left_postings = candidates.where("NOT posting.in_main").selectExpr(
        "shingle",
        "posting AS a",
        "pmod(xxhash64(posting.cell), rows) AS tile_row",
        "explode(sequence(0, columns - 1)) AS tile_column",
    )
    right_postings = candidates.selectExpr(
        "shingle",
        "posting AS b",
        "explode(sequence(0, rows - 1)) AS tile_row",
        "pmod(xxhash64(posting.cell), columns) AS tile_column",
    )
    return (
        left_postings.join(right_postings, ["shingle", "tile_row", "tile_column"])
        .where("b.in_main OR a.cell.component < b.cell.component")
        .where("a.size <= b.reach AND b.size <= a.reach")
        .selectExpr("a.cell AS one", "b.cell AS other")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    left_key: str,
    right_key: str,
    ratio: Fraction,
) -> DataFrame:
    """Expand candidate pairs into member pairs and return the similar ones as `src` and `dst`.

    `left_key` and `right_key` name the columns of `shingle_sets` that join to the `one` and `other`
    columns of `pairs`.
    """

    def build_join_side(key: str, key_alias: str, struct_alias: str) -> DataFrame:
        set_struct = F.struct("member", "size", "shared").alias(struct_alias)
        return shingle_sets.select(F.col(key).alias(key_alias), set_struct).hint(
            "merge"
        )

    links = (
        checkpoint(pairs, "pairs")
        .join(build_join_side(left_key, "one", "a"), "one")
        .join(build_join_side(right_key, "other", "b"), "other")
        .where("a.member != b.member")
        .selectExpr(
            "a.member AS src",
            "b.member AS dst",
            "a.size + b.size AS sizes",
            "bigint(size(array_intersect(a.shared, b.shared))) AS common",
        )
        .where(f"{ratio.denominator} * common >= {ratio.numerator} * (sizes - common)")
        .selectExpr("src", "dst", "common / (sizes - common) AS similarity")
    )
    return checkpoint(links, "links")


def _label_components(rows: DataFrame, member_components: DataFrame) -> DataFrame:
    labelled = join_dimension(
        rows.drop("shingles"),
        member_components.select("text_key", "component"),
        "text_key",
    )
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "serial")).drop(
            "text_key"
        ),
        "rooted",
    )
    sort_key = F.struct(F.isnull("document.doc_id"), "document", "serial")
    components = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    return join_dimension(labelled, components, "component", "inner").selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "first.document.doc_id AS component_id",
        "component_size",
        "serial = first.serial AS kept",
        "document.text_hash",
    )
