"""Find documents that contain a benchmark's test items, even with their passages reordered."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.corpus import checkpoint, text_hash, texts, text_or_empty
from tillwatch.llm.tiling import Tile, greedy_tiles
from tillwatch.llm.words import (
    split_batches_by_bytes,
    hash_strings,
    run_starts,
    split_words,
    window_hashes,
    drop_empty_words,
)
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.kernels import build_list_array

# The seed Bloom filter is broadcast, so it is capped at 32 MB. Larger benchmarks produce more
# false positives, which the exact join then removes.
FILTER_BITS_PER_SEED = 512
MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 32)

_TILES = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))


class Contamination(NamedTuple):
    """The result of `find_contamination`.

    `matches` has `doc_id`, `item_id`, `coverage` and `tiles` (word offsets) for every item that a
    document contains. `documents` has, for each input row, `doc_id`, `contaminated`, `n_items`,
    the highest-coverage `item_id` with its `coverage` (null and 0 if clean) and `text_hash`.
    """

    documents: DataFrame
    matches: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 5
) -> Contamination:
    """Match `benchmark` items (`item_id`, `text`) against documents using greedy string tiling.

    A document contains an item if tiles of at least `min_match` words cover `min_coverage` of the
    item's words, in any order. Matching ignores case and punctuation. On either side, texts that
    are null, empty or shorter than `min_match` words never match. Items are deduplicated, and ties
    in coverage are broken by the smallest item id.

    Every tile consists of seeds: n-grams of `min_match` words shared by both sides. Texts are
    therefore scanned once and reduced to candidate seeds, and a join on those finds the candidate
    pairs to tile. Each pair carries only its shared seeds, so a page that lists a whole benchmark
    is not replicated per item. No text is shuffled, and the benchmark can be of any size.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError("The coverage lies above 0 and up to 1, and a match has words")
    items = checkpoint(_prepare_benchmark_items(benchmark, min_match), "items")
    doc_seeds = checkpoint(
        _extract_candidate_seeds(docs, _build_seed_bloom_filter(items), min_match),
        "excerpts",
    )

    candidates = checkpoint(
        _candidates(doc_seeds, items, min_coverage, min_match), "candidates"
    )
    pairs = join_dimension(
        _find_shared_seeds(candidates, doc_seeds, items), items, "item", "inner"
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    matches = checkpoint(
        _tiled(pairs, min_match)
        .withColumn("coverage", covered_words / F.col("length"))
        .where(F.col("coverage") >= min_coverage),
        "matches",
    )

    best_matches = matches.groupBy("serial").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    documents = doc_seeds.join(best_matches, "serial", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "zeroifnull(coverage) AS coverage",
        "text_hash",
    )
    return Contamination(
        documents, matches.select("doc_id", "item_id", "coverage", "tiles")
    )


def _hash_normalised_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of words normalised to lowercase alphanumerics, and each text's word count."""
    words = split_words(column)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    words = drop_empty_words(words._replace(vocabulary=normalised))
    return hash_strings(normalised)[words.codes], words.lengths


def _prepare_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words, lengths = _hash_normalised_words(batch["text"])
            seeds, _ = window_hashes(words, lengths, ngram_size)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "length": lengths,
                    "words": build_list_array(words.view(np.int64), lengths),
                    "seeds": build_list_array(
                        seeds.view(np.int64), np.maximum(lengths - ngram_size + 1, 0)
                    ),
                }
            )

    schema = "item_id bigint, length bigint, words array<bigint>, seeds array<bigint>"
    return (
        benchmark.select(F.col("item_id").cast("bigint"), text_or_empty().alias("text"))
        .distinct()
        .mapInArrow(tokenize_items, schema)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds as a uint64 array whose length is a power of two."""
    seeds = items.selectExpr("explode(seeds) AS seed")
    num_bits = min(
        1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(F.expr("bit DIV 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint64)


def _extract_candidate_seeds(
    docs: DataFrame, seed_filter: np.ndarray, ngram_size: int
) -> DataFrame:
    """Return each row's `seeds` that pass the Bloom filter, with their word offsets as `starts`."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = broadcast_filter.value
        for batch in split_batches_by_bytes(batches):
            words, lengths = _hash_normalised_words(batch["text"])
            seeds, starts = window_hashes(words, lengths, ngram_size)
            for shift in _PROBE_SHIFTS:
                bit = (seeds >> shift) & (64 * len(bloom) - 1)
                hits = np.flatnonzero((bloom[bit >> 6] >> (bit & 63)) & 1)
                seeds, starts = seeds[hits], starts[hits]
            doc_offsets = np.append(run_starts(lengths), len(words))
            counts = np.diff(starts.searchsorted(doc_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "seeds": build_list_array(seeds.view(np.int64), counts),
                    "starts": build_list_array(
                        starts - doc_offsets[:-1].repeat(counts), counts
                    ),
                }
            )

    schema = (
        "doc_id bigint, text_hash bigint, seeds array<bigint>, starts array<bigint>"
    )
    return (
        texts(docs, text_hash())
        .mapInArrow(extract_seeds, schema)
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _candidates(
    doc_seeds: DataFrame, items: DataFrame, min_coverage: float, ngram_size: int
) -> DataFrame:
    """Return the (`serial`, `item`) pairs that share enough seeds to reach `min_coverage`."""
    return (
        doc_seeds.selectExpr("serial", "explode(array_distinct(seeds)) AS seed")
        .join(
            checkpoint(_select_index_seeds(items, min_coverage, ngram_size), "seeds"),
            "seed",
        )
        .groupBy("serial", "item", "length", "stock_words")
        .agg((F.count("*") * ngram_size).alias("seed_words"))
        .where(F.expr("(seed_words + stock_words) / length") >= min_coverage)
        .select("serial", "item")
    )


def _select_index_seeds(
    items: DataFrame, min_coverage: float, ngram_size: int
) -> DataFrame:
    """Select the seeds to index each item by; `stock_words` counts the words in excluded seeds.

    Boilerplate shared by many items would join all of them to every document that contains it.
    An item's most frequent seeds are therefore excluded, as long as they cover too few words to
    reach `min_coverage`. A document that contains the item must still share an indexed seed.
    """
    ngrams = items.select(
        "item", "length", F.posexplode("seeds").alias("start", "seed")
    )
    seed_counts = ngrams.groupBy("seed").agg(F.count("*").alias("uses"))

    def max_seed_count_at(position: Column) -> Column:
        start = F.greatest(position - ngram_size + 1, F.lit(1))
        return F.array_max(F.slice("windows", start, position - start + 1)["uses"])

    positions = F.sequence(F.lit(1), F.col("length").cast("int"))
    required_words = F.greatest((F.col("length") * min_coverage).cast("int"), F.lit(1))
    return (
        join_dimension(ngrams, seed_counts, "seed", "inner")
        .groupBy("item", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "seed", "uses"))).alias(
                "windows"
            )
        )
        .withColumn(
            "word_uses",
            F.sort_array(F.transform(positions, max_seed_count_at), asc=False),
        )
        .withColumn("most_uses", F.element_at("word_uses", required_words))
        .withColumn(
            "stock_words", F.array_position("word_uses", F.col("most_uses")) - 1
        )
        .select("item", "length", "stock_words", "most_uses", F.inline("windows"))
        .where("uses <= most_uses")
        .select("item", "length", "stock_words", "seed")
    )


def _find_shared_seeds(
    candidates: DataFrame, doc_seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each candidate pair's shared seeds and their word offsets in the document."""
    item_seeds = join_dimension(
        candidates, items.select("item", "seeds"), "item", "inner"
    ).selectExpr("serial", "item", "explode(array_distinct(seeds)) AS seed")
    seed_occurrences = doc_seeds.selectExpr(
        "serial", "doc_id", "inline(arrays_zip(seeds, starts)) AS (seed, start)"
    )
    return (
        item_seeds.hint("shuffle_hash")
        .join(seed_occurrences, ["serial", "seed"])
        .groupBy("serial", "doc_id", "item")
        .agg(F.collect_list(F.struct("seed", "start")).alias("hits"))
        .selectExpr(
            "serial", "doc_id", "item", "hits.seed AS shared", "hits.start AS starts"
        )
    )


def _tiled(pairs: DataFrame, min_match: int) -> DataFrame:
    array_cols = ["words", "seeds", "shared", "starts"]
    passthrough = pairs.select("serial", "doc_id", "item_id", "length")

    def add_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [
                _tile_pair(*(cell.values.to_numpy() for cell in row), min_match)
                for row in zip(*batch.select(array_cols).columns)
            ]
            yield batch.drop_columns(array_cols).append_column(
                "tiles", pa.array(tiles, _TILES)
            )

    schema = (
        f"{passthrough.schema.toDDL()}, tiles {from_arrow_type(_TILES).simpleString()}"
    )
    return pairs.select(*passthrough.columns, *array_cols).mapInArrow(add_tiles, schema)


def _tile_pair(
    item: np.ndarray,
    seeds: np.ndarray,
    shared: np.ndarray,
    starts: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Tile an item against the document words in shared seeds, reconstructed from the item."""
    seed_order = np.argsort(seeds)
    offsets = np.arange(min_match)
    item_starts = seed_order[np.searchsorted(seeds, shared, sorter=seed_order)]
    positions, first_indices = np.unique(starts[:, None] + offsets, return_index=True)
    words = item[(item_starts[:, None] + offsets).ravel()[first_indices]]
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text, positions = np.insert(words.astype(object), gaps, None), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_tiles(item.tolist(), text.tolist(), min_match)
    return sorted(
        tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
    )
