"""Score texts with an n-gram model trained on the same corpus.

The model grows with the corpus, so it is never collected on one node. Each block of texts sends
its distinct n-grams and their training counts to hash-partitioned shards. The shards sum the counts
and return the totals, from which the block builds only the part of the automaton that its own texts
can reach. Each n-gram is shuffled once per block, regardless of its frequency.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.automaton import START, BackoffAutomaton, Smoothing, TokenBlock
from tillwatch.llm.corpus import checkpoint, texts
from tillwatch.llm.words import split_batches_by_bytes, run_sums
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.kernels import build_list_array

BLOCK_BYTES = 2**22
NGRAMS_PER_SHARD = 2**20


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    prior: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the end
    token. Returns `doc_id`, `held_out` (not trained on), `n_tokens`, `n_known` (seen in training),
    `train_tokens`, and two log10 probabilities: the unigram `base_score`, and `score`, conditioned
    on up to `order - 1` preceding tokens. See `Smoothing` for `prior`.

    No n-gram is pruned. Duplicate rows each count in training. Without training rows, every token
    maps to the unknown token and all scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order and the prior have to be positive")
    rows = texts(docs, is_training.eqNullSafe(True).alias("trains"))
    blocks = checkpoint(_build_token_blocks(rows, block_bytes), "token-blocks")
    total_tokens, train_tokens = blocks.selectExpr(
        "zeroifnull(sum(tokens))", "zeroifnull(sum(train_tokens))"
    ).first()
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_tokens // NGRAMS_PER_SHARD,
    )
    # Process one n-gram length at a time, so that only one large shuffle is on disk.
    ngram_counts = [
        checkpoint(_count_training_ngrams(blocks, length, n_shards), "gram-counts")
        for length in range(order, 0, -1)
    ]
    (distinct_unigrams,) = ngram_counts[-1].selectExpr("zeroifnull(sum(seen))").first()
    # The start marker is counted as a context but is not part of the vocabulary.
    smoothing = Smoothing(train_tokens, max(distinct_unigrams - 1, 0), prior)

    def score_block(block_table: pa.Table, shard_counts: pa.Table) -> pa.Table:
        block, train_mask = _deserialise_block(block_table)
        shard_counts = shard_counts.sort_by("shard")
        counts = [
            pc.list_flatten(
                shard_counts.filter(pc.field("length") == length)["counts"]
            ).to_numpy()
            for length in range(1, order + 1)
        ]
        automaton = BackoffAutomaton(block, counts, smoothing)
        in_vocabulary = (automaton.word_counts[block.codes] > 0) & (
            block.codes != START
        )
        return pa.table(
            {
                "doc_id": pc.list_flatten(block_table["doc_ids"]),
                "held_out": ~train_mask,
                "n_tokens": block.lengths - 1,
                "n_known": run_sums(in_vocabulary, block.lengths),
                "train_tokens": np.full(len(train_mask), train_tokens),
                "base_score": run_sums(
                    automaton.root_weights(block.codes), block.lengths
                ),
                "score": run_sums(automaton.traverse(block.codes), block.lengths),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(union_by_name(ngram_counts).groupBy("block"))
        .applyInArrow(
            score_block,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
            "train_tokens bigint, base_score double, score double",
        )
    )


def _build_token_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `TokenBlock`, with its document ids and training flags."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, block_bytes):
            block = TokenBlock.from_texts(batch["text"])
            token_counts = block.lengths - 1
            yield pa.record_batch(
                {
                    "doc_ids": build_list_array(batch["doc_id"], [batch.num_rows]),
                    "trains": build_list_array(batch["trains"], [batch.num_rows]),
                    "packed": [block.packed()],
                    "tokens": [token_counts.sum()],
                    "train_tokens": [token_counts[np.asarray(batch["trains"])].sum()],
                }
            )

    return rows.mapInArrow(
        tokenize,
        "doc_ids array<bigint>, trains array<boolean>, packed binary, "
        "tokens bigint, train_tokens bigint",
    ).withColumn("block", F.monotonically_increasing_id())


def _deserialise_block(
    block_table: pa.Table | pa.RecordBatch,
) -> tuple[TokenBlock, np.ndarray]:
    """Return the `TokenBlock` and training mask stored in the first row."""
    return TokenBlock.unpacked(block_table["packed"][0].as_py()), np.asarray(
        block_table["trains"][0].values
    )


def _count_training_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return, per block and shard, the training `counts` of the block's n-grams in hash order.

    `seen` sums to the number of distinct n-grams in the training data.
    """

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, train_mask = _deserialise_block(batch.slice(row, 1))
                ngrams = block.grams(length)
                train_indices = ngrams.numbers[
                    train_mask.repeat(block.lengths)[ngrams.ends]
                ]
                counts = np.bincount(
                    train_indices, minlength=len(ngrams.hashes)
                ).astype(np.int32)
                shard_ids, sizes = np.unique(
                    (ngrams.hashes >> 32) * n_shards >> 32, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(batch["block"][row], len(shard_ids)),
                        "shard": shard_ids.view(np.int64),
                        "grams": build_list_array(ngrams.hashes.view(np.int64), sizes),
                        "counts": build_list_array(counts, sizes),
                    }
                )

    def aggregate_counts(partial_counts: pa.Table) -> pa.Table:
        ngrams, indices = np.unique(
            pc.list_flatten(partial_counts["grams"]), return_inverse=True
        )
        totals = np.zeros(len(ngrams), np.int64)
        np.add.at(
            totals,
            indices,
            pc.list_flatten(partial_counts["counts"]).to_numpy().astype(np.int64),
        )
        sizes = pc.list_value_length(partial_counts["grams"]).to_numpy()
        return pa.table(
            {
                "block": partial_counts["block"],
                "shard": partial_counts["shard"],
                "counts": build_list_array(totals[indices], sizes),
                "seen": np.pad(
                    [np.count_nonzero(totals)], (0, partial_counts.num_rows - 1)
                ),
            }
        )

    return (
        blocks.drop("doc_ids")
        .mapInArrow(
            emit_partial_counts,
            "block bigint, shard bigint, grams array<bigint>, counts array<int>",
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_counts,
            "block bigint, shard bigint, counts array<bigint>, seen bigint",
        )
        .withColumn("length", F.lit(length))
    )
