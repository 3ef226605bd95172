"""Train a text quality classifier on labelled documents and use it to score text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import checkpoint, document_key, text_or_empty
from tillwatch.llm.subwords import (
    RESERVED_BUCKETS,
    Example,
    HashedFeatures,
    train_sgd,
    softmax,
)
from tillwatch.llm.words import split_batches_by_bytes, run_starts
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.kernels import build_list_array

# Scoring broadcasts four bytes per bucket, so this caps the broadcast at 16 MB.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class Training:
    """Training configuration for the quality model.

    The model trains on a seeded sample of the labelled documents, cut off at `max_documents` or
    after the document that reaches `max_bytes` of text. Training runs in a single task, so these
    limits bound its memory. Small samples run for more than `epochs` epochs to reach `min_steps`.
    """

    max_documents: int = 20_000
    max_bytes: int = 12 * 2**20
    buckets: int = 2**18
    dimensions: int = 16
    epochs: int = 4
    min_steps: int = 5_000
    learning_rate: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not RESERVED_BUCKETS < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"A model has {RESERVED_BUCKETS + 1} to {MAX_BUCKETS} buckets"
            )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> DataFrame:
    """Fit a classifier on the full text of the documents in `labels` (`doc_id`, `quality`).

    The model is a regular DataFrame that can be saved as a table: one row per feature `bucket`,
    with its embedding `vector` and the two `logits` the output layer produces for it.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Multiple labels
    per id are averaged, and documents are deduplicated. The model is empty if there are no examples.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[Example] = []
        for batch in split_batches_by_bytes(batches):
            examples += HashedFeatures(batch["text"], config.buckets).examples(
                batch["label"].tolist()
            )
        epochs = max(config.epochs, -(-config.min_steps // max(len(examples), 1)))
        shape = config.buckets, config.dimensions
        embeddings, output_weights = train_sgd(
            examples, shape, epochs, config.learning_rate, config.seed
        )
        list_arrays = {
            name: build_list_array(matrix.ravel(), np.full(*matrix.shape))
            for name, matrix in (
                ("vector", embeddings),
                ("logits", embeddings @ output_weights),
            )
        }
        yield pa.record_batch({"bucket": np.arange(config.buckets), **list_arrays})

    schema = "bucket bigint, vector array<float>, logits array<float>"
    return checkpoint(
        _sample_training_data(docs, labels, config).mapInArrow(fit_partition, schema),
        "quality-model",
    )


def quality_score(model: DataFrame) -> Column:
    """Return the probability of label 1 for each row's full `text`, treating null as empty.

    The output layer is linear, so the logits of a text's mean embedding equal the mean of its
    feature logits, and only the logit difference is broadcast. An empty model scores 0.5.
    """
    margin_table = model.selectExpr(
        "bucket", "logits[1] - logits[0] AS margin"
    ).toArrow()
    bucket_margins = np.zeros(
        max(margin_table.num_rows, RESERVED_BUCKETS + 1), np.float32
    )
    bucket_margins[margin_table["bucket"].to_numpy()] = margin_table[
        "margin"
    ].to_numpy()
    margins_bc = model.sparkSession.sparkContext.broadcast(bucket_margins)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [
            HashedFeatures(batch["text"], len(margins_bc.value)).means(margins_bc.value)
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})])
        ]
        logits = np.column_stack([np.zeros(len(texts)), np.concatenate([[], *margins])])
        return pa.array(softmax(logits)[:, 1])

    return score(text_or_empty())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: Training
) -> DataFrame:
    """Return the sampled `text` and `label` rows in a single partition, in seeded random order."""
    mean_labels = (
        labels.select(F.col("doc_id").cast("bigint"), "quality")
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    hashed_docs = docs.select(document_key(), text_or_empty().alias("text")).select(
        "document.doc_id",
        F.xxhash64(F.lit(config.seed), "document").alias("draw"),
        "text",
    )
    sizes = checkpoint(
        hashed_docs.selectExpr("doc_id", "draw", "octet_length(text) AS bytes"), "sizes"
    )
    labelled = join_dimension(sizes.distinct(), mean_labels, "doc_id", "inner")
    candidates = (
        labelled.orderBy("draw", "doc_id").limit(config.max_documents).toArrow()
    )
    within_budget = candidates.filter(
        run_starts(candidates["bytes"].to_numpy()) < config.max_bytes
    )
    sample_labels = docs.sparkSession.createDataFrame(
        within_budget.combine_chunks(), labelled.schema
    )
    sample = hashed_docs.join(F.broadcast(sample_labels), ["doc_id", "draw"]).distinct()
    return sample.repartition(1).sortWithinPartitions("draw", "doc_id")
