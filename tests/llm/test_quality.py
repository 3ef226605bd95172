"""Tests for the quality classifier: held-out performance, label leakage and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, random_text
from tests.support import records, sample_dir, collect_sorted_rows
from tillwatch.llm import quality, queries
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.quality import Training, fit_quality_model, quality_score
from tillwatch.llm.subwords import HashedFeatures, softmax
from tillwatch.sources.literals import create_literal_df

SMALL_TRAINING_CONFIG = Training(buckets=2**12, min_steps=1500)

# Even IDs are clean. Odd IDs are deliberately corrupted with symbols no word list would contain.
LABELLED_DOCS = [
    (n, random_text(30, n).replace(" ", "#! " if n % 2 else " ")) for n in range(80)
]


def labels(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def collect_scores(docs_df, model) -> list[tuple]:
    return collect_sorted_rows(docs_df.select("doc_id", quality_score(model)))


def test_held_out_recall_exceeds_threshold_for_each_class(spark):
    data_dir = sample_dir("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    rows = records(
        scores_df.where("held_out").join(
            read_corpus(spark, data_dir, "labels"), "doc_id"
        )
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            row["predicted"] == label for row in rows if row["quality"] == label
        ]
        assert np.mean(is_correct) > min_recall


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    read_corpus(spark, data_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    flipped_df = (
        read_corpus(spark, data_dir, "labels")
        .selectExpr("doc_id", flip_expr)
        .repartition(3)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    original_scores, flipped_scores = (
        collect_sorted_rows(queries.quality_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    )
    assert original_scores == flipped_scores


def test_model_handles_edge_cases_and_scores_identically_after_reload(spark, tmp_path):
    docs_df = make_corpus(spark, LABELLED_DOCS + EDGE_CASE_DOCUMENTS)
    edge_case_labels = [
        (None, 1),
        (3, None),
        (4, 7),
        (999, 0),
        (-7, 0),
        (-7, 1),
        (-1, 0),
    ]
    model = fit_quality_model(
        docs_df,
        labels(spark, [(n, 1 - n % 2) for n in range(50)] + edge_case_labels),
        SMALL_TRAINING_CONFIG,
    )
    scores = collect_scores(docs_df, model)
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        all((score_by_id[n] >= 0.5) == (n % 2 == 0) for n in range(50, 80))
        and score_by_id[-1] == score_by_id[-2]
    )

    model.repartition(3).write.parquet(str(tmp_path / "model"))
    assert (
        collect_scores(docs_df, spark.read.parquet(str(tmp_path / "model"))) == scores
    )


def test_score_matches_softmax_of_mean_embedding_logits(spark):
    rng = np.random.default_rng(5)
    texts = ["", "a", "ñandú 😀 ñandú 😀 x", random_text(50, 1, 5)]
    embeddings = rng.normal(size=(64, 3))
    output_weights = rng.normal(size=(3, 2))
    model = create_literal_df(
        spark,
        enumerate(embeddings @ output_weights),
        "bucket int, logits array<double>",
    )
    examples = HashedFeatures(pa.array(texts), 64).examples([0] * len(texts))
    mean_embeddings = [
        weights @ embeddings[features] for features, weights, _ in examples
    ]
    actual = [
        score
        for _, score in collect_scores(
            make_corpus(spark, list(enumerate(texts))), model
        )
    ]
    assert actual == pytest.approx(
        softmax(np.array(mean_embeddings) @ output_weights)[:, 1], abs=1e-6
    )


@pytest.mark.parametrize(
    ("bounds", "size"), [({"max_documents": 7}, 7), ({"max_bytes": 25}, 3)]
)
def test_training_sample_stops_at_document_or_byte_limit(spark, bounds, size):
    docs_df = make_corpus(spark, [(doc_id, "ten bytes.") for doc_id in range(40)])
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(40)])
    assert (
        quality._sample_training_data(docs_df, labels_df, Training(**bounds)).count()
        == size
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_corpus(spark, []), labels(spark, []), SMALL_TRAINING_CONFIG
    )
    assert collect_scores(make_corpus(spark, [(1, "text"), (2, None)]), model) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert collect_scores(make_corpus(spark, []), model) == []
