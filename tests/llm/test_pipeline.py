"""Each corpus pipeline stage removes only the bad documents it is responsible for."""

from collections import Counter
from functools import partial

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, random_text
from tests.support import collect_sorted_rows
from tillwatch.llm.corpus import DOCUMENT_COLUMNS
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import get_scratch_dir

METADATA_COLUMNS = ", lang string, source string, n_chars bigint"
BENCHMARK_ITEM = random_text(30, "item")

CLEAN_DOCS = {doc_id: random_text(120, doc_id) for doc_id in range(60)}
# Documents each filtering stage must drop. The low-quality ones are deliberately corrupted.
BAD_DOCS_BY_STAGE = {
    "quality_classifier": {
        n: random_text(40, n).replace(" ", "$$$ ") for n in range(100, 130)
    },
    "exact_dedup": {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2].replace(" ", "\n", 3)},
    "jaccard_join": {300: CLEAN_DOCS[3] + " w1", 301: "w2 " + CLEAN_DOCS[3]},
    "decontamination": {400: f"{random_text(50, 400)} {BENCHMARK_ITEM}"},
}


def documents(spark, rows):
    rows_with_metadata = [
        (*row, "en", f"src{i % 20}", None) for i, row in enumerate(rows)
    ]
    return make_corpus(spark, rows_with_metadata, METADATA_COLUMNS)


@pytest.fixture
def folder(spark, tmp_path):
    doc_rows = [
        *CLEAN_DOCS.items(),
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs.items()),
    ]
    labels = [
        (n, int(n in CLEAN_DOCS))
        for n in (*CLEAN_DOCS, *BAD_DOCS_BY_STAGE["quality_classifier"])
    ]
    tables = {
        "documents": documents(spark, doc_rows),
        "labels": create_literal_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage, spark, docs, sf_dir):
        stage_inputs.append(
            (
                tuple(docs.columns),
                [row[0] for row in collect_sorted_rows(docs)],
                docs.inputFiles(),
            )
        )
        return stage(spark, docs, sf_dir)

    stages = [
        (name, partial(spy_on_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    scratch_before = set(get_scratch_dir(spark).names())
    mixture_df = corpus_pipeline.run(spark, folder)

    (retained_output,) = set(get_scratch_dir(spark).names()) - scratch_before
    assert retained_output.startswith("source_mixing-")
    remaining_ids = {
        *CLEAN_DOCS,
        *(doc_id for bad_docs in BAD_DOCS_BY_STAGE.values() for doc_id in bad_docs),
    }
    for (name, bad_docs), (columns, ids, files) in zip(
        BAD_DOCS_BY_STAGE.items(), stage_inputs[1:], strict=True
    ):
        remaining_ids -= set(bad_docs)
        assert (columns, ids) == (DOCUMENT_COLUMNS, sorted(remaining_ids))
        assert files and all(f"/{name}-" in file for file in files)
    assert all(
        CLEAN_DOCS[doc_id] == text
        for doc_id, text in collect_sorted_rows(mixture_df.select("doc_id", "text"))
    )
    tokens_by_domain = dict(
        collect_sorted_rows(mixture_df.groupBy("domain").sum("n_tokens"))
    )
    assert tokens_by_domain == {"web": 3600, "reference": 2160, "books": 1440}


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_classifier", None),
        ("exact_dedup", {-3: 1, -4: 1, -5: 1, -6: 1, -7: 2, 2**63 - 1: 1}),
        (
            "jaccard_join",
            {-1: 1, -2: 1, -3: 1, -4: 1, -5: 1, -6: 1, -7: 2, None: 1, 2**63 - 1: 1},
        ),
        ("decontamination", Counter(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)),
        ("source_mixing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_task_retries(spark, folder, name, survivors):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = collect_sorted_rows(
        stage(spark, docs_df.mapInArrow(fail_first_attempt, docs_df.schema), folder)
    )
    assert rows and {row[:2] for row in rows} <= set(EDGE_CASE_DOCUMENTS)
    assert survivors in (None, Counter(row[0] for row in rows))


def test_stages_return_no_rows_for_empty_corpus(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).isEmpty()
