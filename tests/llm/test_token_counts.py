"""Compare chunked token counts with each tokenizer's count for the full text."""

import functools
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SMALL_PARTITION_CONF,
    make_corpus,
    sort_rows,
)
from tests.support import get_executed_plan, sample_dir, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.token_counts import LOADERS, TokenCounter, count_tokens

VOCABULARY_FILES = (
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
)

_FRAGMENTS = st.sampled_from(
    [" ", " ", " ", "\n", "\t", " ", " ", "　", "\x85", "▁", "́", "\0"]
    + ["\n\n", "\r\n", "\r", "\x1c", "\x7f"]
    + [
        "the",
        "A",
        "'s",
        "'",
        "12",
        "Σ",
        "İ",
        "語",
        "😀",
        "<|endoftext|>",
        "<s>",
        ".",
        "--",
    ]
) | st.characters(codec="utf-8")


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoder(name: str):
    return LOADERS[vocabulary(name).suffix](vocabulary(name).read_bytes())


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(vocabulary(VOCABULARY_FILES[0])))
    texts = [row[1] or "" for row in rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sort_rows(
        (row[0], len(t.encode()), len(e)) for row, t, e in zip(rows, texts, encodings)
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5
    )
)
def test_chunking_preserves_token_counts(name, texts):
    counter = TokenCounter(encoder(name), batch_bytes=16)
    assert counter.count(pa.array(["skipped", *texts])[1:]).tolist() == encoder(name)(
        texts
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_long_text_is_tokenized_in_deduplicated_chunks(name):
    seen_chunks = []
    counter = TokenCounter(
        lambda batch: seen_chunks.extend(batch) or encoder(name)(batch), 64
    )
    seen_chunks.clear()
    counter.count(pa.array(["one two three " * 1000 + "end"]))
    assert (
        len(seen_chunks) == len(set(seen_chunks)) <= 5
        and max(map(len, seen_chunks)) <= 6
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES[:3])
@pytest.mark.parametrize("separator", ["\t", "\n", "\n\n", "\r\n"])
def test_long_text_without_spaces_is_split_on_newlines_and_tabs(name, separator):
    seen_chunks = []
    text = separator.join(["語言模型。", "1,2,3"] * 1000)
    counter = TokenCounter(
        lambda batch: seen_chunks.extend(batch) or encoder(name)(batch), 64
    )
    seen_chunks.clear()
    assert counter.count(pa.array([text])).tolist() == encoder(name)([text])
    assert max(map(len, seen_chunks)) <= 7


def test_chunking_is_disabled_when_tokens_span_words():
    counter = TokenCounter(lambda batch: [len(text) // 7 for text in batch])
    assert counter.count(pa.array(["a b c d e f g h"])).tolist() == [2]


def test_edge_case_documents_match_reference_counts(spark, settings):
    settings(SMALL_PARTITION_CONF)
    counts_df = count_tokens(
        make_corpus(spark, EDGE_CASE_DOCUMENTS),
        str(vocabulary(VOCABULARY_FILES[0])),
        4096,
    )
    assert collect_sorted_rows(counts_df) == reference_token_counts(EDGE_CASE_DOCUMENTS)
    assert count_tokens(
        make_corpus(spark, []), str(vocabulary(VOCABULARY_FILES[-1]))
    ).isEmpty()


def test_query_flags_documents_exceeding_context_length(spark):
    data_dir = sample_dir("sf0.001")
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(
            collect_sorted_rows(read_corpus(spark, data_dir))
        )
    ]
    counts_df = queries.token_counts(spark, data_dir)
    assert collect_sorted_rows(counts_df) == expected and any(
        row[3] for row in expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)
