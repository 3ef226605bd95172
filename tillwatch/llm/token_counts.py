"""Count tokens with a pretrained tokenizer, without storing the tokens themselves."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from tillwatch.llm.corpus import texts
from tillwatch.llm.words import (
    BATCH_BYTES,
    balanced_ranges,
    split_batches_by_bytes,
    byte_lengths,
    run_sums,
)

Encoder = Callable[[list[str]], list[int]]

MAX_VOCABULARY_BYTES = 64 * 2**20

# Each task caches token counts per segment and clears the cache once its text exceeds this size.
MAX_CACHE_BYTES = 2**23

# Limits the text per tokenizer call, because the output takes far more memory than the input.
ENCODE_BYTES = 2**16

# Pre-tokenization regex for byte-level BPE; rank files do not include it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Whitespace between words where a text may be split, provided the token count is unaffected.
SEPARATORS = (" ", "\t", "\n", "\n\n", "\r\n")

_SPACE = ord(" ")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# The last byte of U+2581, which sentencepiece treats as a space.
_SPACE_MARK_END = 0x81

_PROBE_TEXT = "It's one of the 1 000 000 ways , isn't it ? In New York : a b c ( é ü ) 語 語 . The end"


def count_tokens(
    docs: DataFrame, vocab_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each full text; 0 if null or empty.

    `vocab_path` is a `.json` (tokenizers), `.model` (sentencepiece) or `.tiktoken` file on the
    driver. No BOS or EOS tokens are added, truncation and padding are disabled, and special
    tokens inside a text get the tokenizer's default handling.

    No shuffle is needed. Each task splits its texts into segments at token boundaries and
    processes them in batches of about `batch_bytes`, so a very large text spans many batches.
    Repeated segments are encoded once. Texts are not split if the tokenizer's tokens span words.
    """
    path = Path(vocab_path)
    if path.suffix not in LOADERS:
        raise ValueError(f"A vocabulary file ends in one of {sorted(LOADERS)}: {path}")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"A vocabulary file may have {MAX_VOCABULARY_BYTES} bytes: {path}"
        )
    load_encoder = LOADERS[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(load_encoder(content.value), batch_bytes)
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_lengths(batch["text"]),
                    "n_tokens": counter.count(batch["text"]),
                }
            )

    return texts(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class TokenCounter:
    """Counts tokens by splitting texts into segments and summing cached per-segment counts."""

    def __init__(self, encode: Encoder, batch_bytes: int = BATCH_BYTES):
        self._encode = encode
        self._batch_bytes = batch_bytes
        self._remembered: dict[str, int] = {}
        self._remembered_bytes = 0
        # Whitespace at a split goes to the next segment, unless the tokenizer implies a prefix space.
        self._separators = [
            sep for sep in SEPARATORS if _is_split_safe(encode, sep, r"(?=\s\S)")
        ]
        self._drops_space = " " not in self._separators and _is_split_safe(
            encode, " ", " "
        )
        if self._drops_space:
            self._separators = [" "]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each non-null text."""
        segments, segments_per_text = self._pieces(texts.cast(pa.large_string()))
        counts = np.zeros(len(segments), np.int64)
        for start, end in balanced_ranges(byte_lengths(segments), self._batch_bytes):
            dict_encoded = segments[start:end].dictionary_encode()
            counts[start:end] = self._lengths(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
        return run_sums(counts, segments_per_text)

    def _pieces(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        _, offsets_buffer, content = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(content, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        split_points = _find_safe_split_points(content, text_offsets, self._separators)
        starts = np.sort(np.concatenate([text_offsets, split_points]))
        if self._drops_space:
            content = np.delete(content, split_points)
            starts = starts - np.searchsorted(split_points, starts)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
        )
        return segments, np.diff(np.searchsorted(split_points, text_offsets)) + 1

    def _lengths(self, segments: pa.Array) -> np.ndarray:
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        strings = segments.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._remembered.get(segment, -1) for segment in strings], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        sizes = byte_lengths(segments)[cache_misses]
        for start, end in balanced_ranges(sizes, ENCODE_BYTES):
            batch = strings[cache_misses[start:end]].tolist()
            counts[cache_misses[start:end]] = batch_counts = self._encode(batch)
            self._remembered.update(zip(batch, batch_counts, strict=True))
        self._remembered_bytes += sizes.sum()
        return counts


def _is_split_safe(encode: Encoder, separator: str, split_pattern: str) -> bool:
    """Check whether splitting a probe text joined by `separator` preserves its token count."""
    probe = _PROBE_TEXT.replace(" ", separator)
    unsplit_count, *segment_counts = encode([probe, *re.split(split_pattern, probe)])
    return unsplit_count == sum(segment_counts)


def _find_safe_split_points(
    content: np.ndarray, text_offsets: np.ndarray, separators: list[str]
) -> np.ndarray:
    """Return the last-byte offset of each separator directly between visible characters of a text."""
    is_boundary, is_split_point = np.zeros((2, len(content) + 1), bool)
    is_boundary[text_offsets] = True
    for separator in map(str.encode, separators):
        width = len(separator)
        ends = np.flatnonzero(content[width:-1] == separator[-1]) + width
        before = content[ends - width]
        after = content[ends + 1]
        is_safe = (before > _SPACE) & (before != _SPACE_MARK_END)
        is_safe &= (
            (after > _SPACE)
            & ~np.isin(after, _WIDE_SPACE_LEADS)
            & ~is_boundary[ends + 1]
        )
        for lookback, byte in enumerate(reversed(separator)):
            is_safe &= (content[ends - lookback] == byte) & ~is_boundary[
                ends - lookback
            ]
        is_split_point[ends[is_safe]] = True
    return np.flatnonzero(is_split_point)


def _tokenizers_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda batch: [
        *map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
    ]


def _sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda batch: [*map(len, processor.encode(batch, num_threads=1))]


def _tiktoken_encoder(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda batch: [len(encoding.encode_ordinary(text)) for text in batch]


# Maps each vocabulary file extension to a function that builds an encoder from the file's bytes.
LOADERS = {
    ".json": _tokenizers_encoder,
    ".model": _sentencepiece_encoder,
    ".tiktoken": _tiktoken_encoder,
}
