"""Vectorised word splitting and hashing, run on executors in batches of a few megabytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2**21


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded as vocabulary indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def where(self, mask: np.ndarray) -> "Words":
        """Return only the word occurrences where `mask` is true."""
        return Words(self.vocabulary, self.codes[mask], run_sums(mask, self.lengths))


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().to_numpy(),
    )
    return drop_empty_words(words)


def drop_empty_words(words: Words) -> Words:
    """Filter out zero-length words."""
    return words.where((byte_lengths(words.vocabulary) > 0)[words.codes])


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each non-null string."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last item."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + item_hashes
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    return mixed


def window_hashes(
    items: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each sliding window of `width` items within a run."""
    n_windows = max(len(items) - width + 1, 0)
    hashes = items[:n_windows]
    for shift in range(1, width):
        hashes = extend_hashes(hashes, items[shift : shift + n_windows])
    windows_per_run = np.maximum(lengths - width + 1, 0)
    starts = np.repeat(run_starts(lengths), windows_per_run) + positions_in_runs(
        windows_per_run
    )
    return hashes[starts], starts


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each consecutive run; empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def balanced_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into similarly sized ranges that exceed `target_size` by less than one item."""
    total_size = int(sizes.sum())
    n_ranges = max(1, -(-total_size // target_size))
    split_points = np.searchsorted(
        run_starts(sizes), np.arange(n_ranges) * total_size / n_ranges
    )
    return pairwise(np.unique(np.append(split_points, len(sizes))).tolist())


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds at most about `target_bytes` of `text`."""
    for batch in batches:
        for start, end in balanced_ranges(byte_lengths(batch["text"]), target_bytes):
            yield batch[start:end]
