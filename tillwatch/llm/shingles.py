"""Build word shingle sets for measuring text similarity."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.words import (
    split_batches_by_bytes,
    hash_strings,
    run_sums,
    split_words,
    window_hashes,
)
from tillwatch.operators.kernels import build_list_array


def with_shingles(df: DataFrame, width: int, sample_fraction: float = 1.0) -> DataFrame:
    """Replace the non-null `text` column with its full shingle set `size` and its `shingles`.

    A shingle is the 64-bit hash of `width` consecutive words after ASCII lowercasing. A shorter
    text yields one shingle, and a text with no words yields none. `shingles` contains only the
    hashes in the lowest `sample_fraction` of the hash space.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, sizes = _shingle_sets(batch["text"], width)
            is_sampled = hashes <= max_hash
            shingles = build_list_array(
                hashes[is_sampled].view(np.int64), run_sums(is_sampled, sizes)
            )
            result = batch.append_column("size", pa.array(sizes)).append_column(
                "shingles", shingles
            )
            yield result.drop_columns("text")

    passthrough_schema = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        shingle_batches, f"{passthrough_schema}, size bigint, shingles array<bigint>"
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as one flat array, along with the count per text."""
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.cumsum(words.lengths).repeat(padding),
        0,
    )
    hashes, _ = window_hashes(padded, words.lengths + padding, width)
    counts = np.maximum(words.lengths + padding - width + 1, 0)
    offsets = np.append(0, np.cumsum(counts))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], run_sums(is_first[:-1], counts)
