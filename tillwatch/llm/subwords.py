"""A fastText-style classifier on averaged word and subword embeddings (Joulin et al., 2017)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.words import (
    hash_strings,
    positions_in_runs,
    run_starts,
    run_sums,
    split_words,
    window_hashes,
)

CHAR_NGRAM_SIZES = (2, 3, 4)

# Added once to every text, so empty texts have an embedding and short ones are distinguishable.
_END_OF_TEXT = 0
# Replaces any word bigram already seen in the same text; averaging would otherwise hide repetition.
_REPEATED_PAIR = 1
RESERVED_BUCKETS = 2

_PAIR_BITS = 40


class Example(NamedTuple):
    """A text's distinct features, their relative frequencies, and its probability of label 1."""

    features: np.ndarray
    shares: np.ndarray
    label: float


class HashedFeatures:
    """Hashed word, character n-gram and word bigram features for a batch of texts.

    Word-level features are computed once per distinct word.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        self._words = words = split_words(texts)
        word_hashes = hash_strings(words.vocabulary)
        delimited_words = "".join(
            f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_counts = pc.utf8_length(words.vocabulary).to_numpy() + 2

        def assign_buckets(hashes: np.ndarray) -> np.ndarray:
            return (hashes % (buckets - RESERVED_BUCKETS) + RESERVED_BUCKETS).astype(
                np.int32
            )

        # One entry per feature type: (features flattened in vocabulary order, count per word).
        self._kinds = [
            (assign_buckets(word_hashes), np.ones(len(word_hashes), np.int64))
        ] + [
            (
                assign_buckets(window_hashes(code_points, char_counts, n)[0]),
                (char_counts - n + 1).clip(0),
            )
            for n in CHAR_NGRAM_SIZES
        ]
        self._pair_counts = (words.lengths - 1).clip(0)
        bigrams, _ = window_hashes(word_hashes[words.codes], words.lengths, 2)
        text_indices = np.arange(len(texts), dtype=np.uint64).repeat(self._pair_counts)
        bigrams = np.sort(text_indices << _PAIR_BITS | bigrams >> (64 - _PAIR_BITS))
        self._pairs = assign_buckets(bigrams & (2**_PAIR_BITS - 1))
        self._pairs[1:][bigrams[1:] == bigrams[:-1]] = _REPEATED_PAIR

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over all features of each text."""
        codes = self._words.codes
        lengths = self._words.lengths
        word_sums = sum(
            run_sums(values[features], counts) for features, counts in self._kinds
        )
        features_per_word = sum(counts for _, counts in self._kinds)
        bigram_sums = run_sums(values[self._pairs], self._pair_counts)
        sums = run_sums(word_sums[codes], lengths) + bigram_sums + values[_END_OF_TEXT]
        return sums / (
            run_sums(features_per_word[codes], lengths) + self._pair_counts + 1
        )

    def examples(self, labels: Sequence[float]) -> Iterator[Example]:
        """Yield one training example per text, with the corresponding label."""
        feature_groups = [
            (features, run_starts(counts), counts) for features, counts in self._kinds
        ]
        words_by_text = np.split(self._words.codes, np.cumsum(self._words.lengths))
        bigrams_by_text = np.split(self._pairs, np.cumsum(self._pair_counts))
        for label, codes, bigrams in zip(labels, words_by_text, bigrams_by_text):
            word_features = [
                features[
                    starts[codes].repeat(counts[codes])
                    + positions_in_runs(counts[codes])
                ]
                for features, starts, counts in feature_groups
            ]
            all_features = np.concatenate(
                [*word_features, bigrams, np.array([_END_OF_TEXT], np.int32)]
            )
            unique_features, frequencies = np.unique(all_features, return_counts=True)
            yield Example(
                unique_features,
                (frequencies / len(all_features)).astype(np.float32),
                label,
            )


def train_sgd(
    examples: Sequence[Example],
    shape: tuple[int, int],
    epochs: int,
    initial_lr: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the softmax loss with per-example SGD, decaying the learning rate linearly to 0.

    Returns the bucket embeddings and the output weights that map a mean embedding to two logits.
    """
    rng, (_, dimensions) = np.random.default_rng(seed), shape
    embeddings = (rng.random(shape, np.float32) - 0.5) / dimensions
    output_weights = np.zeros((dimensions, 2), np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_index in enumerate(example_order):
        features, frequencies, label = examples[example_index]
        lr = initial_lr * (1 - step / len(example_order))
        feature_embeddings = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ feature_embeddings
        scaled_error = lr * (
            softmax(mean_embedding @ output_weights) - np.float32([1 - label, label])
        )
        # Normalise the update so the mean embedding's step size is independent of text length.
        feature_embeddings -= np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ scaled_error
        )
        embeddings[features] = feature_embeddings
        output_weights -= np.outer(mean_embedding, scaled_error)
    return embeddings, output_weights


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
