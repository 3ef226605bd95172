"""A smoothed n-gram model as a weighted automaton with backoff arcs, built per block of texts."""

from __future__ import annotations

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillwatch.llm.words import hash_strings, run_starts, split_words, window_hashes

# Codes of the text boundary tokens. The tokens contain spaces, so they cannot collide with a word.
START, END = 0, 1
_BOUNDARY_TOKENS = ("start of text", "end of text")

ROOT = 0

# The token stream is split into lanes of this length for vectorized traversal.
LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one length, indexed in hash order."""

    hashes: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray


class TokenBlock(NamedTuple):
    """Consecutive texts encoded as one token stream, each delimited by START and END."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> TokenBlock:
        """Tokenize non-null texts into words, lowercasing ASCII letters only."""
        words = split_words(pc.ascii_lower(texts))
        lengths = words.lengths + len(_BOUNDARY_TOKENS)
        codes = np.full(lengths.sum(), -1, np.int32)
        codes[run_starts(lengths)], codes[np.cumsum(lengths) - 1] = START, END
        word_codes, word_hashes = pd.factorize(
            hash_strings(words.vocabulary)[words.codes]
        )
        codes[codes < 0] = word_codes + len(_BOUNDARY_TOKENS)
        return cls(
            np.append(hash_strings(pa.array(_BOUNDARY_TOKENS)), word_hashes),
            codes,
            lengths,
        )

    @classmethod
    def unpacked(cls, data: bytes) -> TokenBlock:
        """Deserialize a block from the output of `packed`."""
        stream = io.BytesIO(zstandard.decompress(data))
        vocabulary, byte_planes, lengths = (np.load(stream) for _ in cls._fields)
        return cls(vocabulary, byte_planes.T.ravel().view(np.int32), lengths)

    def packed(self) -> bytes:
        """Serialize and compress the block. Codes are small, so byte shuffling aids compression."""
        stream = io.BytesIO()
        byte_planes = self.codes[:, None].view(np.uint8).T.copy()
        for array in self._replace(codes=byte_planes):
            np.save(stream, array)
        return zstandard.compress(stream.getvalue(), level=1)

    def grams(self, length: int) -> Ngrams:
        """Return the n-grams within texts, with each occurrence's end position and n-gram id."""
        if length == 1:
            unique_hashes, ngram_ids = np.unique(self.vocabulary, return_inverse=True)
            return Ngrams(
                unique_hashes, np.arange(len(self.codes)), ngram_ids[self.codes]
            )
        hashes, starts = window_hashes(
            self.vocabulary[self.codes], self.lengths, length
        )
        unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        return Ngrams(unique_hashes, starts + length - 1, ngram_ids)


class Smoothing(NamedTuple):
    """Smoothing parameters for converting n-gram counts to probabilities.

    The unigram probability is (c + 1/2) / (`tokens` + (`distinct` + 1) / 2), which reserves one
    pseudocount for all out-of-vocabulary words. Given a history h, a word's probability is
    (c(h, word) + `prior` * p) / (c(h) + `prior`), where p is its probability given h without its
    first word (MacKay and Peto, 1995).
    """

    tokens: int
    distinct: int
    prior: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


class BackoffAutomaton:
    """The subset of the model's states and arcs reachable from a block's texts.

    A state is a history seen in training; ROOT is the empty history. Each observed n-gram is an
    arc from its history, weighted by its log10 probability. A state with no arc for the next word
    backs off to its shorter history, weighted by the probability mass reserved for the prior.
    """

    def __init__(
        self, block: TokenBlock, counts: Sequence[np.ndarray], smoothing: Smoothing
    ):
        """`counts[n - 1]` holds the training count of each n-gram in `block.grams(n)`."""
        self._order = len(counts)
        self._symbols = len(block.vocabulary)
        self.word_counts = np.zeros(self._symbols, np.int64)
        backoffs = np.array([ROOT])
        backoff_masses = np.ones(1)
        arcs = []
        level_start = ROOT
        # State and probability of the previous order's n-gram ending at each position.
        states = np.full(len(block.codes), ROOT)
        probabilities = np.zeros(len(block.codes))
        for length, count in enumerate(counts, 1):
            ngrams = block.grams(length)
            ends = np.empty(len(count), np.int64)
            ends[ngrams.numbers] = ngrams.ends
            labels, targets = block.codes[ends], states[ends]
            if length == 1:
                sources = np.full(len(count), ROOT)
                has_arc = np.ones(len(count), bool)
                probability = np.where(labels == START, 1.0, smoothing.unigram(count))
                self.word_counts[labels] = count
            else:
                # If an n-gram's history is not a state, any count comes from a hash collision.
                sources = states[ends - 1]
                has_arc = (count > 0) & (sources >= level_start)
                probability = (
                    count / smoothing.prior + probabilities[ends]
                ) * backoff_masses[sources]

            if length < self._order:
                histories = np.flatnonzero(has_arc & (count > 0) & (labels != END))
                suffix_states = targets[histories]
                level_start = len(backoffs)
                targets[histories] = level_start + np.arange(len(histories))
                backoffs = np.append(backoffs, suffix_states)
                new_masses = smoothing.prior / (count[histories] + smoothing.prior)
                backoff_masses = np.append(backoff_masses, new_masses)
                states[ngrams.ends] = targets[ngrams.numbers]
                probabilities[ngrams.ends] = probability[ngrams.numbers]
            keys = sources * self._symbols + labels
            arcs.append(
                (keys[has_arc], targets[has_arc], np.log10(probability[has_arc]))
            )

        self._failures = backoffs
        self._failure_weights = np.log10(backoff_masses)
        keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)

    def root_weights(self, codes: np.ndarray) -> np.ndarray:
        """Return the log10 unigram probability of each token."""
        return self._step(np.full(self._symbols, ROOT), np.arange(self._symbols))[codes]

    def traverse(self, codes: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return the log10 probability of each token.

        A state depends only on the last `order - 1` tokens, so overlapping the lanes by that many
        tokens puts each lane in the correct state at its first scored token.
        """
        overlap = self._order - 1
        num_lanes = -(-len(codes) // LANE_TOKENS)
        padded = np.pad(
            codes, (overlap, num_lanes * LANE_TOKENS - len(codes)), constant_values=END
        )
        states = np.full(num_lanes, ROOT)
        weights = [
            self._step(states, padded[step::LANE_TOKENS][:num_lanes])
            for step in range(overlap + LANE_TOKENS)
        ]
        return np.stack(weights[overlap:], axis=1).ravel()[: len(codes)]

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each lane's state in place by one token and return the summed arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            sources = states[pending]
            arcs = self._arcs.get_indexer(sources * self._symbols + labels[pending])
            found = arcs >= 0
            weights[pending] += np.where(
                found, self._weights[arcs], self._failure_weights[sources]
            )
            states[pending] = np.where(
                found, self._targets[arcs], self._failures[sources]
            )
            pending = pending[~found]
        return weights
