"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003

# None represents a marked (already tiled) token or a gap that matches cannot cross.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A matching token span in the item and the text that does not overlap any other tile."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens, down to `min_match` tokens.

    Ties are broken by earliest position in the item, then in the text.
    Each scan finds all matches of at least the search length, which is then halved.
    """
    item, text, tiles = list(item), list(text), []
    search_length = len(item)
    while search_length >= min_match:
        tiles += _mark_tiles(
            item, text, _maximal_matches(item, text, search_length), search_length
        )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _maximal_matches(item: Tokens, text: Tokens, search_length: int) -> Iterator[Tile]:
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(item, search_length):
        item_starts_by_hash[window_hash].append(start)
    if not item_starts_by_hash:
        return

    def tokens_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(item) and 0 <= j < len(text) and text[j] == item[i] is not None
        )

    for j, window_hash in _rolling_hashes(text, search_length):
        for i in item_starts_by_hash.get(window_hash, ()):
            if (
                not tokens_match(i - 1, j - 1)
                and item[i : i + search_length] == text[j : j + search_length]
            ):
                length = search_length
                while tokens_match(i + length, j + length):
                    length += 1
                yield Tile(i, j, length)


def _mark_tiles(
    item: Tokens, text: Tokens, matches: Iterator[Tile], search_length: int
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked spans of overlapping matches."""
    heap = [(-length, i, j) for i, j, length in matches]
    heapq.heapify(heap)
    n_unmarked = len(item) - item.count(None)
    while heap and n_unmarked >= search_length:
        neg_length, i, j = heapq.heappop(heap)
        length = -neg_length
        unmarked_mask = [
            None not in pair for pair in zip(item[i : i + length], text[j : j + length])
        ]
        if all(unmarked_mask):
            item[i : i + length] = text[j : j + length] = [None] * length
            n_unmarked -= length
            yield Tile(i, j, length)
            continue
        for is_unmarked, run in groupby(range(length), unmarked_mask.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= search_length:
                heapq.heappush(heap, (-len(offsets), i + offsets[0], j + offsets[0]))


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of `width` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        window_hash = window_hash * _BASE + token
        run_length = run_length + 1
        if run_length > width:
            window_hash -= tokens[end - width] * outgoing_weight
        window_hash %= _MODULUS
        if run_length >= width:
            yield end - width + 1, window_hash
