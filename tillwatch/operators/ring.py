"""Consistent hashing: find the node that owns each key on one or several hash rings."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.hashing import PARTITION_HASH_BITS, partition_hash_str
from tillwatch.sources.literals import create_literal_df

_HASH_SPACE_SIZE = 2**PARTITION_HASH_BITS


@dataclass(frozen=True)
class HashRing:
    """A hash ring of nodes numbered from 0, each with `vnodes` virtual nodes."""

    nodes: int
    vnodes: int

    def points(self) -> list[tuple[int, int]]:
        """Return (token, node) for every virtual node, sorted by token and then by node."""
        return sorted(
            (partition_hash_str(f"{node}#{index}"), node)
            for node in range(self.nodes)
            for index in range(self.vnodes)
        )


def with_ring_nodes(
    df: DataFrame, hash_col: str, rings: Mapping[str, HashRing]
) -> DataFrame:
    """Add a column per ring with the node of the next token after the key's hash, wrapping around.

    The hash space is split at every ring's tokens and at evenly spaced sector boundaries, so each
    range lies in one sector and has one owner per ring. Keys find their range by an equi-join on
    the sector, which averages two ranges. Ranges are broadcast: there are at most two per token.
    """
    points = [ring.points() for ring in rings.values()]
    ring_tokens = [[token for token, _ in ring] for ring in points]
    width = _HASH_SPACE_SIZE // sum(map(len, points))
    bounds = sorted(set(range(0, _HASH_SPACE_SIZE, width)).union(*ring_tokens))

    def find_owners(start: int) -> list[int]:
        return [
            ring[bisect_right(tokens, start) % len(tokens)][1]
            for ring, tokens in zip(points, ring_tokens)
        ]

    hash_ranges = create_literal_df(
        df.sparkSession,
        [
            (start // width, start, end, *find_owners(start))
            for start, end in zip(bounds, [*bounds[1:], _HASH_SPACE_SIZE])
        ],
        "_sector bigint, _start bigint, _end bigint, "
        + ", ".join(f"{name} int" for name in rings),
    )
    join_condition = f"_sector = {hash_col} div {width} AND {hash_col} >= _start AND {hash_col} < _end"
    return df.join(F.broadcast(hash_ranges), F.expr(join_condition), "left").drop(
        "_sector", "_start", "_end"
    )
