"""Partition key hashes and deterministic pseudorandom values derived from row data.

Unlike `rand`, hash-based values are reproducible across clusters, partition layouts and task
retries.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITION_HASH_BITS = 32
_HEX_DIGITS = PARTITION_HASH_BITS // 4
_DOUBLE_STEPS = 2**53


def partition_hash(key: Column | str) -> Column:
    """Return the first 32 bits of the key's MD5 as an unsigned integer, portable across clients."""
    return F.conv(F.substring(F.md5(key), 1, _HEX_DIGITS), 16, 10).cast("bigint")


def partition_hash_str(key: str) -> int:
    """Compute `partition_hash` for a single Python string."""
    return int(
        hashlib.md5(key.encode(), usedforsecurity=False).hexdigest()[:_HEX_DIGITS], 16
    )


def seeded_randint(upper_bound: int, key: Column | str, seed: int | str) -> Column:
    """Return a deterministic, uniformly distributed integer in `[0, upper_bound)`."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(upper_bound))


def seeded_uniform(key: Column | str, seed: int | str) -> Column:
    """Return a deterministic, uniformly distributed double in `[0, 1)`."""
    return seeded_randint(_DOUBLE_STEPS, key, seed) / _DOUBLE_STEPS


def seeded_choice(choices: Sequence, key: Column | str, seed: int | str) -> Column:
    """Return a deterministic, uniformly sampled element of `choices`."""
    return F.lit(list(choices))[seeded_randint(len(choices), key, seed).cast("int")]
