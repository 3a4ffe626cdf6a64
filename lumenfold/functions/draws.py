"""Deterministic pseudorandom numbers derived from a seed and a key.

Unlike `rand`, they are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from lumenfold.functions.columns import ColumnOrName

SEED = 42


def random_sort_key(*keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit sort key. It is collision-free for a single `bigint` key."""
    return xxhash64(lit(seed), *keys)


def uniform(*keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(random_sort_key(*keys, seed=seed), 11) / float(2**53)


def uniform_vector(key: ColumnOrName, size: int, seed: int = SEED) -> Column:
    return transform(
        array_repeat(lit(0), size), lambda _, i: uniform(key, i, seed=seed)
    )
