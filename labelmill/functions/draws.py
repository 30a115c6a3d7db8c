"""Deterministic pseudo-random numbers.

Each value is a hash of the row key, so it is independent of partitioning, task retries and
other rows. Different salts produce independent values from the same seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_MANTISSA_BITS = 53


def draw(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns to an integer uniformly distributed over the full 64-bit range."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(draw(key_cols, seed, salt), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def shuffle_sort_key(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a struct that sorts rows in pseudo-random order, breaking ties by row key."""
    return F.struct(
        draw(key_cols, seed, salt).alias("draw"), F.struct(*key_cols).alias("key")
    )
