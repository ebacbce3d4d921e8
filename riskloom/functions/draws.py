"""Deterministic pseudo-random values hashed from a seed, a salt and the row's key.

Unlike ``rand()``, they are stable across retries, repartitioning and reruns. Different salts
produce independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
DOUBLE_PRECISION_BITS = 53


def random_long(seed: int, salt: str, *keys: str) -> Column:
    """Return a pseudo-random value uniformly distributed over all 64-bit integers."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_fraction(seed: int, salt: str, *keys: str) -> Column:
    """Return a pseudo-random value uniformly distributed over [0, 1)."""
    bits = shiftrightunsigned(
        random_long(seed, salt, *keys), 64 - DOUBLE_PRECISION_BITS
    )
    return bits / float(2**DOUBLE_PRECISION_BITS)
