"""Deterministic random number generation.

Every value is a hash of a seed, a purpose and row keys. A retried task therefore generates the same numbers as
the failed attempt, and values generated for different purposes are independent.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING_SEED = 24
ANALYSIS_SEED = 42

KEY_BITS = 53


def random_key(seed: int, purpose: str, *keys: Column) -> Column:
    """Return a uniformly distributed integer of ``KEY_BITS`` bits."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys), 64 - KEY_BITS
    )


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return random_key(seed, purpose, *keys) / float(2**KEY_BITS)


def uniform_from_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Derive new uniform values in [0, 1) from random keys with the SplitMix64 mixer, for use inside a task."""
    bits = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> (64 - KEY_BITS)) / float(2**KEY_BITS)
