"""Deterministic pseudo-random numbers derived from row keys.

``rand()`` can change with partitioning and task retries. Hashing the key instead gives each row the
same values regardless of partitioning or recomputation.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


class RowRandom:
    """Per-row random generator keyed on ``key_cols``. Different salts produce independent values."""

    def __init__(self, seed: int, *key_cols: str) -> None:
        self._seed = seed
        self._keys = key_cols

    def bits(self, salt: str) -> Column:
        """Sample a uniform signed 64-bit integer."""
        return xxhash64(lit(f"{self._seed}:{salt}"), *self._keys)

    def uniform(self, salt: str) -> Column:
        """Sample a uniform double in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(self, salt: str, low: int | Column, high: int | Column) -> Column:
        """Sample a uniform bigint between ``low`` and ``high``, inclusive."""
        return floor(self.uniform(salt) * (high - low + 1)) + low

    def choice(self, salt: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a category from a mapping of category to probability."""
        sample = self.uniform(salt)
        *upper_bounds, (last_category, _) = zip(
            probabilities, accumulate(probabilities.values())
        )
        return coalesce(
            *[when(sample < bound, category) for category, bound in upper_bounds],
            lit(last_category),
        )

    def normal(self, salt: str) -> Column:
        """Sample a standard normal value using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{salt}:radius")))
        return radius * cos(2 * math.pi * self.uniform(f"{salt}:angle"))
