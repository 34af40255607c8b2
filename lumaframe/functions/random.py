"""Deterministic random values that depend only on a seed and a row's key.

``rand()`` depends on partitioning, so a retried task could produce different values.
Hashing the key gives each row the same value regardless of cluster or row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, shiftrightunsigned, xxhash64


@dataclass(frozen=True)
class KeyedRandom:
    """Random values for rows identified by ``key``. Different salts give independent values."""

    seed: int
    key: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return shiftrightunsigned(self.bits(salt), 11) * ((high - low) / 2**53) + low

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform integer between ``low`` and ``high``, inclusive."""
        return (pmod(self.bits(salt), high - low + 1) + low).cast("int")

    def chance(self, salt: str, probability: float) -> Column:
        return self.uniform(salt) < probability


def leading_bits(hash_value: Column | str, num_bits: int) -> Column:
    """Map a 64-bit hash to one of ``2 ** num_bits`` equal-width buckets, preserving order."""
    return (shiftright(hash_value, 64 - num_bits) + 2 ** (num_bits - 1)).cast("int")
