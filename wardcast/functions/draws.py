"""Deterministic pseudorandom values computed by hashing a seed, a salt and a row's key.

``rand(seed)`` depends on partitioning, so its output can change between clusters and even on task
retries. Hashing gives the same result regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, expr, get, lit, pmod

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator for rows identified by ``key``. Different salts give independent values."""

    seed: int
    key: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer, usable as a random sort key."""
        return expr(self._bits_sql(salt))

    def uniform(self, salt: str) -> Column:
        """Return a uniform double in the open interval (0, 1)."""
        return expr(self.uniform_sql(salt))

    def uniform_sql(self, salt: str) -> str:
        fraction = f"shiftrightunsigned({self._bits_sql(salt)}, {64 - _FRACTION_BITS})"
        return f"({fraction} + 0.5D) / {2**_FRACTION_BITS}D"

    def below(self, salt: str, limit: Column | int) -> Column:
        """Return a uniform integer from 0 to ``limit - 1``, inclusive."""
        return pmod(self.bits(salt), lit(limit)).cast("int")

    def choice(self, salt: str, values: Sequence) -> Column:
        """Return an element of ``values`` chosen uniformly at random."""
        return get(lit(list(values)), self.below(salt, len(values)))

    def day(self, salt: str, start_date: Column, end_date: Column) -> Column:
        """Return a uniform date from ``start_date`` to ``end_date``, inclusive."""
        return date_add(
            start_date, self.below(salt, datediff(end_date, start_date) + 1)
        )

    def _bits_sql(self, salt: str) -> str:
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        return f"xxhash64({self.seed:d}L, '{salt}', {key_sql})"
