"""Deterministic pseudo-random values derived by hashing a row's columns.

Unlike ``rand()``, they do not depend on row order or partitioning, so task retries and reruns
produce the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class RandomDraws:
    """Random values keyed by the ``identity`` columns. Each ``salt`` gives an independent draw."""

    def __init__(self, seed: int, *identity: Column | str):
        self._seed = seed
        self._identity = identity

    def fraction(self, salt: str) -> Column:
        """Draw a uniform value in [0, 1)."""
        row_hash = F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._identity)
        return F.shiftrightunsigned(row_hash, 11) * 2.0**-53

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Draw an integer from 0 to ``upper_bound - 1``."""
        return F.floor(self.fraction(salt) * upper_bound)

    def whole(self, salt: str, low: int, high: int) -> Column:
        """Draw an integer from ``low`` to ``high``, inclusive."""
        return self.below(salt, high - low + 1) + low

    def money(self, salt: str, low: float, high: float) -> Column:
        """Draw an amount between ``low`` and ``high``, rounded to two decimal places."""
        return F.round(self.fraction(salt) * (high - low) + low, 2)

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Draw one element from ``options``."""
        return F.get(F.lit(list(options)), self.below(salt, len(options)).cast("int"))
