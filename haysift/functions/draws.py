"""Deterministic random column expressions.

Each value is derived from a hash of the seed, a salt and the row key. Unlike ``rand``, it does not depend on
partitioning or row order, so task retries and reruns on other clusters produce the same values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    exp,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RandomColumns:
    """Random column generator for rows identified by ``key``. Different salts produce independent values."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return 64 pseudorandom bits."""
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.key)

    def uniform(self, salt: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 11) * 2.0**-53

    def integer(self, salt: str, low: int, high: int | Column) -> Column:
        """Sample an integer uniformly from [low, high)."""
        return pmod(self.bits(salt), high - low) + low

    def normal(self, salt: str, mean: float = 0.0, std: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log1p(-self.uniform(f"{salt}:radius")))
        return mean + std * radius * cos(math.tau * self.uniform(f"{salt}:angle"))

    def lognormal(self, salt: str, mean: float, std: float) -> Column:
        """Sample from a log-normal distribution. ``mean`` and ``std`` describe the underlying normal distribution."""
        return exp(self.normal(salt, mean, std))

    def choice(self, salt: str, values: Sequence[Any]) -> Column:
        """Sample uniformly from ``values``."""
        return lit(list(values))[self.integer(salt, 0, len(values))]

    def weighted(self, salt: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )
        draw = self.uniform(salt) * sum(weights.values())
        *buckets, (last_value, _) = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(when(draw < upper, lit(value)) for value, upper in buckets),
            lit(last_value),
        )
