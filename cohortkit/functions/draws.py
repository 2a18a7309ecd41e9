"""Deterministic random values derived from a seed and the row key.

``rand(seed)`` depends on row position, so its values change with partitioning and can change when a task is retried.
Hashing the key gives each row the same values across clusters and task attempts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from numbers import Integral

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

from cohortkit.functions.columns import ColumnOrName

DEFAULT_SEED = 42
_FRACTION_BITS = 52


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random generator for rows identified by ``keys``. Different tags give independent samples."""

    seed: int
    keys: Sequence[ColumnOrName]

    def __post_init__(self) -> None:
        if isinstance(self.seed, bool) or not isinstance(self.seed, Integral):
            raise ValueError(f"the seed must be a whole number, got {self.seed!r}")

    def bits(self, tag: str) -> Column:
        """Sample a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}:{tag}"), *self.keys)

    def unit(self, tag: str) -> Column:
        """Sample uniformly from the open interval (0, 1), so the logarithm is always defined."""
        return (
            shiftrightunsigned(self.bits(tag), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS

    def uniform(self, tag: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return low + (high - low) * self.unit(tag)

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + floor(self.unit(tag) * (high - low + 1))

    def exponential(self, tag: str) -> Column:
        """Sample from an exponential distribution with mean 1."""
        return -log(self.unit(tag))

    def normal(self, tag: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(2 * self.exponential(f"{tag}:radius"))
        return mean + stddev * radius * cos(math.tau * self.unit(f"{tag}:angle"))

    def choice(self, tag: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        options = list(weights)
        cum_weights = list(accumulate(weights.values()))
        sample = self.unit(tag) * cum_weights[-1]
        branches = [
            when(sample < threshold, option)
            for option, threshold in zip(options[:-1], cum_weights)
        ]
        return coalesce(*branches, lit(options[-1]))
