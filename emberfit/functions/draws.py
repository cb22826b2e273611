"""Deterministic random sampling.

Each value is derived from a hash of the seed and the row's keys. Unlike ``rand()``, it does not depend on
partitioning or row order, so a retried task produces the same values as the failed attempt.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    cos,
    lit,
    log1p,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from emberfit.functions.numeric import ColumnOrName

# About 1 in 22 normal samples is beyond two standard deviations, so all eight attempts fail once in 5e10.
_NORMAL_ATTEMPTS = 8


def random_bits(seed: int, *keys: ColumnOrName) -> Column:
    """Sample a ``bigint`` uniformly from its full range."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return shiftrightunsigned(random_bits(seed, *keys), 64 - 53) / float(2**53)


def uniform_float(seed: int, *keys: ColumnOrName) -> Column:
    """Sample a float uniformly from [0, 1). Only 24 bits are used, so it cannot round up to 1."""
    return (
        shiftrightunsigned(random_bits(seed, *keys), 64 - 24) / float(2**24)
    ).cast("float")


def truncated_normal(seed: int, *keys: ColumnOrName) -> Column:
    """Sample a standard normal (Box-Muller), resampling values beyond two standard deviations."""

    def sample_unless_accepted(accepted: Column, attempt: Column) -> Column:
        radius = sqrt(-2 * log1p(-uniform(seed, *keys, attempt)))
        value = radius * cos(2 * math.pi * uniform(seed, *keys, -attempt))
        return coalesce(accepted, when(F.abs(value) <= 2, value))

    attempts = sequence(lit(1), lit(_NORMAL_ATTEMPTS))
    return coalesce(
        aggregate(attempts, lit(None).cast("double"), sample_unless_accepted), lit(0.0)
    )
