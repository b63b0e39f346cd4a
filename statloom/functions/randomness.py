"""Deterministic random draws derived from a seed and a row key.

Unlike `rand()` and `randomSplit`, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52
# Above this count, the Poisson(1) tail probability is below the resolution of a uniform draw.
_MAX_POISSON_COUNT = 18


def uniform(*key: Column | str, seed: int, purpose: str) -> Column:
    """Draw uniformly from the open interval (0, 1). `purpose` salts the hash for independent draws under one seed."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *key), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def uniform_to_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count by inverse transform sampling."""
    cdf = math.exp(-1)
    count = F.when(draw < cdf, 0)
    for k in range(1, _MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(draw < cdf, k)
    return count.otherwise(_MAX_POISSON_COUNT)
