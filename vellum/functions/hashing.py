"""Seeded randomness that does not depend on partitioning or row order.

A value drawn for a row is a function of the seed and the row's own key, so
re-running a job, re-partitioning its input or adding rows never changes the
draws of existing rows (unlike ``rand()`` or ``randomSplit``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(seed: int, *keys: Column | str) -> Column:
    """A double in [0, 1) determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(_MANTISSA))


def poisson_one_bounds(tail: float = 1e-17) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson(1) variable until the tail is negligible."""
    bounds, total, k, term = [], 0.0, 0, math.exp(-1.0)
    while 1.0 - total > tail and k < 40:
        total += term
        bounds.append(total)
        k += 1
        term /= k
    return bounds


def poisson_one(seed: int, *keys: Column | str) -> Column:
    """A Poisson(1) draw (the count of one row in a bootstrap sample) per key.

    Drawing each row's count independently from Poisson(1) is the standard
    distributed form of n draws with replacement (Oza and Russell, 2001).
    """
    u = uniform(seed, *keys)
    bounds = poisson_one_bounds()
    expr = F.lit(len(bounds))
    for k in range(len(bounds) - 1, -1, -1):
        expr = F.when(u < F.lit(bounds[k]), F.lit(k)).otherwise(expr)
    return expr.cast("int")
