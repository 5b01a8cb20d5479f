"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand``, they don't depend on partitioning or row order, so a retried task generates
the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples in different namespaces are independent."""
    hash_bits = F.xxhash64(F.lit(f"{seed}/{namespace}"), *key_cols)
    return F.shiftrightunsigned(hash_bits, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def standard_normal(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, f"{namespace}/radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(seed, f"{namespace}/angle", *key_cols))


def poisson_quantile(mean: float, probability: Column) -> Column:
    """Evaluate the Poisson inverse CDF, mapping a uniform ``probability`` to a count."""
    if mean <= 0:
        raise ValueError("the mean must be positive")
    # The tail probability beyond this count is negligible at double precision.
    max_count = math.ceil(mean + 9 * math.sqrt(mean) + 9)
    cdf = math.exp(-mean)
    count = F.when(probability < cdf, 0)
    for k in range(1, max_count):
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        count = count.when(probability < cdf, k)
    return count.otherwise(max_count)
