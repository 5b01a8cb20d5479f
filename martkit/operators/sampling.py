"""Reproducible random sampling without a full shuffle. Requires a unique ``key`` column."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import draws


def draw_samples(
    df: DataFrame, samplers: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Draw several samples in one pass over ``df``, prepending the sample name as ``label_col``.

    Each sampler is an expression for the number of times a row is drawn, such as `bernoulli`.
    """
    label_arrays = [
        F.array_repeat(F.lit(name), count) for name, count in samplers.items()
    ]
    return df.select(F.explode(F.concat(*label_arrays)).alias(label_col), "*")


def bernoulli(key: str, fraction: float, seed: int) -> Column:
    """Draw each row once with probability ``fraction``."""
    return (draws.uniform(seed, "bernoulli", key) < fraction).cast("int")


def with_replacement(key: str, fraction: float, seed: int) -> Column:
    """Draw each row a Poisson-distributed number of times, with mean ``fraction``."""
    return draws.poisson_quantile(fraction, draws.uniform(seed, "replacement", key))


def stratified(
    key: str, stratum_col: str, fractions: Mapping[object, float], seed: int
) -> Column:
    """Draw each row once with its stratum's probability, excluding unlisted and null strata."""
    fraction_map = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )
    fraction = F.coalesce(F.try_element_at(fraction_map, stratum_col), F.lit(0.0))
    return (draws.uniform(seed, "stratified", key) < fraction).cast("int")


def fixed_size(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows (all if fewer). Each task emits only its local top ``size``."""
    return df.orderBy(draws.uniform(seed, "fixed size", key)).limit(size)


def weighted_choice(key: str, weights: Mapping[str, float], seed: int) -> Column:
    """Choose a name from ``weights`` for each row, with probability proportional to its weight."""
    draw = draws.uniform(seed, "choice", key) * sum(weights.values())
    *_, fallback = weights
    upper_bounds = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *[F.when(draw < bound, name) for name, bound in upper_bounds], F.lit(fallback)
    )


def shuffle_array(array_col: str, key: str, seed: int) -> Column:
    """Randomly permute the elements of ``array_col``, independently for each row."""

    def with_sort_key(element: Column, position: Column) -> Column:
        sort_key = draws.uniform(seed, "shuffle", key, position)
        return F.struct(sort_key.alias("ticket"), element.alias("element"))

    return F.sort_array(F.transform(array_col, with_sort_key))["element"]
