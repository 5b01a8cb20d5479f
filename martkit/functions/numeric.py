"""Expressions over numbers that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is finite, using two comparisons that allow predicate pushdown.

    The upper bound also rejects NaN, which Spark sorts above infinity.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def ceil_as_double(value: Column | str) -> Column:
    """Return the ceiling as a double, supporting values outside the 64-bit integer range."""
    rounded = F.rint(value)
    return F.when(rounded < as_column(value), rounded + 1).otherwise(rounded)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))
