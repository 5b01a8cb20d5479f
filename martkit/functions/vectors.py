"""Expressions over vectors held as ``array<double>``, all within generated code."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, size: int) -> Column:
    """Check that the array has exactly ``size`` elements, all finite."""
    # array_contains returns null if there is a null element, which rejects that array as well.
    has_no_missing = ~F.array_contains(column, math.nan)
    is_bounded = (F.array_min(column) > -math.inf) & (F.array_max(column) < math.inf)
    return (F.size(column) == size) & has_no_missing & is_bounded


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def dot(column: str, weights: Iterable[float]) -> Column:
    """Return the dot product of a vector column with fixed weights."""
    return F.expr(
        " + ".join(
            f"{column}[{i}] * {_double_literal(w)}" for i, w in enumerate(weights)
        )
    )


def squared_distance_to(column: str, point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from a vector column to a fixed point."""
    return _sum_of_squares(
        f"{column}[{i}] - {_double_literal(x)}" for i, x in enumerate(point)
    )


def squared_distance(left: str, right: str, size: int) -> Column:
    """Return the squared Euclidean distance between two vector columns."""
    return _sum_of_squares(f"{left}[{i}] - {right}[{i}]" for i in range(size))


def _sum_of_squares(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"({term}) * ({term})" for term in terms))
