"""Distribution functions for significance tests, as column expressions.

The special functions come from Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 100
# From this threshold, the t-distribution is effectively normal and the beta function loses precision.
_LARGE_DEGREES_OF_FREEDOM = 1e7


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    class_name = f"org.apache.commons.math3.special.{class_name}"
    return F.try_reflect(F.lit(class_name), F.lit(method_name), *double_args).cast(
        "double"
    )


def normal_cdf(value: Column) -> Column:
    return _call_special_function("Erf", "erfc", -value / math.sqrt(2)) / 2


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability, or 1 if there are no degrees of freedom."""
    upper_tail = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return F.when(dof > 0, upper_tail).otherwise(1.0)


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t ``statistic``."""
    beta_x = dof / (dof + statistic * statistic)
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", beta_x, dof / 2, F.lit(0.5)
    )
    return F.when(dof < _LARGE_DEGREES_OF_FREEDOM, exact_p).otherwise(
        2 * normal_cdf(-F.abs(statistic))
    )


def ks_p_value(distance: Column, n: Column) -> Column:
    """Return the p-value of a one-sample Kolmogorov-Smirnov distance for sample size ``n``.

    Both ends of the range have closed forms (Ruben and Gambino, 1982). Between them,
    Kolmogorov's series is used with Vrbik's (2018) correction for small samples.
    """
    sqrt_n = F.sqrt(n)
    scaled = sqrt_n * distance + 1 / (6 * sqrt_n) + (sqrt_n * distance - 1) / (4 * n)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(F.lit(-1), k) * F.exp(-2 * F.pow(k * scaled, 2)),
    )
    log_factorial = _call_special_function("Gamma", "logGamma", n + 1)
    small_distance_p = 1 - F.coalesce(
        F.exp(log_factorial + n * F.log(2 * distance - 1 / n)), F.lit(0.0)
    )
    return (
        F.when(distance >= 1 - 1 / n, F.least(2 * F.pow(1 - distance, n), F.lit(1.0)))
        .when(distance <= 1 / n, small_distance_p)
        .otherwise(F.least(F.greatest(series, F.lit(0.0)), F.lit(1.0)))
    )
