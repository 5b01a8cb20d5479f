"""Weibull accelerated failure time (AFT) regression for durations with right censoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from martkit.operators.blocks import cached_batches, sum_over_blocks

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WeibullModel:
    """ln(duration) = intercept + slopes @ features + scale * (minimum extreme value noise)."""

    intercept: float
    slopes: np.ndarray
    scale: float

    def quantile(self, features: Sequence[float], probability: float) -> float:
        """Return the predicted duration quantile at ``probability`` for the given features."""
        characteristic_life = math.exp(self.intercept + self.slopes @ features)
        return characteristic_life * (-math.log1p(-probability)) ** self.scale


def fit_weibull(df: DataFrame, size: int) -> WeibullModel:
    """Fit by maximum likelihood on ``features``, a positive ``duration`` and event flag ``ended``.

    The log-likelihood is concave when parameterized by coefficients / scale and 1 / scale, so
    Newton's method converges in a few passes when initialized from the least-squares fit.
    """
    design_sql = "concat(array(1D), features, array(ln(duration))) AS design"
    with cached_batches(
        df.selectExpr(design_sql, "double(ended) AS ended")
    ) as training_df:
        gram = sum_over_blocks(
            training_df, lambda block, _: block.T @ block, (size + 2, size + 2)
        )
        weights = _least_squares_init(gram)
        best_log_likelihood, step = -math.inf, np.zeros_like(weights)
        for _ in range(_MAX_ITERATIONS):
            while (weights + step)[-1] <= 0:
                step /= 2
            log_likelihood, gradient, neg_hessian = _derivatives(
                training_df, weights + step
            )
            if log_likelihood >= best_log_likelihood - _TOLERANCE * abs(
                best_log_likelihood
            ):
                weights, best_log_likelihood = weights + step, log_likelihood
                step = np.linalg.lstsq(neg_hessian, gradient)[0]
            else:
                step /= 2
            if np.abs(step).max() < _TOLERANCE:
                coefficients = -weights[:-1] / weights[-1]
                return WeibullModel(coefficients[0], coefficients[1:], 1 / weights[-1])
    raise ArithmeticError("the Weibull likelihood has no maximum on these rows")


def _least_squares_init(gram: np.ndarray) -> np.ndarray:
    if not gram[0, 0]:
        raise ValueError("there are no durations to fit")
    residual_weights = np.append(
        -np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1])[0], 1.0
    )
    residual_std = math.sqrt(
        max(residual_weights @ gram @ residual_weights, 0) / gram[0, 0]
    )
    # Enforce a minimum scale so that exp() does not overflow on outliers.
    return residual_weights / max(residual_std, 0.25)


def _derivatives(
    training_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian."""
    dim = len(weights)

    def compute_block_derivatives(
        design: np.ndarray, event_observed: np.ndarray
    ) -> np.ndarray:
        residuals = design @ weights
        cumulative_hazard = np.exp(residuals)
        num_events = event_observed.sum()
        log_likelihood = (
            event_observed @ residuals
            + num_events * math.log(weights[-1])
            - cumulative_hazard.sum()
        )
        gradient = (event_observed - cumulative_hazard) @ design
        gradient[-1] += num_events / weights[-1]
        neg_hessian = design.T @ (design * cumulative_hazard[:, None])
        neg_hessian[-1, -1] += num_events / weights[-1] ** 2
        return np.concatenate([[log_likelihood], gradient, neg_hessian.ravel()])

    totals = sum_over_blocks(
        training_df, compute_block_derivatives, (1 + dim + dim * dim,)
    )
    return totals[0], totals[1 : 1 + dim], totals[1 + dim :].reshape(dim, dim)
