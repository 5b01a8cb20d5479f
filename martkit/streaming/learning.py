"""Online learning models trained on micro-batches.

Each model is a sink that commits its parameters with the batch, so training resumes after a
restart and replayed batches are skipped. Only per-batch aggregates are collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.vectors import dot
from martkit.ml.kernels import cluster_sums, gram_matrix, logistic_derivatives
from martkit.reporting import create_local_df
from martkit.sources.points import DIMENSIONS
from martkit.storage import SharedPath
from martkit.streaming.sinks import BatchLog

DEFAULT_CENTRES = ((-0.1,) * DIMENSIONS, (0.1,) * DIMENSIONS)
_PREDICTIONS_SCHEMA = "point_id bigint, batch_no int, binary_label int, probability double, prediction int"


def _latest_batch_no(points: DataFrame) -> int | None:
    """Return the highest source ``batch_no`` in a micro-batch."""
    return points.agg(F.max("batch_no")).first()[0]


class StreamingKMeans:
    """Streaming k-means that multiplies existing cluster weights by ``decay`` on each batch."""

    def __init__(self, folder: SharedPath, centres: np.ndarray, decay: float) -> None:
        self.log = BatchLog(folder)
        self._start = {"centres": centres, "weights": np.ones(len(centres))}
        self._decay = decay

    def learn(self, points: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            return
        state = self.log.state or self._start
        centres = np.array(state["centres"])
        decayed_weights = self._decay * np.array(state["weights"])
        counts, sums = cluster_sums(points.select("features"), centres)
        weights = decayed_weights + counts
        has_points = counts > 0
        centres[has_points] = (centres * decayed_weights[:, None] + sums)[
            has_points
        ] / weights[has_points, None]
        self.log.commit(
            batch_id,
            batch_no=_latest_batch_no(points),
            points=counts.tolist(),
            weights=weights.tolist(),
            centres=centres.tolist(),
        )

    def history(self) -> DataFrame:
        rows = [
            (state["batch_no"], i, state["points"][i], state["weights"][i], centre)
            for state in (commit.state for commit in self.log.commits)
            for i, centre in enumerate(state["centres"])
        ]
        schema = "batch_no int, cluster int, points bigint, weight double, centre array<double>"
        return create_local_df(self.log.folder.spark, rows, schema)


class StreamingLinearModel:
    """Least-squares regression by gradient descent, with inverse square root learning rate decay.

    The gradient depends only on the batch's Gram matrix, so all steps share one pass over the data.
    """

    def __init__(
        self, folder: SharedPath, size: int, steps: int, learning_rate: float
    ) -> None:
        self.log = BatchLog(folder)
        self._size = size
        self._steps = steps
        self._rate = learning_rate

    def learn(self, points: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            return
        num_features = self._size
        gram = gram_matrix(
            points.selectExpr("features", "response", "1D AS one"), num_features + 2
        )
        count = int(gram[-1, -1])
        if not count:
            return
        moments = gram[:-1, :-1] / count
        weights = np.array(self.log.state.get("weights", np.zeros(num_features)))
        residual_coeffs = np.append(weights, -1.0)
        rmse = math.sqrt(max(residual_coeffs @ moments @ residual_coeffs, 0.0))
        for step in range(1, self._steps + 1):
            gradient = (
                moments[:num_features, :num_features] @ weights
                - moments[:num_features, num_features]
            )
            weights -= self._rate / math.sqrt(step) * gradient
        self.log.commit(
            batch_id,
            batch_no=_latest_batch_no(points),
            points=count,
            rmse_before=rmse,
            weights=weights.tolist(),
        )

    def history(self) -> DataFrame:
        rows = [list(commit.state.values()) for commit in self.log.commits]
        schema = (
            "batch_no int, points bigint, rmse_before double, weights array<double>"
        )
        return create_local_df(self.log.folder.spark, rows, schema)


class StreamingClassifier:
    """Online logistic regression that scores each batch before training on its labels.

    Earlier batches are summarised as a Gaussian prior around the current weights (a Laplace
    approximation), so a few Newton steps per batch approximate a fit on all data so far.
    """

    def __init__(self, folder: SharedPath, size: int, steps: int = 2) -> None:
        self.log = BatchLog(folder, _PREDICTIONS_SCHEMA)
        self._start = {"weights": np.zeros(size), "precision": np.eye(size)}
        self._steps = steps

    def learn(self, points: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            return
        state = self.log.state or self._start
        prior_weights = np.array(state["weights"])
        precision = np.array(state["precision"])
        probability = 1 / (1 + F.exp(-dot("features", prior_weights)))
        scored = points.select(
            "point_id", "batch_no", "binary_label", probability.alias("p")
        )
        scored = scored.selectExpr(
            "* EXCEPT (p)", "p AS probability", "int(p > 0.5) AS prediction"
        )
        weights = prior_weights
        labelled = points.filter("binary_label IN (0, 1)").select(
            "features", "binary_label"
        )
        for _ in range(self._steps):
            gradient, hessian = logistic_derivatives(labelled, weights)
            posterior_gradient = gradient + precision @ (weights - prior_weights)
            weights = weights - np.linalg.solve(precision + hessian, posterior_gradient)
        self.log.append(
            scored,
            batch_id,
            weights=weights.tolist(),
            precision=(precision + hessian).tolist(),
        )
