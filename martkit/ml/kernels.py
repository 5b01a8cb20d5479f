"""Aggregation kernels for model fitting, each computed in a single distributed pass."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.operators.blocks import sum_over_blocks, to_list_array, to_numpy
from martkit.session import task_count


def gram_matrix(df: DataFrame, dim: int) -> np.ndarray:
    """Compute X^T X, where each row of X concatenates the scalar and vector columns of ``df``."""

    def compute_block_gram(*columns: np.ndarray) -> np.ndarray:
        block = np.column_stack(columns)
        return block.T @ block

    return sum_over_blocks(df, compute_block_gram, (dim, dim))


def triangular_factor(df: DataFrame, dim: int) -> np.ndarray:
    """Compute R in X = QR. Unlike `gram_matrix`, this stays accurate when X is ill-conditioned.

    Stacked R factors yield the same R as the original rows, so each task factorizes its
    partition and a smaller number of tasks merge the results (tall-skinny QR).
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((dim, dim))
        for batch in batches:
            block = np.column_stack([to_numpy(column) for column in batch.columns])
            r_factor = np.linalg.qr(np.vstack([r_factor, block]), "r")
        yield pa.record_batch({"row": to_list_array(r_factor)})

    num_merge_tasks = math.isqrt(task_count(df.sparkSession))
    partial_factors = df.mapInArrow(reduce_partition, "row array<double>").repartition(
        num_merge_tasks
    )
    merged_rows = (
        partial_factors.mapInArrow(reduce_partition, "row array<double>")
        .toArrow()["row"]
        .to_pylist()
    )
    return np.linalg.qr(np.vstack([np.zeros((dim, dim)), *merged_rows]), "r")


def cluster_sums(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the vectors nearest to each centroid; ties go to the first."""
    num_clusters, dim = centroids.shape

    def sum_by_cluster(features: np.ndarray) -> np.ndarray:
        offsets = (features - centroid for centroid in centroids)
        assignments = np.argmin(
            [np.einsum("ij,ij->i", offset, offset) for offset in offsets], axis=0
        )
        totals = [
            np.bincount(assignments, values, num_clusters)
            for values in (None, *features.T)
        ]
        return np.column_stack(totals)

    totals = sum_over_blocks(vectors, sum_by_cluster, (num_clusters, 1 + dim))
    return totals[:, 0].astype(np.int64), totals[:, 1:]


def logistic_derivatives(
    labelled_df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the total logistic loss over (features, 0/1 label) rows."""
    dim = len(weights)

    def compute_block_derivatives(
        features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        signs = 2.0 * labels - 1
        # Probability of the incorrect label, computed in log space to avoid overflow.
        error_prob = np.exp(-np.logaddexp(0, signs * (features @ weights)))
        hessian = features.T @ (features * (error_prob * (1 - error_prob))[:, None])
        return np.vstack([-(signs * error_prob) @ features, hessian])

    totals = sum_over_blocks(labelled_df, compute_block_derivatives, (1 + dim, dim))
    return totals[0], totals[1:]
