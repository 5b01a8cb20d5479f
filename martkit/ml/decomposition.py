"""PCA and SVD of a tall-and-skinny matrix, computed from the R factor of its QR decomposition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.vectors import dot
from martkit.jobs import job
from martkit.ml.kernels import triangular_factor
from martkit.reporting import create_local_df
from martkit.sources.points import DIMENSIONS, read_valid_points
from martkit.storage import output_folder

# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13


def _truncated_svd(r_factor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` singular values and right singular vectors.

    Vectors are returned as rows, signed so that their largest-magnitude entry is positive.
    """
    _, values, vectors = np.linalg.svd(r_factor)
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return values[:k], (vectors * np.sign(largest))[:k]


def principal_axes(points: DataFrame, dim: int, k: int) -> np.ndarray:
    """Return the top ``k`` principal axes of ``features`` as unit row vectors."""
    # Prepending a column of ones makes QR mean-centre the remaining columns.
    r_factor = triangular_factor(points.selectExpr("1D AS one", "features"), dim + 1)
    return _truncated_svd(r_factor[1:, 1:], k)[1]


def compute_svd(points: DataFrame, dim: int, k: int) -> list[tuple[float, np.ndarray]]:
    """Return the top ``k`` singular values and right vectors of ``features``, up to its rank."""
    values, vectors = _truncated_svd(
        triangular_factor(points.select("features"), dim), k
    )
    above_tolerance = values > values[0] * _RANK_TOLERANCE
    return list(zip(values[above_tolerance], vectors[above_tolerance]))


@job
def principal_components(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Project each point onto the top principal axes, without centring it first."""
    points = read_valid_points(spark, data_dir)
    axes = principal_axes(points, DIMENSIONS, components)
    projections = [
        dot("features", axis).alias(f"pc{i}") for i, axis in enumerate(axes, 1)
    ]
    return points.select("point_id", *projections)


@job
def truncated_svd(
    spark: SparkSession,
    data_dir: str,
    components: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top singular values and right vectors, and write each point's left factors."""
    points = read_valid_points(spark, data_dir)
    singular_pairs = compute_svd(points, DIMENSIONS, components)
    factors = F.array(
        *[dot("features", vector / value) for value, vector in singular_pairs]
    )
    left_factors_df = points.select(
        "point_id", factors.cast("array<double>").alias("left_factors")
    )
    left_factors_df.write.parquet(output_folder(spark, output_dir, "left-factors").uri)
    rows = [(i, value, vector) for i, (value, vector) in enumerate(singular_pairs, 1)]
    schema = "component int, singular_value double, right_vector array<double>"
    return create_local_df(spark, rows, schema)
