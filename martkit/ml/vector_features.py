"""Transformations, scaling and summary statistics for feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    DCT,
    ElementwiseProduct,
    Interaction,
    PolynomialExpansion,
    SQLTransformer,
    VectorAssembler,
    VectorSizeHint,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.distributions import ks_p_value, normal_cdf
from martkit.jobs import job
from martkit.operators.ranking import rank_values
from martkit.sources.points import DIMENSIONS, read_valid_points
from martkit.storage import materialize

PAIR_SUM_SQL = "SELECT *, features[0] + features[1] AS pair_sum FROM __THIS__"


@job
def vector_transforms(
    spark: SparkSession, data_dir: str, statement: str = PAIR_SUM_SQL
) -> DataFrame:
    """Assemble, slice, rescale, expand and cosine-transform each point's vector.

    ``statement`` is a SQL query over ``__THIS__`` that must add the ``pair_sum`` column.
    """
    stages = [
        VectorSizeHint(inputCol="vector", size=DIMENSIONS, handleInvalid="error"),
        VectorAssembler(inputCols=["batch_no", "vector"], outputCol="assembled"),
        VectorSlicer(inputCol="vector", indices=[1, 2], outputCol="sliced"),
        VectorSlicer(inputCol="assembled", indices=[1, 2], outputCol="first_pair"),
        VectorSlicer(inputCol="assembled", indices=[3, 4], outputCol="second_pair"),
        ElementwiseProduct(
            inputCol="vector", scalingVec=np.arange(DIMENSIONS), outputCol="scaled"
        ),
        PolynomialExpansion(inputCol="first_pair", degree=3, outputCol="polynomial"),
        SQLTransformer(statement=statement),
        Interaction(inputCols=["first_pair", "second_pair"], outputCol="interaction"),
        DCT(inputCol="vector", outputCol="cosine_terms"),
    ]
    points = read_valid_points(spark, data_dir).withColumn(
        "vector", array_to_vector("features")
    )

    def to_arrays(*names: str) -> list[Column]:
        return [vector_to_array(name).alias(name) for name in names]

    return (
        PipelineModel(stages)
        .transform(points)
        .select(
            "point_id",
            *to_arrays("assembled", "sliced", "scaled", "polynomial"),
            "pair_sum",
            *to_arrays("interaction", "cosine_terms"),
        )
    )


def _explode_features(points: DataFrame) -> DataFrame:
    """Explode each vector into rows of a one-based ``feature`` index and its ``value``."""
    exploded = points.select(F.posexplode("features").alias("position", "value"))
    return exploded.selectExpr("position + 1 AS feature", "value")


@dataclass(frozen=True)
class Scaler:
    """A feature scaler. Once fitted, it applies to any DataFrame with matching ``features``."""

    # The minimum, maximum and sample standard deviation of each feature.
    statistics: tuple[tuple[float | None, float | None, float | None], ...]

    @classmethod
    def fit(cls, points: DataFrame, num_features: int) -> Scaler:
        values = [F.col("features")[i] for i in range(num_features)]
        stats = points.agg(
            *[F.array(F.min(v), F.max(v), F.stddev(v)) for v in values]
        ).first()
        return cls(tuple(map(tuple, stats)))

    def columns(self) -> dict[str, Column]:
        """Return the ``standardized`` (not centred), ``min_max`` and ``max_abs`` expressions."""
        scaled = {"standardized": [], "min_max": [], "max_abs": []}
        for index, (min_val, max_val, stddev) in enumerate(self.statistics):
            value = F.col("features")[index]
            varies = min_val != max_val
            max_abs = max(abs(min_val or 0), abs(max_val or 0))
            scaled["standardized"].append(
                value / stddev if varies and stddev else F.lit(0.0)
            )
            scaled["min_max"].append(
                (value - min_val) / (max_val - min_val) if varies else F.lit(0.5)
            )
            scaled["max_abs"].append(value / max_abs if max_abs else F.lit(0.0))
        return {name: F.array(*values) for name, values in scaled.items()}


@job
def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply L1 normalization and unit-variance, min-max and max-abs scaling to each point."""
    points = read_valid_points(spark, data_dir)
    values = [F.col("features")[i] for i in range(DIMENSIONS)]
    l1_norm = sum(map(F.abs, values))
    scaled_cols = {
        "unit_norm": F.array(*[value / F.col("length") for value in values]),
        **Scaler.fit(points, DIMENSIONS).columns(),
    }
    points_with_norm = points.withColumn(
        "length", F.when(l1_norm > 0, l1_norm).otherwise(1.0)
    )
    return points_with_norm.withColumns(scaled_cols).select("point_id", *scaled_cols)


def summarize_vectors(points: DataFrame, max_categories: int) -> DataFrame:
    """Compute summary statistics per ``feature``, plus ``categories`` if its cardinality is low."""
    exploded = _explode_features(points)
    value = F.col("value")
    summary = materialize(
        exploded.groupBy("feature").agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean_value"),
            F.var_samp(value).alias("variance_sample"),
            F.count_if(value != 0).alias("non_zeros"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(F.abs(value)).alias("norm_l1"),
            F.sqrt(F.sum(value * value)).alias("norm_l2"),
            F.approx_count_distinct(value).alias("about_distinct"),
        )
    ).frame
    # Drop high-cardinality features by approximate distinct count to keep collect_set small.
    low_cardinality = summary.filter(F.col("about_distinct") <= 2 * max_categories)
    categories = (
        exploded.join(low_cardinality, "feature", "left_semi")
        .groupBy("feature")
        .agg(F.sort_array(F.collect_set(value + 0.0)).alias("categories"))
        .filter(F.size("categories") <= max_categories)
    )
    return summary.drop("about_distinct").join(categories, "feature", "left")


@job
def vector_summary(
    spark: SparkSession, data_dir: str, max_categories: int = 10
) -> DataFrame:
    """Summarize each feature and list the distinct values of low-cardinality features."""
    return summarize_vectors(read_valid_points(spark, data_dir), max_categories)


def ks_normality_test(points: DataFrame) -> DataFrame:
    """Compute the KS statistic and p-value of each ``feature`` against the standard normal."""
    ranked = rank_values(_explode_features(points), "value", ["feature"])
    cdf_diff = """greatest(expected - copies_before / copies_total,
                      (copies_before + copies) / copies_total - expected)"""
    return (
        ranked.withColumn("expected", normal_cdf(F.col("value")))
        .groupBy("feature")
        .agg(F.sum("copies").alias("n"), F.max(F.expr(cdf_diff)).alias("statistic"))
        .withColumn("p_value", ks_p_value(F.col("statistic"), F.col("n")))
    )


@job
def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each feature against the standard normal distribution."""
    return ks_normality_test(read_valid_points(spark, data_dir))
