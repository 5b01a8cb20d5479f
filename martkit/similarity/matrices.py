"""Sparse matrix operations in coordinate (COO) format: ``row``, ``col`` and ``value``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import draws
from martkit.functions.numeric import is_finite
from martkit.jobs import job
from martkit.operators.joins import bucket_pairs, skew_aware_lookup_join, tiled_join
from martkit.reporting import log_metrics
from martkit.sources.tables import read_table
from martkit.storage import materialize


def multiply(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. ``terms`` counts the products summed into each entry."""
    terms_df = tiled_join(
        left_df.toDF("row", "inner", "a"), right_df.toDF("inner", "col", "b"), "inner"
    )
    return terms_df.groupBy("row", "col").agg(
        F.sum(F.col("a") * F.col("b")).alias("value"), F.count("*").alias("terms")
    )


@job
def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum follower ratings by account and movie, weighted by each follower's edge weight."""

    def load_matrix(
        table: str, row_key: str, col_key: str, value_col: str
    ) -> DataFrame:
        entries_df = read_table(spark, data_dir, table).filter(is_finite(value_col))
        return materialize(
            entries_df.groupBy(row_key, col_key).agg(F.sum(value_col).alias("value"))
        ).frame

    followers_df = load_matrix("followers", "dst_id", "src_id", "weight")
    ratings_df = load_matrix("movie_ratings", "account_id", "movie_id", "rating")
    return multiply(followers_df, ratings_df).toDF(
        "account_id", "movie_id", "product", "terms"
    )


def _with_column_norms(matrix_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the entries with their column's L2 norm as ``length``, and the number of columns."""
    norm = F.expr("sqrt(sum(value * value)) AS length")
    norms = materialize(matrix_df.groupBy("col").agg(norm, F.count("*").alias("cells")))
    return skew_aware_lookup_join(matrix_df, norms.frame, ["col"], "cells"), norms.rows


def _column_products(
    matrix_df: DataFrame, scaled_value: Column, output_col: str
) -> DataFrame:
    """Compute the Gram matrix's upper triangle, multiplying only entries that share a row."""
    pairs_df = bucket_pairs(
        materialize(matrix_df.select("row", "col", scaled_value.alias("x"))).frame,
        "row",
        "col",
    )
    return pairs_df.groupBy("col_a", "col_b").agg(
        F.expr(f"sum(x_a * x_b) AS {output_col}")
    )


def column_cosines(matrix_df: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of every pair of columns that share a row."""
    return _column_products(
        _with_column_norms(matrix_df)[0], F.expr("value / length"), "cosine"
    )


def estimated_cosines(
    matrix_df: DataFrame, threshold: float, seed: int = 7
) -> DataFrame:
    """Estimate column cosine similarities at a lower cost than `column_cosines`.

    Uses DIMSUM (Zadeh and Carlsson, 2013): high-norm columns are randomly downsampled before
    pairing, retaining enough entries to accurately estimate similarities above ``threshold``.
    """
    with_norms_df, num_cols = _with_column_norms(matrix_df)
    sqrt_gamma = math.sqrt(10 * math.log(max(num_cols, 2)) / threshold)
    sampled_df = with_norms_df.filter(
        draws.uniform(seed, "cells", "row", "col") * F.col("length") < sqrt_gamma
    )
    return _column_products(
        sampled_df, F.col("value") / F.least("length", F.lit(sqrt_gamma)), "estimate"
    )


def _load_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_df = read_table(spark, data_dir, "movie_ratings")
    positive_df = ratings_df.filter(is_finite("rating") & (F.col("rating") > 0))
    mean_ratings_df = positive_df.groupBy("account_id", "movie_id").agg(F.avg("rating"))
    return materialize(mean_ratings_df.toDF("row", "col", "value")).frame


@job
def movie_similarity_estimates(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Estimate cosine similarities between movies, sampling the ratings of popular movies."""
    estimates_df = estimated_cosines(_load_rating_cells(spark, data_dir), threshold)
    return estimates_df.toDF("movie_a", "movie_b", "estimate")


@job
def movie_similarities(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Compute exact and estimated cosine similarity for each pair of movies that share a rater."""
    ratings_df = _load_rating_cells(spark, data_dir)
    estimates_df = estimated_cosines(ratings_df, threshold)
    joined_df = column_cosines(ratings_df).join(
        estimates_df, ["col_a", "col_b"], "left"
    )
    similarities = materialize(joined_df.fillna(0.0, "estimate"))
    mae = F.avg(F.abs(F.col("estimate") - F.col("cosine")))
    log_metrics("cosine estimate", **similarities.measure(mean_absolute_error=mae))
    return similarities.frame.toDF("movie_a", "movie_b", "cosine", "estimate")
