"""Distribution statistics for fares and other trip measures."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null, is_finite, ratio_or_zero
from martkit.jobs import job
from martkit.operators.bags import stack
from martkit.operators.joins import skew_aware_lookup_join, null_safe_join
from martkit.operators.ranking import exact_quantile, rank_values, running_totals
from martkit.reporting import create_local_df
from martkit.sources.fleets import YELLOW, read_all_trips
from martkit.storage import materialize

CORRELATION_COLUMNS = ("fare_amount", "tip_amount", "total_amount", "trip_distance")
FARE_EDGES = (0.0, 5.0, 10.0, 20.0, 50.0, 100.0)
# At ten bandwidths from its centre, a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10


@job
def zone_fare_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise yellow fares per pickup zone: moments, distinct aggregates, first and last fare.

    Central moments use the exact mean and are computed over one row per zone and distinct fare.
    """
    keys = ["pulocationid"]
    trips = YELLOW.trips(spark, data_dir).filter(is_finite("fare_amount"))
    fare_counts = materialize(
        trips.groupBy(*keys, "fare_amount").agg(
            F.count("*").alias("n"),
            F.min("pickup_ts").alias("earliest"),
            F.max("pickup_ts").alias("latest"),
        )
    ).frame
    means = fare_counts.groupBy(keys).agg(
        F.expr("sum(n * fare_amount) / sum(n) AS mean_fare")
    )
    fare_stats = (
        null_safe_join(fare_counts, means, keys)
        .groupBy(*keys, "mean_fare")
        .agg(
            F.sum("n").alias("trips"),
            F.count("*").alias("fares"),
            F.sum("fare_amount").alias("distinct_fare_sum"),
            F.min(_timestamped_fare("earliest"))["fare_amount"].alias("first_fare"),
            F.max(_timestamped_fare("latest"))["fare_amount"].alias("last_fare"),
            *[
                F.expr(f"sum(n * pow(fare_amount - mean_fare, {k})) / sum(n) AS m{k}")
                for k in (2, 3, 4)
            ],
        )
    )
    destinations = trips.groupBy(keys).agg(
        F.count_distinct("dolocationid").alias("destinations")
    )
    return null_safe_join(fare_stats, destinations, keys).selectExpr(
        *keys,
        "trips",
        "destinations",
        "distinct_fare_sum",
        "mean_fare",
        "m2 AS variance_population",
        "sqrt(try_divide(m2 * trips, trips - 1)) AS stddev_sample",
        "if(fares >= 3, try_divide(m3, pow(m2, 1.5)), NULL) AS skew",
        "if(fares >= 3, try_divide(m4, m2 * m2) - 3, NULL) AS excess_kurtosis",
        "first_fare",
        "last_fare",
    )


def _timestamped_fare(ts_col: str) -> Column:
    return F.when(F.isnotnull(ts_col), F.struct(ts_col, "fare_amount"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values."""
    values = df.unpivot([], df.columns, "column_name", "raw").withColumn(
        "value", finite_or_null("raw")
    )
    value_counts = values.groupBy("column_name", "value").agg(
        F.count("value").alias("copies"), F.count("*").alias("rows")
    )
    # Add a zero-count row per column so every column is reported even when the input is empty.
    zeros = [(name, 0, 0) for name in df.columns]
    zeros = create_local_df(
        df.sparkSession, zeros, "column_name string, copies long, rows long"
    )
    weighted = value_counts.withColumn("amount", F.col("value") * F.col("copies"))
    cumulative = running_totals(
        weighted, "value", ["copies", "amount"], ["column_name"]
    )
    sum_of_squares = (
        "sum(copies * pow(value - try_divide(amount_total, copies_total), 2))"
    )
    return (
        stack([cumulative, zeros])
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("sum(rows - copies) AS skipped"),
            F.expr("try_divide(sum(amount), sum(copies)) AS mean_value"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares}, sum(copies) - 1)) AS stddev_sample"
            ),
            F.min("value").alias("min_value"),
            *[
                exact_quantile("value", Fraction(p, 100)).alias(f"p{p}")
                for p in (25, 50, 75)
            ],
            F.max("value").alias("max_value"),
        )
    )


@job
def trip_column_summary(
    spark: SparkSession, data_dir: str, pattern: str = ".*_(amount|distance)"
) -> DataFrame:
    """Profile the yellow trip columns whose names fully match the regex ``pattern``."""
    trips = YELLOW.read(spark, data_dir)
    return describe_columns(trips.select(trips.colRegex(f"`{pattern}`")))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations and covariances for each pair of columns.

    Only rows where all ``columns`` are finite are used.
    """
    for column in columns:
        df = df.filter(is_finite(column))
    ranks = rank_values(
        df.unpivot([], list(columns), "name", "value"), "value", ["name"]
    )
    avg_rank_expr = "copies_before + (copies + 1) / 2 AS rank"
    ranks = materialize(ranks.selectExpr("name", "value", avg_rank_expr, "copies"))
    for column in columns:
        column_ranks = ranks.frame.filter(F.col("name") == column).drop("name")
        column_ranks = column_ranks.toDF(column, f"{column}_rank", "_copies")
        df = skew_aware_lookup_join(df, column_ranks, [column], "_copies", "left").drop(
            "_copies"
        )

    def build_corr_sql(a: str, b: str) -> str:
        return f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"

    pair_structs = ", ".join(
        f"""struct('{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
                   {build_corr_sql(a, b)} AS pearson,
                   {build_corr_sql(f"{a}_rank", f"{b}_rank")} AS spearman,
                   covar_samp({a}, {b}) AS covariance_sample,
                   covar_pop({a}, {b}) AS covariance_population)"""
        for a, b in combinations(sorted(columns), 2)
    )
    return df.selectExpr(f"array({pair_structs}) AS pairs").select(F.inline("pairs"))


@job
def trip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of distance, fare, tip and total for yellow trips."""
    return correlations(YELLOW.read(spark, data_dir), CORRELATION_COLUMNS)


def histograms(
    df: DataFrame, column: str, edges: Sequence[float], buckets: int
) -> DataFrame:
    """Count finite values by explicit ``edges`` ('given') and equal-width ``buckets`` ('even').

    Each bucket includes its lower edge; the last in each scheme also includes its upper edge.
    """
    value = F.col(column)
    df = df.filter(is_finite(value))
    bounds = [("given", i, low, high) for i, (low, high) in enumerate(pairwise(edges))]
    bucket_index = sum(((value >= edge).cast("int") for edge in edges[1:-1]), F.lit(0))
    given_bucket = F.when(value.between(edges[0], edges[-1]), bucket_index)

    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    even_bucket = F.lit(0)
    if min_value is not None:
        even_edges = [min_value, max_value]
        if min_value < max_value:
            width = (max_value - min_value) / buckets
            even_edges = [*(min_value + i * width for i in range(buckets)), max_value]
            even_bucket = F.least(
                (value - min_value) / width, F.lit(buckets - 1.0)
            ).cast("int")
        bounds += [
            ("even", i, low, high) for i, (low, high) in enumerate(pairwise(even_edges))
        ]

    counts = (
        df.groupBy(given_bucket.alias("given"), even_bucket.alias("even"))
        .count()
        .unpivot("count", ["given", "even"], "scheme", "bucket")
        .groupBy("scheme", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    schema = "scheme string, bucket int, lower_edge double, upper_edge double"
    all_buckets = create_local_df(df.sparkSession, bounds, schema)
    return all_buckets.join(counts, ["scheme", "bucket"], "left").fillna(0, "count")


@job
def fare_histogram(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = FARE_EDGES,
    buckets: int = 20,
) -> DataFrame:
    """Count yellow fares in explicit and equal-width buckets, including empty buckets."""
    bucket_counts = histograms(
        YELLOW.read(spark, data_dir), "fare_amount", edges, buckets
    )
    return bucket_counts.withColumnRenamed("count", "trips")


def kernel_density(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    points: Sequence[float],
    bandwidth: float,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of each group's finite values at each ``point``."""
    cutoff = _KERNEL_CUTOFF * bandwidth
    value = F.col(column)
    # Values beyond the cutoff only affect the total count, so aggregate them under a null key.
    value_or_null = F.when(
        value.between(min(points) - cutoff, max(points) + cutoff), value
    )
    counts = (
        df.filter(is_finite(value))
        .groupBy(*group_cols, value_or_null.alias(column))
        .count()
    )
    kernel = F.exp(-0.5 * F.pow((F.col("point") - value) / bandwidth, 2))
    density = ratio_or_zero(
        F.sum(F.col("count") * kernel),
        F.sum("count") * (bandwidth * math.sqrt(math.tau)),
    )
    exploded = counts.withColumn("point", F.explode(F.lit(list(points))))
    return exploded.groupBy(*group_cols, "point").agg(density.alias("density"))


@job
def fare_density(
    spark: SparkSession, data_dir: str, bandwidth: float = 3.0, highest_fare: int = 100
) -> DataFrame:
    """Evaluate a Gaussian KDE of each fleet's fares at every integer from 0 to ``highest_fare``."""
    trips = read_all_trips(spark, data_dir)
    fare_points = range(highest_fare + 1)
    densities = kernel_density(
        trips, "fare_amount", ["taxi_type"], fare_points, bandwidth
    )
    return densities.withColumnRenamed("point", "fare")
