"""Exploratory summaries of large tables: sketches, frequent values and random samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import draws
from martkit.functions.numeric import is_finite
from martkit.jobs import job
from martkit.operators import sampling
from martkit.sources.fleets import YELLOW, ZONE_COLUMNS
from martkit.sources.tables import read_table, stored_row_id

PAYMENT_FRACTIONS = {1: 0.1, 2: 0.6, 3: 0.3}
ARM_WEIGHTS = {"a": 0.7, "b": 0.3}


@job
def approx_fare_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of yellow trip totals per monthly file, within ``rank_error`` in rank."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        "total_amount", probabilities, round(2 / rank_error)
    )
    return (
        YELLOW.read(spark, data_dir)
        .filter(is_finite("total_amount"))
        .groupBy("file_date")
        .agg(F.count("*").alias("n"), quantiles.alias("estimate"))
        .withColumn("percent", F.lit(list(percents)))
        .select("file_date", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("file_date", "percent", "n", "estimate")
    )


@job
def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, error: float = 0.05
) -> DataFrame:
    """Count deliveries and estimate distinct visitors per URL.

    ``error`` is the maximum relative standard error. The estimate depends only on the set of
    visitors, not on duplicates or row order.
    """
    visitor_count = F.approx_count_distinct("account_id", error)
    return (
        read_table(spark, data_dir, "page_views")
        .filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.count("*").alias("deliveries"), visitor_count.alias("visitors"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], percent: float
) -> DataFrame:
    """Return each ``column_name`` and ``value`` above ``percent`` of that column's non-nulls."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    counts = (
        unpivoted.filter("value IS NOT NULL").groupBy("column_name", "value").count()
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    is_frequent = F.col("count") * 100 > F.col("total") * percent
    return (
        counts.join(totals, "column_name")
        .filter(is_frequent)
        .select("column_name", "value")
    )


@job
def frequent_zones(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    """Find pickup and drop-off zones with over ``percent`` of yellow trips, using exact counts."""
    frequent_values = find_frequent_values(
        YELLOW.read(spark, data_dir), ZONE_COLUMNS, percent
    )
    return frequent_values.withColumnRenamed("value", "zone_id")


@job
def trip_samples(
    spark: SparkSession,
    data_dir: str,
    seed: int = 7,
    fraction: float = 0.1,
    size: int = 1000,
    by_payment: Mapping[int, float] = PAYMENT_FRACTIONS,
) -> DataFrame:
    """Sample yellow trips reproducibly: Bernoulli, with replacement, fixed-size and stratified."""
    columns = ["pickup_ts", "pulocationid", "payment_type", "total_amount"]
    trips = YELLOW.trips(spark, data_dir).select(
        *columns, stored_row_id().alias("row_id")
    )
    samplers = {
        "plain": sampling.bernoulli("row_id", fraction, seed),
        "replacement": sampling.with_replacement("row_id", fraction, seed),
        "stratified": sampling.stratified("row_id", "payment_type", by_payment, seed),
    }
    fixed_sample = sampling.fixed_size(trips, "row_id", size, seed).select(
        F.lit("fixed_size"), "*"
    )
    return (
        sampling.draw_samples(trips, samplers, "sample_kind")
        .union(fixed_sample)
        .drop("row_id")
    )


@job
def accounts_random_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = 7,
    weights: Mapping[str, float] = ARM_WEIGHTS,
) -> DataFrame:
    """Assign each account an experiment arm and random draws, determined only by seed and id."""
    return read_table(spark, data_dir, "accounts").select(
        "account_id",
        sampling.weighted_choice("account_id", weights, seed).alias("arm"),
        draws.uniform(seed, "uniform", "account_id").alias("uniform_draw"),
        draws.standard_normal(seed, "normal", "account_id").alias("normal_draw"),
        sampling.shuffle_array("interests", "account_id", seed).alias(
            "shuffled_interests"
        ),
        F.array_size("interests").alias("interest_count"),
    )
