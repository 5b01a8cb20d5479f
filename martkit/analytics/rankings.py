"""Trip ranking and sequence reports: top-N, per-zone ranks and time between events."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite, seconds_between
from martkit.jobs import job
from martkit.operators.intervals import count_following_events
from martkit.operators.standings import (
    lag_lead_values,
    rank_distribution,
    top_n_with_ties,
)
from martkit.sources.fleets import YELLOW


@job
def extreme_trips(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Join the most and least expensive yellow trips by rank, breaking ties by earliest pickup."""
    trips = YELLOW.trips(spark, data_dir).where(is_finite("total_amount"))

    def get_top_n(prefix: str, sort_key: Column) -> DataFrame:
        order_by = [sort_key, F.asc_nulls_last("pickup_ts")]
        # Each task emits only its local top N, so the window runs on just the global top N.
        top_trips = (
            trips.select("total_amount", "pickup_ts").orderBy(order_by).limit(places)
        )
        return top_trips.select(
            F.row_number().over(Window.orderBy(order_by)).alias("place"),
            F.col("total_amount").alias(f"{prefix}_total"),
            F.col("pickup_ts").alias(f"{prefix}_pickup_ts"),
        )

    high = get_top_n("high", F.desc("total_amount"))
    low = get_top_n("low", F.asc("total_amount"))
    return high.join(low, "place")


def collect_extreme_trips(
    spark: SparkSession, data_dir: str, places: int = 100
) -> pd.DataFrame:
    """Collect `extreme_trips` into a rank-sorted pandas DataFrame of at most ``places`` rows."""
    return (
        extreme_trips(spark, data_dir, places)
        .toPandas()
        .sort_values("place", ignore_index=True)
    )


@job
def zone_top_trips(spark: SparkSession, data_dir: str, levels: int = 3) -> DataFrame:
    """Return each zone's longest yellow trips and ties, with row number, rank and dense rank."""
    trips = YELLOW.trips(spark, data_dir).where(
        F.isnotnull("pulocationid") & is_finite("trip_distance")
    )
    return top_n_with_ties(
        trips, "trip_distance", ["pulocationid"], levels, "pickup_ts"
    ).selectExpr(
        "pulocationid",
        "row_number AS place",
        "trip_distance",
        "pickup_ts",
        "rank AS distance_rank",
        "dense_rank AS distance_level",
    )


@job
def zone_fare_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent rank, cumulative distribution and quartile of yellow fares by pickup zone."""
    trips = YELLOW.trips(spark, data_dir).where(
        F.isnotnull("pulocationid") & is_finite("fare_amount")
    )
    return rank_distribution(
        trips, "fare_amount", ["pulocationid"], tiles=4
    ).withColumnsRenamed(
        {
            "percent_rank": "relative_rank",
            "cume_dist": "cumulative_share",
            "ntile": "quartile",
        }
    )


@job
def pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds from each yellow pickup to the previous and next in the same zone."""
    trips = YELLOW.trips(spark, data_dir).where(
        "pulocationid IS NOT NULL AND pickup_ts IS NOT NULL"
    )
    return lag_lead_values(trips, "pickup_ts", ["pulocationid"]).select(
        "pulocationid",
        "place",
        "pickup_ts",
        seconds_between("before", "pickup_ts").alias("seconds_since_previous"),
        seconds_between("pickup_ts", "after").alias("seconds_to_next"),
    )


@job
def pickups_after_dropoff(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Count same-zone pickups within ``seconds`` after each yellow drop-off.

    Also returns the time until the first such pickup.
    """
    trips = YELLOW.trips(spark, data_dir)
    dropoffs = trips.selectExpr("dolocationid AS zone_id", "dropoff_ts AS time")
    pickups = trips.selectExpr("pulocationid AS zone_id", "pickup_ts AS time")
    pickup_counts = count_following_events(
        dropoffs, pickups, "zone_id", "time", seconds
    )
    return pickup_counts.withColumnsRenamed(
        {"time": "dropoff_ts", "probes": "dropoffs", "events": "pickups"}
    )
