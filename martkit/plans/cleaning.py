"""Validate, clean and deduplicate raw trip records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite
from martkit.jobs import job
from martkit.sources.fleets import YELLOW
from martkit.storage import output_folder, write_and_read

MAX_MILES = 100
UNKNOWN_RATE_CODE = 99
TRIP_KEY = ("vendorid", "pickup_ts", "dropoff_ts", "pulocationid", "dolocationid")


def trip_status() -> Column:
    """Return a trip's first validation failure, or 'ok' if it passes every rule."""
    is_incomplete = F.expr(
        "pickup_ts IS NULL OR dropoff_ts IS NULL OR pulocationid IS NULL OR total_amount IS NULL"
    )
    return (
        F.when(is_incomplete, "missing")
        .when(F.col("dropoff_ts") <= F.col("pickup_ts"), "bad_time")
        .when((F.col("total_amount") < 0) | ~is_finite("total_amount"), "bad_amount")
        .when(~F.col("trip_distance").between(0, MAX_MILES), "bad_distance")
        .otherwise("ok")
    )


def repair_codes(trips_df: DataFrame) -> DataFrame:
    """Fill missing passenger counts with 1; normalise the rate code and store-and-forward flag."""
    flag = F.trim("store_and_fwd_flag")
    normalised_flag = F.when(flag.isin("Y", "y"), "Y").when(flag.isin("N", "n"), "N")
    return (
        trips_df.withColumn("store_and_fwd_flag", normalised_flag)
        .fillna({"passenger_count": 1.0, "store_and_fwd_flag": "unknown"})
        .replace(UNKNOWN_RATE_CODE, None, subset="ratecodeid")
    )


@job
def trips_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and validate yellow taxi trips, and return every row with its status.

    A single partitioned write sends valid rows to ``table=clean`` and invalid rows to
    ``table=quarantine``.
    """
    validated_df = repair_codes(YELLOW.trips(spark, data_dir)).withColumn(
        "status", trip_status()
    )
    routed_df = validated_df.withColumn(
        "table", F.expr("if(status = 'ok', 'clean', 'quarantine')")
    )
    output_df = write_and_read(
        routed_df, output_folder(spark, output_dir, "cleaning"), "table"
    )
    return output_df.select(
        "pickup_ts",
        "pulocationid",
        "total_amount",
        "passenger_count",
        "ratecodeid",
        "store_and_fwd_flag",
        "status",
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the highest ``order_cols`` tuple per key, with total and distinct record counts.

    Both steps are aggregations, so skewed keys are reduced map-side before the shuffle.
    """
    versions_df = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    latest_df = versions_df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols)).alias("current"),
        F.sum("copies").alias("records"),
        F.count("*").alias("distinct_records"),
    )
    return latest_df.select(*key_cols, "current.*", "records", "distinct_records")


@job
def trips_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, reversed and corrected yellow taxi records to one record per trip.

    A trip is keyed by vendor, timestamps and zones. The record from the latest file is kept, with
    ties broken by the highest total and then the highest tip.
    """
    trips_df = YELLOW.trips(spark, data_dir).drop("taxi_type")
    return get_latest_records(
        trips_df, TRIP_KEY, ["file_date", "total_amount", "tip_amount"]
    )
