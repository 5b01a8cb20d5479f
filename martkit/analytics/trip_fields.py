"""Row-level derived columns for trips. These jobs never shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite, ceil_as_double, seconds_between
from martkit.jobs import job
from martkit.sources.fleets import CARD, YELLOW

DISPLAY_PATTERN = "dd/MM/yyyy HH:mm:ss"
METER_TIME_ZONE = "America/New_York"
# Bit masks for the flags column.
TIPPED, PAID_TOLLS, PAID_BY_CARD = 1, 2, 4


def format_timestamp_checked(ts_col: str, pattern: str) -> Column:
    """Format a timestamp, failing the job if the string doesn't round-trip to the same second."""
    text = F.date_format(ts_col, pattern)
    is_lossless = F.try_to_timestamp(text, F.lit(pattern)) == F.date_trunc(
        "second", ts_col
    )
    error_msg = F.format_string(
        "'%s' doesn't parse back to %s", text, F.col(ts_col).cast("string")
    )
    return F.when(is_lossless, text).otherwise(F.raise_error(error_msg))


@job
def trip_calendar_fields(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DISPLAY_PATTERN,
    zone: str = METER_TIME_ZONE,
) -> DataFrame:
    """Derive calendar fields and billing dates for each yellow pickup.

    ``epoch_seconds`` interprets the stored timestamp as local time in ``zone``. Timestamps in a
    DST gap or overlap use the offset in effect before the transition.
    """
    ts_col = "pickup_ts"
    return (
        YELLOW.trips(spark, data_dir)
        .filter(F.isnotnull(ts_col))
        .select(
            ts_col,
            F.dayofweek(ts_col).alias("weekday"),
            F.dayofyear(ts_col).alias("day_of_year"),
            F.weekofyear(ts_col).alias("iso_week"),
            F.date_trunc("hour", ts_col).alias("hour_start"),
            F.last_day(ts_col).alias("month_end"),
            F.next_day(ts_col, "Mon").alias("next_monday"),
            F.add_months(ts_col, 1).alias("month_later"),
            format_timestamp_checked(ts_col, pattern).alias("pickup_text"),
            F.datediff(ts_col, "file_date").alias("days_after_file"),
            F.unix_seconds(F.to_utc_timestamp(ts_col, zone)).alias("epoch_seconds"),
        )
    )


@job
def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive speed, rounded fares, distance transforms and bit flags for yellow trips.

    Only trips with a positive duration, a finite positive distance and a finite fare are included.
    """
    distance = F.col("trip_distance")
    duration_hours = seconds_between("pickup_ts", "dropoff_ts") / 3600
    hour_angle = F.radians((F.hour("pickup_ts") + 0.5) * 15)
    flags = (
        F.when(F.col("tip_amount") > 0, TIPPED)
        .otherwise(0)
        .bitwiseOR(F.when(F.col("tolls_amount") > 0, PAID_TOLLS).otherwise(0))
        .bitwiseOR(F.when(F.col("payment_type") == CARD, PAID_BY_CARD).otherwise(0))
    )
    return (
        YELLOW.trips(spark, data_dir)
        .filter(is_finite("fare_amount") & is_finite(distance) & (distance > 0))
        .filter("dropoff_ts > pickup_ts")
        .select(
            "pickup_ts",
            distance,
            (distance / duration_hours).alias("mph"),
            F.log1p(distance).alias("log_distance"),
            F.sqrt(distance).alias("root_distance"),
            ceil_as_double(distance).alias("miles_up"),
            F.round("fare_amount").alias("fare_half_up"),
            F.rint("fare_amount").alias("fare_half_even"),
            F.greatest("extra", "tip_amount", "tolls_amount").alias("largest_addon"),
            F.sin(hour_angle).alias("hour_sin"),
            F.cos(hour_angle).alias("hour_cos"),
            flags.alias("flags"),
            F.lpad(F.bin(flags), 3, "0").alias("flags_binary"),
        )
    )
