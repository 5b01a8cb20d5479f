"""Account retention by monthly cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.sources.tables import read_table


def cohort_retention(
    events: DataFrame, account_col: str, ts_col: str, time_zone: str
) -> DataFrame:
    """Count events and active accounts by ``cohort_month`` and whole ``months_since`` first event.

    Dates use ``time_zone`` regardless of the session time zone. Events are pre-aggregated by day,
    which limits even the most active account to one row per day.
    """
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.col("utc"))
    utc = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts_col), F.expr("timestamp_ntz'1970-01-01'")
    )
    daily_counts = (
        events.filter(F.isnotnull(ts_col))
        .select(F.col(account_col).alias("account"), utc.alias("utc"))
        .groupBy("account", local_ts.cast("date").alias("day"))
        .count()
    )
    with_start = daily_counts.withColumn(
        "start", F.min("day").over(Window.partitionBy("account"))
    )
    monthly_counts = with_start.groupBy(
        "account",
        F.trunc("start", "month").alias("cohort_month"),
        F.floor(F.months_between("day", "start")).cast("int").alias("months_since"),
    ).agg(F.sum("count").alias("events"))
    # Every account is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return (
        monthly_counts.groupBy("cohort_month", "months_since")
        .agg(F.sum("events").alias("events"), F.count("*").alias("active_accounts"))
        .withColumn("cohort_accounts", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_accounts"))
    )


@job
def rater_cohort_retention(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Compute monthly retention of movie raters, grouped by the month of their first rating."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    cohorts = cohort_retention(ratings, "account_id", "rated_ts", time_zone)
    return cohorts.withColumnRenamed("events", "ratings")
