"""Trip counts and revenue with subtotals.

Trips are pre-aggregated at the finest grain, so rollups and cubes expand groups, not raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.sources.fleets import CARD, CASH, read_reporting_trips


@job
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by month (level 0), quarter (1), year (2) and grand total (3)."""
    date_parts = {
        "pickup_year": F.year("pickup_ts"),
        "pickup_quarter": F.quarter("pickup_ts"),
        "pickup_month": F.month("pickup_ts"),
    }
    return (
        read_reporting_trips(spark, data_dir)
        .withColumns(date_parts)
        .groupBy(*date_parts)
        .agg(
            F.count("*").alias("n"),
            F.sum(finite_or_null("total_amount")).alias("amount"),
        )
        .rollup(*date_parts)
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.sum("n").alias("trips"),
            F.sum("amount").alias("revenue"),
        )
        .select("level", *date_parts, "trips", "revenue")
    )


@job
def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of trip count and mean tip over fleet, vendor and payment type.

    ``summed_over`` is the grouping id, with one bit set per rolled-up column. It distinguishes
    subtotals from null keys.
    """
    keys = ["taxi_type", "vendorid", "payment_type"]
    tip = finite_or_null("tip_amount")
    return (
        read_reporting_trips(spark, data_dir)
        .groupBy(keys)
        .agg(
            F.count("*").alias("n"),
            F.sum(tip).alias("tips"),
            F.count(tip).alias("with_tip"),
        )
        .cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            F.sum("n").alias("trips"),
            F.try_divide(F.sum("tips"), F.sum("with_tip")).alias("avg_tip"),
        )
        .select("summed_over", *keys, "trips", "avg_tip")
    )


@job
def payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trip counts by payment type for each pickup zone, with mean card and cash totals."""
    payment_type = F.col("payment_type")
    conditions = {
        "card": payment_type == CARD,
        "cash": payment_type == CASH,
        "other": ~payment_type.isin(CARD, CASH),
        "unknown": payment_type.isNull(),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    means = [
        F.avg(F.when(conditions[name], finite_or_null("total_amount"))).alias(
            f"{name}_avg_total"
        )
        for name in ("card", "cash")
    ]
    return (
        read_reporting_trips(spark, data_dir)
        .groupBy("pulocationid")
        .agg(*counts, *means)
    )
