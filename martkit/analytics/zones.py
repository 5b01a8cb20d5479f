"""Pickup and drop-off zone reports: flows, coverage and daily demand.

Trips are aggregated before joining to the zone lookup table, so joins process at most one row
per zone and group, regardless of skew.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.distributions import chi_square_p_value
from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.operators.bags import bag_counts
from martkit.sources.fleets import (
    FIRST_YEAR,
    FLEETS,
    GREEN,
    LAST_YEAR,
    YELLOW,
    ZONE_COLUMNS,
    read_reporting_trips,
)
from martkit.sources.tables import read_table

# SQL for a route's multiplicity under each set operation, given its count in each fleet.
_SET_OPERATIONS = {
    "union": "1L",
    "union_all": "yellow + green",
    "common": "least(yellow, green, 1L)",
    "common_all": "least(yellow, green)",
    "yellow_only": "if(green = 0, 1L, 0L)",
    "yellow_only_all": "if(green = 0, yellow, 0L)",
    "yellow_surplus": "yellow - green",
}


@job
def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean total per borough pair. Unmatched zones map to 'unknown'."""
    total = finite_or_null("total_amount")
    routes = (
        read_reporting_trips(spark, data_dir)
        .groupBy("taxi_type", *ZONE_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.sum(total).alias("amount"),
            F.count(total).alias("priced"),
        )
    )
    zones = read_table(spark, data_dir, "taxi_zones").select("location_id", "borough")
    borough_cols = ["pickup_borough", "dropoff_borough"]
    for zone_col, borough_col in zip(ZONE_COLUMNS, borough_cols):
        routes = routes.join(zones.toDF(zone_col, borough_col), zone_col, "left")
    mean_total = F.try_divide(F.sum("amount"), F.sum("priced"))
    return (
        routes.fillna("unknown", borough_cols)
        .groupBy("taxi_type", *borough_cols)
        .agg(F.sum("n").alias("trips"), mean_total.alias("avg_total"))
    )


@job
def zones_without_green_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that have yellow pickups but no green pickups."""
    yellow_zones, green_zones = (
        fleet.read(spark, data_dir).selectExpr("pulocationid AS location_id").distinct()
        for fleet in (YELLOW, GREEN)
    )
    return (
        read_table(spark, data_dir, "taxi_zones")
        .join(yellow_zones, "location_id", "left_semi")
        .join(green_zones, "location_id", "left_anti")
        .select("location_id", "borough", "zone_name")
    )


@job
def zone_day_grid(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count each fleet's daily pickups for every zone in the lookup table, zero-filling gaps."""
    fleet_filters = {
        f"{fleet.name}_count": F.col("taxi_type") == fleet.name for fleet in FLEETS
    }
    daily = (
        read_reporting_trips(spark, data_dir, first_year, last_year)
        .selectExpr(
            "pulocationid AS location_id", "date(pickup_ts) AS pickup_date", "taxi_type"
        )
        .groupBy("location_id", "pickup_date")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in fleet_filters.items()
            ]
        )
    )
    date_spine = f"sequence(date'{first_year}-01-01', date'{last_year}-12-31')"
    zones = read_table(spark, data_dir, "taxi_zones")
    grid = zones.selectExpr("location_id", f"explode({date_spine}) AS pickup_date")
    return grid.join(daily, ["location_id", "pickup_date"], "left").fillna(
        0, list(fleet_filters)
    )


@job
def zone_running_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per zone, with running totals and a rolling 7-day sum and 7-row mean."""
    daily = (
        read_reporting_trips(spark, data_dir)
        .filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    # Each zone has at most one row per day here, so window partitions stay small.
    window = Window.partitionBy("pulocationid").orderBy("day")
    trip_sum = F.sum("trips")
    running_total = trip_sum.over(window.rowsBetween(Window.unboundedPreceding, 0))
    # Subtract from the zone total: a current-row-to-end frame would be recomputed for every row.
    total = trip_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily.withColumn("day", F.unix_date("pickup_date")).select(
        *daily.columns,
        running_total.alias("trips_so_far"),
        (total - running_total + F.col("trips")).alias("trips_from_here"),
        trip_sum.over(window.rangeBetween(-6, 0)).alias("trips_7_days"),
        F.avg("trips").over(window.rowsBetween(-6, 0)).alias("avg_7_rows"),
    )


@job
def zone_weekday_test(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Test whether each zone's demand depends on the day of the week.

    Uses Pearson's chi-square goodness-of-fit test against uniform daily demand in the given years.
    """
    days = range(
        date(first_year, 1, 1).toordinal(), date(last_year, 12, 31).toordinal() + 1
    )
    weekday_counts = Counter(date.fromordinal(day).weekday() for day in days)
    trip_count, statistic = F.count("*"), F.lit(0.0)
    for weekday, occurrences in weekday_counts.items():
        expected = trip_count * (occurrences / len(days))
        statistic += (
            F.pow(F.count_if(F.col("weekday") == weekday) - expected, 2) / expected
        )
    return (
        read_reporting_trips(spark, data_dir, first_year, last_year)
        .filter("pulocationid IS NOT NULL")
        .withColumn("weekday", F.weekday("pickup_ts"))
        .groupBy("pulocationid")
        .agg(trip_count.alias("trips"), statistic.alias("statistic"))
        .withColumn(
            "p_value",
            chi_square_p_value(F.col("statistic"), F.lit(len(weekday_counts) - 1)),
        )
    )


@job
def route_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven set and multiset operations to the fleets' routes, returning per-route counts."""
    yellow, green = (
        fleet.read(spark, data_dir).select(*ZONE_COLUMNS) for fleet in (YELLOW, GREEN)
    )
    counts = bag_counts(yellow, green).toDF(*ZONE_COLUMNS, "yellow", "green")
    results = counts.withColumns(
        {name: F.expr(sql) for name, sql in _SET_OPERATIONS.items()}
    )
    return (
        results.unpivot(ZONE_COLUMNS, list(_SET_OPERATIONS), "operation", "copies")
        .filter("copies > 0")
        .select("operation", *ZONE_COLUMNS, "copies")
    )
