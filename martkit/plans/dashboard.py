"""Dashboard metrics and ad hoc SQL reports that supplement the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.plans.bronze import bronze_trips
from martkit.plans.gold import MONTH, TRIPS_PER_MONTH
from martkit.sources.fleets import FLEETS
from martkit.sources.tables import TABLE_SCHEMAS, read_table
from martkit.storage import SharedPath

BOROUGH_TOTALS_SQL = """
    WITH by_zone AS (
        SELECT taxi_type, pickup_location_id, count(*) AS trips
        FROM taxis_bronze
        GROUP BY taxi_type, pickup_location_id),
    placed AS (
        SELECT coalesce(borough, 'unknown') AS borough, taxi_type, trips
        FROM by_zone LEFT JOIN taxi_zones ON location_id = pickup_location_id)
    SELECT borough, taxi_type, sum(trips) AS trips
    FROM placed
    GROUP BY GROUPING SETS ((borough, taxi_type), (borough), (taxi_type))
"""


def with_trend_metrics(monthly_trips_df: DataFrame) -> DataFrame:
    """Add each fleet's share of monthly trips and its month-over-month and year-over-year growth.

    Growth is null if the fleet had no trips in the earlier calendar month.
    """
    trip_count = F.col(TRIPS_PER_MONTH.measure)
    window = Window.partitionBy("taxi_type").orderBy(
        F.expr("12 * pickup_year + pickup_month")
    )

    def compute_growth(months: int) -> Column:
        return (
            trip_count / F.sum(trip_count).over(window.rangeBetween(-months, -months))
            - 1
        )

    return monthly_trips_df.withColumns(
        {
            "fleet_share": trip_count
            / F.sum(trip_count).over(Window.partitionBy(*MONTH)),
            "monthly_growth": compute_growth(1),
            "yearly_growth": compute_growth(12),
        }
    )


@job
def monthly_trip_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by month and fleet, with fleet share and monthly and yearly growth."""
    return with_trend_metrics(
        TRIPS_PER_MONTH.from_bronze(bronze_trips(spark, data_dir))
    )


@job
def shift_takings(
    spark: SparkSession, data_dir: str, hours: int = 12, first_hour: int = 5
) -> DataFrame:
    """Aggregate trips and revenue by fleet and shift. Default shifts start at 05:00 and 17:00."""
    shift_window = F.window(
        "pickup_ts", f"{hours} hours", startTime=f"{first_hour % hours} hours"
    )
    return (
        bronze_trips(spark, data_dir)
        .groupBy(shift_window["start"].alias("shift_start"), "taxi_type")
        .agg(
            F.count("*").alias("trips"),
            F.sum(finite_or_null("total_amount")).alias("revenue"),
        )
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view per existing input table, plus bronze trips if all fleets are present."""
    folder = SharedPath(spark, data_dir)
    existing_tables = [
        name for name in TABLE_SCHEMAS if (folder / f"{name}.parquet").exists()
    ]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    if all(fleet.table in existing_tables for fleet in FLEETS):
        bronze_trips(spark, data_dir)


@job
def sql_report(
    spark: SparkSession, data_dir: str, statement: str = BOROUGH_TOTALS_SQL
) -> DataFrame:
    """Run SQL against the input tables and ``taxis_bronze``. Defaults to trips by borough."""
    register_views(spark, data_dir)
    return spark.sql(statement)
