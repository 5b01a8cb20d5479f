"""Data quality checks on fleet source files: completeness, reconciliation and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null, is_finite
from martkit.jobs import job
from martkit.operators.bags import stack
from martkit.sources.fleets import (
    FIRST_YEAR,
    FLEETS,
    LAST_YEAR,
    Fleet,
    read_all_trips,
    picked_up_in,
)
from martkit.sources.landing import LandingFolder
from martkit.storage import output_folder

# The charges that make up a trip's total; each fleet lacks one of the last two.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)
_AMOUNT_TOLERANCE = 0.005


@job
def month_file_readiness(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report row counts and readiness for every scheduled month and fleet.

    ``stray_rows`` counts rows in the month's file without a pickup in that month. ``pickup_rows``
    counts the month's pickups across all files. A month is ready once every fleet has rows.
    """
    delivered_df = (
        read_all_trips(spark, data_dir)
        .groupBy(
            "taxi_type", "file_date", F.trunc("pickup_ts", "month").alias("picked_up")
        )
        .agg(F.count("*").alias("n"))
    )
    counts_df = delivered_df.selectExpr(
        "taxi_type",
        """stack(2, file_date, n, if(picked_up <=> file_date, 0L, n), 0L, picked_up, 0L, 0L, n)
           AS (month_start, file_rows, stray_rows, pickup_rows)""",
    )
    months_sql = (
        f"sequence(date'{first_year}-01-01', date'{last_year}-12-01', interval 1 month)"
    )
    schedule_df = spark.sql(
        f"SELECT explode({months_sql}) AS month_start, true AS scheduled"
    ).withColumn("taxi_type", F.explode(F.lit([fleet.name for fleet in FLEETS])))
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("file_rows", "stray_rows", "pickup_rows")
    ]
    return (
        stack([schedule_df, counts_df])
        .groupBy("month_start", "taxi_type")
        .agg(*totals, F.bool_or("scheduled").alias("scheduled"))
        .filter("scheduled")
        .drop("scheduled")
        .withColumn(
            "ready", F.min("file_rows").over(Window.partitionBy("month_start")) > 0
        )
    )


@job
def trip_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Reconcile delivered and reported rows per monthly file, counting exclusions by reason.

    ``delivered`` is the sum of ``reported``, ``untimed`` and ``other_years``. ``late`` counts the
    reported records that arrived late, which restate gold metrics back to ``restates_from``.
    """
    is_reported = picked_up_in(first_year, last_year)
    is_late = is_reported & (F.col("pickup_ts") < F.col("file_date"))
    return (
        read_all_trips(spark, data_dir)
        .groupBy("taxi_type", "file_date")
        .agg(
            F.count("*").alias("delivered"),
            F.count_if(is_reported).alias("reported"),
            F.count_if(F.isnull("pickup_ts")).alias("untimed"),
            F.count_if(~is_reported).alias("other_years"),
            F.count_if(is_late).alias("late"),
            F.trunc(F.min(F.when(is_late, F.col("pickup_ts"))), "month").alias(
                "restates_from"
            ),
        )
    )


@job
def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each monthly file's revenue by charge type, with the number of trips charged.

    Any difference between the total and the listed charges is reported as 'unexplained'. Records
    without a finite total, and amounts below half a cent, are excluded.
    """
    amounts = {
        name: F.coalesce(finite_or_null(name), F.lit(0.0)) for name in CHARGE_COLUMNS
    }
    residual = F.col("total_amount") - sum(map(F.col, CHARGE_COLUMNS))

    def aggregate_charge(charge: str) -> Column:
        amount = F.when(F.abs(charge) >= _AMOUNT_TOLERANCE, F.col(charge))
        totals = F.count(amount).alias("trips"), F.sum(amount).alias("amount")
        return F.struct(F.lit(charge).alias("charge"), *totals)

    return (
        read_all_trips(spark, data_dir)
        .filter(is_finite("total_amount"))
        .withColumns(amounts)
        .withColumn("unexplained", residual)
        .groupBy("taxi_type", "file_date")
        .agg(
            F.array(*map(aggregate_charge, (*CHARGE_COLUMNS, "unexplained"))).alias(
                "charges"
            )
        )
        .select("taxi_type", "file_date", F.inline("charges"))
        .filter("trips > 0")
    )


def count_schema_violations(fleet: Fleet, df: DataFrame) -> DataFrame:
    """Count nulls and values that do not fit the declared type, per column, in a single pass."""

    def build_check(column: str, dtype: str) -> str:
        fits_type = (
            f"try_cast({column} AS int) <=> {column}" if dtype == "int" else "true"
        )
        return f"""struct(
            '{fleet.name}' AS taxi_type, '{column}' AS column_name, '{dtype}' AS declared_type,
            count(*) AS row_count, count(*) - count({column}) AS null_count,
            count_if(NOT ({fits_type})) AS misfit_count)"""

    checks_sql = ", ".join(
        build_check(column, dtype) for column, dtype in fleet.declared.items()
    )
    return df.selectExpr(f"array({checks_sql}) AS findings").select(
        F.inline("findings")
    )


@job
def trip_files_schema_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land both fleets' monthly files and validate them against the declared schemas."""
    landing = LandingFolder(output_folder(spark, output_dir, "landing"))
    fleet_dfs = {fleet: fleet.read(spark, data_dir) for fleet in FLEETS}
    landing.land(fleet_dfs)
    # A fleet with no rows lands no files, so use its empty DataFrame to report zero counts.
    return stack(
        count_schema_violations(
            fleet, landing.read(fleet) if landing.month_files(fleet) else df
        )
        for fleet, df in fleet_dfs.items()
    )
