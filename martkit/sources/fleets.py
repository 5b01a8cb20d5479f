"""Schemas, readers and column name normalisation for the yellow and green taxi fleets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.bags import stack
from martkit.sources.tables import read_table

FIRST_YEAR = 2020
LAST_YEAR = 2021
ZONE_COLUMNS = ("pulocationid", "dolocationid")
# payment_type codes.
CARD, CASH = 1, 2


@dataclass(frozen=True, eq=False)
class Fleet:
    """A trip data source. ``declared`` maps each source column to its declared type."""

    name: str
    pickup: str
    dropoff: str
    declared: dict[str, str]

    @property
    def table(self) -> str:
        return f"{self.name}_trips"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the fleet's input table with its stored schema."""
        return read_table(spark, data_dir, self.table)

    def trips(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the fleet's input table with the column names common to both fleets."""
        return self.with_common_names(self.read(spark, data_dir))

    def with_common_names(self, df: DataFrame) -> DataFrame:
        """Rename the timestamps to ``pickup_ts`` and ``dropoff_ts``, and add ``taxi_type``."""
        renames = {self.pickup: "pickup_ts", self.dropoff: "dropoff_ts"}
        return df.withColumnsRenamed(renames).withColumn("taxi_type", F.lit(self.name))

    def with_all_columns(self, df: DataFrame) -> DataFrame:
        """Lowercase the column names and add any missing declared columns as nulls."""
        existing_cols = {column.lower(): f"`{column}`" for column in df.columns}
        null_cols = {
            column: f"CAST(NULL AS {dtype})" for column, dtype in self.declared.items()
        }
        columns = {**null_cols, **existing_cols}
        return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in columns.items()))

    def bind(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema; values that cannot be cast become null.

        Zone IDs stay ``bigint`` so that no keys are lost to overflow.
        """
        dtypes = {**self.declared, **dict.fromkeys(ZONE_COLUMNS, "bigint")}
        casts = [
            f"try_cast({column} AS {dtype}) AS {column}"
            for column, dtype in dtypes.items()
        ]
        return self.with_all_columns(df).selectExpr(*casts)


# Declared schemas of each fleet's monthly files, with columns in file order.
YELLOW = Fleet(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    declared={
        "vendorid": "int",
        "tpep_pickup_datetime": "timestamp",
        "tpep_dropoff_datetime": "timestamp",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "int",
        "dolocationid": "int",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
    },
)
GREEN = Fleet(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    declared={
        "vendorid": "int",
        "lpep_pickup_datetime": "timestamp",
        "lpep_dropoff_datetime": "timestamp",
        "store_and_fwd_flag": "string",
        "ratecodeid": "int",
        "pulocationid": "int",
        "dolocationid": "int",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": "double",
    },
)
FLEETS = (YELLOW, GREEN)


def picked_up_in(first_year: int, last_year: int) -> Column:
    """Return a predicate for pickups from ``first_year`` to ``last_year``, inclusive.

    Uses a timestamp range because, unlike ``year()``, it allows predicate pushdown.
    """
    return F.expr(
        f"pickup_ts >= timestamp'{first_year:04d}-01-01 00:00:00Z'"
        f" AND pickup_ts < timestamp'{last_year + 1:04d}-01-01 00:00:00Z'"
    )


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both fleets' trips for all years, keeping the stored types."""
    return stack(fleet.trips(spark, data_dir) for fleet in FLEETS)


def read_reporting_trips(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Read both fleets' trips with a pickup time in the reporting years."""
    return read_all_trips(spark, data_dir).filter(picked_up_in(first_year, last_year))
