"""Streaming taxi mart: bronze and gold tables updated incrementally as monthly files land."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.numeric import finite_or_null
from martkit.plans.bronze import BRONZE_VIEW, unify
from martkit.plans.gold import AVERAGE_COST, MONTH
from martkit.sources.fleets import Fleet
from martkit.storage import SharedPath
from martkit.streaming.feeds import run_stream
from martkit.streaming.sinks import UpsertTable

_COST_SUBTOTALS_SCHEMA = """pickup_location_id bigint, pickup_year int, pickup_month int, trips_count bigint,
    amount double, priced_trips bigint"""


def ingest_bronze(
    streams: Mapping[Fleet, DataFrame],
    table_path: SharedPath,
    checkpoint_path: SharedPath,
) -> DataFrame:
    """Append data that has landed since the last call to the bronze table, and return the table."""
    bronze = unify(streams)
    writer = (
        bronze.writeStream.format("parquet")
        .option("path", table_path.uri)
        .partitionBy(*MONTH)
    )
    run_stream(writer, checkpoint_path)
    return (
        table_path.spark.read.schema(bronze.schema)
        .parquet(table_path.uri)
        .select(bronze.columns)
    )


def monthly_totals(bronze: DataFrame) -> DataFrame:
    """Aggregate a bronze table into trip counts and revenue per month and fleet."""
    return bronze.groupBy(*MONTH, "taxi_type").agg(
        F.count("*").alias("trips_count"),
        F.sum(finite_or_null("total_amount")).alias("revenue"),
    )


class AverageCostTable:
    """A sink for the gold average cost. It stores sums and counts so late rows can be merged in."""

    def __init__(self, folder: SharedPath) -> None:
        self.parts = UpsertTable(
            folder, StructType.fromDDL(_COST_SUBTOTALS_SCHEMA), AVERAGE_COST.keys
        )

    def add(self, bronze: DataFrame, batch_id: int) -> None:
        """Upsert the groups affected by a batch of bronze rows."""
        if self.parts.log.has(batch_id):
            return
        bronze.createOrReplaceTempView(f"new_{BRONZE_VIEW}")
        batch_totals = bronze.sparkSession.sql(
            f"""SELECT pickup_location_id, pickup_year, pickup_month, count(*) AS trips_count,
                       sum(total_amount) AS amount, count(total_amount) AS priced_trips,
                       true AS touched
                FROM new_{BRONZE_VIEW}
                GROUP BY pickup_location_id, pickup_year, pickup_month"""
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("trips_count", "amount", "priced_trips")
        ]
        merged = (
            batch_totals.unionByName(self.parts.read(), allowMissingColumns=True)
            .groupBy(self.parts.keys)
            .agg(*sums, F.bool_or("touched").alias("touched"))
        )
        self.parts.upsert(merged.filter("touched").drop("touched"), batch_id)

    def read(self) -> DataFrame:
        average = F.try_divide("amount", "priced_trips").alias(AVERAGE_COST.measure)
        return self.parts.read().select(*self.parts.keys, "trips_count", average)
