"""Export trip data for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.operators.ranking import with_row_index
from martkit.sources.fleets import YELLOW, read_reporting_trips
from martkit.sources.tables import stored_row_id
from martkit.storage import output_folder, write_and_read


@job
def trips_sorted_export(
    spark: SparkSession,
    data_dir: str,
    files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export yellow trips with a global row index, sorted by pickup time, total amount and zone.

    ``files`` sets the number of output files (one per task by default). Each file is sorted and
    contains a contiguous range of row indexes.
    """
    trips = YELLOW.read(spark, data_dir).select(
        F.col(YELLOW.pickup).alias("pickup_ts"),
        "total_amount",
        "pulocationid",
        stored_row_id().alias("row_id"),
    )
    # Break ties on row_id so heavily duplicated sort keys can span multiple range partitions.
    sort_order = [
        F.asc_nulls_last("pickup_ts"),
        F.desc_nulls_last("total_amount"),
        F.asc_nulls_first("pulocationid"),
        F.asc("row_id"),
    ]
    indexed_df = with_row_index(trips, sort_order, "row_index", files)
    export_df = indexed_df.select(
        "row_index", "pickup_ts", "total_amount", "pulocationid"
    )
    return write_and_read(export_df, output_folder(spark, output_dir, "sorted"))


@job
def zone_json_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per pickup zone, with its fleets and monthly trip counts."""
    monthly_counts = (
        read_reporting_trips(spark, data_dir)
        .filter("pulocationid IS NOT NULL")
        .groupBy(
            "pulocationid", F.trunc("pickup_ts", "month").alias("month"), "taxi_type"
        )
        .count()
        .repartition("pulocationid")
        .groupBy("pulocationid", "month")
        .agg(F.sum("count").alias("trips"), F.collect_set("taxi_type").alias("fleets"))
    )
    entries = F.collect_list(F.struct(F.date_format("month", "yyyy-MM"), "trips"))
    zones = monthly_counts.groupBy(F.col("pulocationid").alias("zone")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("fleets")))).alias(
            "fleets"
        ),
        F.map_from_entries(F.sort_array(entries)).alias("trips"),
    )
    folder = output_folder(spark, output_dir, "documents")
    zones.write.json(folder.uri)
    return spark.read.text(folder.uri).select(
        F.get_json_object("value", "$.zone").cast("bigint").alias("pulocationid"),
        F.col("value").alias("document"),
    )
