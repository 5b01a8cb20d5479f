"""Read input tables from ``<data_dir>/<name>.parquet``, which may be a file or a directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import configure_session
from martkit.storage import SharedPath

# Stored schema of each table. Explicit schemas avoid reading Parquet footers for inference.
TABLE_SCHEMAS = {
    "yellow_trips": """
        vendorid bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp,
        passenger_count double, trip_distance double, ratecodeid double,
        store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, payment_type bigint,
        fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double,
        airport_fee double, file_date date""",
    "green_trips": """
        vendorid bigint, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp,
        store_and_fwd_flag string, ratecodeid double, pulocationid bigint, dolocationid bigint,
        passenger_count double, trip_distance double, fare_amount double, extra double,
        mta_tax double, tip_amount double, tolls_amount double, ehail_fee double,
        improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint,
        congestion_surcharge double, file_date date""",
    "taxi_zones": "location_id bigint, borough string, zone_name string, service_zone string",
    "access_log": "line_id bigint, line string",
    "flight_lines": "line_id bigint, line string",
    "page_views": """
        view_id bigint, view_ts timestamp, received_ts timestamp, url string, status_code int,
        zip_code int, account_id bigint""",
    "chat_lines": "line_id bigint, sent_ts timestamp, account_id bigint, line string",
    "word_scores": "word string, score int",
    "accounts": """
        account_id bigint, handle string, full_name string, age int, invited_by bigint,
        interests array<string>, profile_json string""",
    "followers": "src_id bigint, dst_id bigint, weight double",
    "movie_ratings": "account_id bigint, movie_id bigint, rating double, rated_ts timestamp",
    "labeled_points": """
        point_id bigint, batch_no int, features array<double>, binary_label int,
        class_label int, response double""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Spark's default minimum and maximum input split sizes, in bytes.
_LEAST_SPLIT = 4 * 2**20
_GREATEST_SPLIT = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, interpreting timestamps as UTC."""
    configure_session(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stored_row_id() -> Column:
    """Return a 64-bit hash of a row's source file and position, independent of input splits."""
    return F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Skips the shuffle if the scan already uses at least half of the cores.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files or 2 * len(files) >= cores:
        return df
    bytes_per_core = (
        sum(SharedPath(spark, unquote(file)).size() for file in files) / cores
    )
    if bytes_per_core >= _GREATEST_SPLIT or (
        bytes_per_core >= _LEAST_SPLIT and 2 * _count_non_empty_tasks(df) >= cores
    ):
        return df
    return df.repartition(cores)


def _count_non_empty_tasks(df: DataFrame) -> int:
    """Count the scan tasks that produce at least one row.

    Parquet row groups are not splittable, so a file with a few large ones leaves some tasks empty.
    """
    return df.select(F.spark_partition_id()).distinct().count()
