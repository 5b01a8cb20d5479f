"""Query Parquet data whose schema varies by fleet and over time as a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import temporary_settings
from martkit.storage import SharedPath

PARTITION_COLUMNS = ("taxi_type", "file_date")

_NULL_MONTH_PARTITION = "file_date=__HIVE_DEFAULT_PARTITION__"


class MergedTrips:
    """A trip dataset partitioned by fleet and month, where each batch may have its own schema."""

    def __init__(self, root: SharedPath) -> None:
        self.root = root

    def append(self, taxi_type: str, df: DataFrame) -> None:
        folder = self.root / f"taxi_type={taxi_type}"
        if df.isEmpty():
            # An empty partitioned write produces no files, so the batch's schema would be lost.
            df.drop("file_date").write.parquet(
                (folder / _NULL_MONTH_PARTITION).uri, mode="append"
            )
        else:
            df.write.parquet(folder.uri, mode="append", partitionBy="file_date")

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, replacing ``{trips}`` with a path-based reference to the dataset.

        Schemas are merged from the Parquet footers; columns missing from a file are read as null.
        """
        spark = self.root.spark
        table_ref = "parquet.`{}`".format(self.root.uri.replace("`", "``"))
        with temporary_settings(spark, {"spark.sql.parquet.mergeSchema": "true"}):
            return spark.sql(statement.replace("{trips}", table_ref))

    def read(self) -> DataFrame:
        return self.sql("SELECT * FROM {trips}")

    def column_fill(self) -> DataFrame:
        """Return total and non-null row counts per fleet and column of the merged schema."""
        trips = self.read()
        columns = [
            column for column in trips.columns if column not in PARTITION_COLUMNS
        ]
        counts = trips.groupBy("taxi_type").agg(
            F.count("*").alias("row_count"),
            *[F.count(column).alias(column) for column in columns],
        )
        completeness = counts.unpivot(
            ["taxi_type", "row_count"], columns, "column_name", "filled"
        )
        return completeness.select("taxi_type", "column_name", "row_count", "filled")
