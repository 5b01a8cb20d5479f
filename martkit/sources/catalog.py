"""Manage Parquet tables in a Spark catalog schema."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.database import validate_identifier
from martkit.storage import ManagedFolder, SharedPath, output_folder


def sql_string_literal(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class CatalogSchema:
    """A catalog schema of Parquet tables, created at ``location`` if it does not exist.

    Without a location, the files share the catalog's lifetime: they go to the warehouse directory
    for a persistent metastore, or to scratch space for an in-memory catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = validate_identifier(name)
        self._location = location

    @classmethod
    def new(
        cls, spark: SparkSession, prefix: str, parent_dir: str | None = None
    ) -> CatalogSchema:
        """Create a uniquely named schema in a new directory for a single run's tables."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        schema = cls(spark, name, f"{parent_dir}/{name}" if parent_dir else None)
        schema.create()
        return schema

    def create(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.name}"
        if (
            self._location
            or self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            folder = output_folder(self.spark, self._location, self.name)
            statement += f" LOCATION {sql_string_literal(folder.uri)}"
        self.spark.sql(statement)

    @property
    def folder(self) -> SharedPath:
        schema_info = dict(self.spark.sql(f"DESCRIBE SCHEMA {self.name}").collect())
        return SharedPath(self.spark, schema_info["Location"])

    def qualified(self, table: str) -> str:
        return f"{self.name}.{validate_identifier(table)}"

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` to a new timestamped directory, then update the table's location.

        Readers see either the old or the new version, and a failed write leaves the old one intact.
        Previous versions are retained for queries that are still running.
        """
        name = self.qualified(table)
        version = ManagedFolder(
            self.folder / table, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        df.write.parquet(version.uri)
        if (
            self.spark.catalog.tableExists(name)
            and self.read(table).dtypes == df.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {sql_string_literal(version.uri)}"
            )
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, version.uri, "parquet", df.schema)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))
