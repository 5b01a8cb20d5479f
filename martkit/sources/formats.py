"""Lossless read and write options for each file format, with round-trip validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.operators.bags import bag_checksum, changed_rows, union_with_label
from martkit.session import run_concurrently
from martkit.sources.fleets import YELLOW
from martkit.sources.tables import repartition_small_scan
from martkit.storage import SharedPath, output_folder, materialize


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrameWriter:
        return df.write.format(self.name).options(
            **{**self.write_options, **(options or {})}
        )

    def read(
        self,
        folder: SharedPath,
        schema: StructType,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        reader = folder.spark.read.format(self.name).schema(schema)
        return reader.options(**{**self.read_options, **(options or {})}).load(
            folder.uri
        )


# Text formats truncate timestamps to milliseconds by default. Only writers need these patterns.
_TEXT_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as empty fields and empty strings as "". The reader parses both as null unless
# nullValue is set to something else, so use a sentinel containing Unicode noncharacters.
_CSV_READ_OPTIONS = {"multiLine": "true", "nullValue": "\ufdd0null\ufdd0"}

CSV = FileFormat(
    "csv",
    {**_TEXT_WRITE_OPTIONS, **_CSV_DIALECT},
    {**_CSV_DIALECT, **_CSV_READ_OPTIONS},
)
JSON = FileFormat("json", _TEXT_WRITE_OPTIONS)
ORC = FileFormat("orc", {"compression": "zstd"})
PARQUET = FileFormat("parquet", {"compression": "snappy"})
FORMATS = (CSV, JSON, ORC, PARQUET)

TRIP_EXPORT_OPTIONS = {"orc": {"orc.bloom.filter.columns": "pulocationid"}}


def export(
    df: DataFrame,
    folder: SharedPath,
    options: Mapping[str, Mapping[str, str]],
    observation: Observation | None = None,
) -> dict[str, DataFrame]:
    """Write ``df`` to a new subdirectory per format and read each back with the same schema.

    If provided, ``observation`` records the source ``checksum`` during the Parquet write.
    """

    def write_and_read(fmt: FileFormat) -> DataFrame:
        source_df = df
        if observation is not None and fmt is PARQUET:
            source_df = df.observe(
                observation, bag_checksum(df.columns).alias("checksum")
            )
        fmt.writer(source_df, options.get(fmt.name)).save((folder / fmt.name).uri)
        return fmt.read(folder / fmt.name, df.schema, options.get(fmt.name))

    exports = run_concurrently(df.sparkSession, write_and_read, FORMATS)
    return {fmt.name: export_df for fmt, export_df in zip(FORMATS, exports)}


def reconcile_exports(
    trips: DataFrame,
    exports: Mapping[str, DataFrame],
    observation: Observation | None = None,
) -> DataFrame:
    """Summarise each export by month, including the number of rows that differ from ``trips``.

    The row-level diff requires a shuffle, so it runs only on a checksum mismatch. Passing the
    ``observation`` populated by `export` avoids rescanning ``trips`` when the checksums match.
    """
    checksum = bag_checksum(trips.columns)
    flag = F.col("store_and_fwd_flag")
    keys = ["file_format", "file_date"]
    export_stats = (
        union_with_label(exports, "file_format")
        .groupBy(keys)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(flag.isNull()).alias("null_flags"),
            F.count_if(flag == "").alias("empty_flags"),
            F.max(YELLOW.pickup).cast("timestamp").alias("last_pickup"),
            F.sum(finite_or_null("total_amount")).alias("revenue"),
            checksum.alias("found"),
        )
    )
    monthly_stats = materialize(export_stats).frame
    expected = (
        trips.agg(checksum).first()[0]
        if observation is None
        else observation.get["checksum"]
    )
    checksums_by_format = dict(
        monthly_stats.groupBy("file_format").agg(F.sum("found")).collect()
    )
    summary = monthly_stats.drop("found").dropna(subset=keys)
    if all(checksums_by_format.get(name) == expected for name in exports):
        return summary.withColumn("changed_rows", F.lit(0).cast("bigint"))
    diffs = {name: changed_rows(trips, df, "file_date") for name, df in exports.items()}
    # Right join because a month missing entirely from an export appears only in the diff.
    audit = summary.join(union_with_label(diffs, "file_format"), keys, "right")
    return audit.dropna(subset=keys).fillna(0, ["trips", "null_flags", "empty_flags"])


@job
def trips_format_roundtrip(
    spark: SparkSession,
    data_dir: str,
    options: Mapping[str, Mapping[str, str]] = TRIP_EXPORT_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export yellow trips as CSV, JSON, ORC and Parquet, and verify each round trip is lossless.

    ``options`` maps format names to additional writer and reader options.
    """
    # Use timestamp_ntz, as in the source. ORC's instant type corrupts the last second of 1969.
    ntz_cols = {
        name: F.col(name).cast("timestamp_ntz")
        for name in (YELLOW.pickup, YELLOW.dropoff)
    }
    trips = YELLOW.read(spark, data_dir).withColumns(ntz_cols)
    observation = Observation()
    exports = export(
        repartition_small_scan(trips),
        output_folder(spark, output_dir, "formats"),
        options,
        observation,
    )
    return reconcile_exports(trips, exports, observation)
