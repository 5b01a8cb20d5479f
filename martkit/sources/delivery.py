"""Write rows to a custom sink through a user-supplied writer.

Writers run on the executors and implement the Structured Streaming ``foreach`` sink protocol, so
the same writer works for batch and streaming. A failed task may be retried with the same
partition and epoch IDs; naming the output after that pair gives exactly-once semantics.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import Any, Protocol
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.reporting import log_metrics
from martkit.sources.fleets import YELLOW
from martkit.sources.landing import LandingFolder
from martkit.storage import ManagedFolder, SharedPath, output_folder, task_file_system

_BUFFERED_ROWS = 10_000


class Writer(Protocol):
    """Per-partition row writer. Define ``process_chunk(batch)`` to get Arrow batches instead."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        """Prepare to write a partition; return False to skip it."""

    def process(self, row: Row) -> None: ...

    def close(self, error: BaseException | None) -> None:
        """Commit the partition if ``error`` is None."""


class ParquetWriter:
    """A `Writer` that writes one Parquet file per partition and epoch to a shared directory."""

    def __init__(self, folder: SharedPath, schema: StructType) -> None:
        folder.make_folder()
        self._url = folder.url
        self._schema = schema

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, folder = task_file_system(self._url)
        self._target = f"{folder}/epoch-{epoch_id}-part-{partition_id}.parquet"
        self._draft = f"{folder}/.draft-{uuid.uuid4().hex}"
        self._buffer: list[Row] = []
        self._output = pyarrow.parquet.ParquetWriter(
            self._draft, to_arrow_schema(self._schema), filesystem=self._files
        )
        return True

    def process(self, row: Row) -> None:
        self._buffer.append(row)
        if len(self._buffer) >= _BUFFERED_ROWS:
            self._flush()

    def process_chunk(self, batch: pa.RecordBatch | pa.Table) -> None:
        self._output.write(batch.cast(self._output.schema))

    def _flush(self) -> None:
        if self._buffer:
            columns = map(
                _to_arrow_array, zip(*self._buffer), self._output.schema.types
            )
            self.process_chunk(pa.table(list(columns), self._schema.names))
            self._buffer = []

    def close(self, error: BaseException | None) -> None:
        if error is None:
            self._flush()
        self._output.close()
        if error is None:
            self._files.move(self._draft, self._target)
        else:
            self._files.delete_file(self._draft)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows, adding the ``epoch`` in which each was written."""
        epoch = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("bigint")
        df = spark.read.schema(self._schema).parquet(unquote(self._url))
        return df.withColumn("epoch", epoch)


def _to_arrow_array(values: Sequence[Any], kind: pa.DataType) -> pa.Array:
    if pa.types.is_timestamp(kind) and kind.tz:
        # Row timestamps are naive datetimes in the local time zone, but Arrow would assume UTC.
        values = [ts and ts.astimezone() for ts in values]
    return pa.array(values, kind)


def write_rows(df: DataFrame, writer: Writer) -> int:
    """Send ``df`` to ``writer``, in Arrow batches if supported; return the written row count."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        rows_written, write_error = 0, None
        should_write = writer.open(TaskContext.get().partitionId(), 0)
        try:
            for batch in chain([first_batch], batches) if should_write else ():
                _write_chunk(batch, writer)
                rows_written += batch.num_rows
        except BaseException as error:
            write_error = error
            raise
        finally:
            writer.close(write_error)
        yield pa.record_batch({"delivered": [rows_written]})

    partition_counts = df.mapInArrow(write_partition, "delivered bigint")
    return partition_counts.agg(F.sum("delivered")).first()[0] or 0


def _write_chunk(batch: pa.RecordBatch, writer: Writer) -> None:
    if hasattr(writer, "process_chunk"):
        writer.process_chunk(batch)
    else:
        for record in batch.to_pylist():
            writer.process(Row(**record))


def write_trips(
    trips: DataFrame, writer_factory: Callable[[StructType], Writer]
) -> Writer:
    """Add a unique ``trip_id`` to ``trips`` and send them to a writer built for that schema.

    IDs are assigned directly after the scan, so they are stable across task retries.
    """
    trips_with_id = trips.withColumn("trip_id", F.monotonically_increasing_id())
    writer = writer_factory(trips_with_id.schema)
    log_metrics("delivery", rows=write_rows(trips_with_id, writer))
    return writer


@job
def custom_sink_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yellow trips with unique IDs and source files to a sink, and summarise the output."""
    work_dir = output_folder(spark, output_dir, "delivery")
    source_df = YELLOW.read(spark, data_dir)
    landing = LandingFolder(work_dir / "landing")
    landing.land({YELLOW: source_df})
    trips = landing.read(YELLOW) if landing.month_files(YELLOW) else source_df
    writer = write_trips(
        trips, partial(ParquetWriter, ManagedFolder(work_dir, "delivered"))
    )
    return (
        writer.read(spark)
        .groupBy("file_date")
        .agg(
            F.count("*").alias("delivered"),
            F.count_distinct("trip_id").alias("distinct_ids"),
            F.sum(finite_or_null("total_amount")).alias("revenue"),
        )
    )
