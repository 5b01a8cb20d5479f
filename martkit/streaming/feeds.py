"""File stream sources and helpers for running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from martkit.session import is_single_process, task_count, temporary_settings
from martkit.sources.formats import PARQUET, FileFormat
from martkit.storage import SharedPath

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state on executor disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disk, the default checkpoint file manager spawns several processes per file rename,
# and the file system already maintains its own checksums.
_SINGLE_PROCESS_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_file_stream(
    folder: SharedPath, schema: StructType | str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Read the files arriving in ``folder`` or its subfolders as a stream."""
    reader = folder.spark.readStream.format(file_format.name).schema(schema)
    return reader.options(recursiveFileLookup=True, **file_format.read_options).load(
        folder.uri
    )


@contextmanager
def running(
    writer: DataStreamWriter,
    progress: SharedPath,
    idle_batches: bool = False,
    partitions: int | None = None,
) -> Iterator[StreamingQuery]:
    """Run a query within a ``with`` block, resuming from the checkpoint in ``progress``.

    ``partitions`` sets the number of state partitions for a new query and defaults to the shuffle
    partition count. ``idle_batches`` enables no-data micro-batches when the watermark advances.
    These are only needed by queries that emit rows once the watermark passes them.
    """
    spark = progress.spark
    settings = {
        **_default_settings(spark),
        "spark.sql.shuffle.partitions": str(partitions or task_count(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    with temporary_settings(spark, settings):
        query = writer.option("checkpointLocation", progress.uri).start()
    try:
        yield query
    finally:
        query.stop()


def _default_settings(spark: SparkSession) -> dict[str, str]:
    local_defaults = _SINGLE_PROCESS_DEFAULTS if is_single_process(spark) else {}
    defaults = {**_STATE_DEFAULTS, **local_defaults}
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def run_stream(
    writer: DataStreamWriter,
    progress: SharedPath,
    every: int | None = None,
    idle_batches: bool = False,
) -> None:
    """Process all data that has arrived since the checkpoint in ``progress``, then stop.

    If ``every`` is set, trigger at that interval in seconds instead, until the query is stopped.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    with running(
        writer.trigger(**trigger), progress, idle_batches=idle_batches
    ) as query:
        query.awaitTermination()
