"""Shared storage: paths, scratch space and intermediate tables that survive executor loss."""

from __future__ import annotations

import atexit
import re
import threading
import uuid
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

import pyarrow.fs
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from martkit.session import is_single_process

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rpartition("/")[0])

    @property
    def url(self) -> str:
        """The fully qualified, percent-encoded URL, for clients other than Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this directory that match ``pattern``, sorted by URI."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        uris = sorted(status.getPath().toString() for status in statuses)
        return [SharedPath(self.spark, uri) for uri in uris]

    def modification_times(self, pattern: str) -> dict[str, int]:
        """Map entry names matching ``pattern`` to modification times, skipping empty files."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        entries = (
            status for status in statuses if status.getLen() or status.isDirectory()
        )
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in entries
        }

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_text(self, text: str) -> ManagedPath:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return ManagedPath(self.spark, self.uri)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def task_file_system(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `SharedPath.url` to a PyArrow file system and path for use on executors."""
    # Arrow and Hadoop use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", url))


class ManagedPath(SharedPath):
    """A file or directory created by this run. The library only deletes managed paths."""

    def remove(self) -> None:
        self._files.delete(self._path, True)


class ManagedFolder(ManagedPath):
    """A new, uniquely named directory under ``parent``."""

    def __init__(self, parent: SharedPath, label: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex[:16]}")


_scratch_roots: dict[str, ManagedFolder] = {}
_scratch_lock = threading.Lock()
_checkpoint_lock = threading.Lock()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return unquote(spark.conf.get("spark.sql.warehouse.dir"))


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique scratch path for this application under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            root = ManagedFolder(SharedPath(spark, _shared_folder(spark)), "martkit")
            root.make_folder()
            _scratch_roots[app_id] = root
        return ManagedFolder(SharedPath(spark, _scratch_roots[app_id].uri), label)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space, invalidating any DataFrames backed by it."""
    with _scratch_lock:
        root = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if root is not None:
        root.remove()


@atexit.register
def _release_all_scratch() -> None:
    with suppress(Py4JError, ConnectionError):
        for root in _scratch_roots.values():
            root.remove()


def output_folder(spark: SparkSession, chosen: str | None, label: str) -> SharedPath:
    """Return a job's output directory: ``chosen`` if provided, otherwise a scratch directory."""
    return SharedPath(spark, chosen) if chosen else scratch_folder(spark, label)


def checkpoint_to_scratch(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Unlike `materialize`, this preserves partitioning and ordering.

    The checkpoint files are written to scratch space and deleted when it is released.
    """
    spark = frame.sparkSession
    sc = spark.sparkContext
    with _checkpoint_lock:
        previous_dir = sc._jsc.sc().checkpointDir()
        sc.setCheckpointDir(scratch_folder(spark, "checkpoint").uri)
        try:
            return frame.checkpoint()
        finally:
            # Use the Scala setter: setCheckpointDir adds a subdirectory and cannot unset the value.
            getattr(sc._jsc.sc(), "checkpointDir_$eq")(previous_dir)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table written by this run and read back from storage."""

    frame: DataFrame
    folder: ManagedFolder

    @cached_property
    def rows(self) -> int:
        """The row count, which Spark reads from the Parquet footers."""
        return self.frame.count()

    def measure(self, **figures: Column) -> dict[str, Any]:
        """Compute aggregates over the whole table and return the results keyed by name."""
        return dict(zip(figures, self.frame.agg(*figures.values()).first()))

    def read_in(self, session: SparkSession) -> DataFrame:
        """Read the table in another session so that queries use that session's configuration."""
        return session.read.schema(self.frame.schema).parquet(self.folder.uri)

    def release(self) -> None:
        self.folder.remove()


def materialize(frame: DataFrame) -> MaterializedTable:
    """Write ``frame`` to scratch space and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a join broadcasts the table only if it is small, and can otherwise
    split skewed partitions on the other side.
    """
    folder = scratch_folder(frame.sparkSession, "table")
    return MaterializedTable(write_and_read(frame, folder), folder)


def write_and_read(
    frame: DataFrame, folder: SharedPath, *partition_by: str
) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory and read it back."""
    frame.write.partitionBy(*partition_by).parquet(folder.uri)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(folder.uri)
    return written_df.select(frame.columns) if partition_by else written_df
