"""Exactly-once Parquet sinks for ``foreachBatch``."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from martkit.storage import (
    ManagedFolder,
    ManagedPath,
    SharedPath,
    MaterializedTable,
    write_and_read,
)

_BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class Commit:
    """A commit file named ``<batch id>.<data folder>.json``, whose state is loaded lazily."""

    file: SharedPath

    @property
    def batch_id(self) -> int:
        return int(self.file.name.split(".")[0])

    @property
    def files(self) -> str:
        return self.file.name.split(".")[1]

    @cached_property
    def state(self) -> dict[str, Any]:
        return json.loads(self.file.read_text())


class BatchLog:
    """A log that atomically commits each batch's output rows with a small JSON state.

    Rows are written to a new folder and become visible only once a commit file references it.
    Readers never see a partially written batch, and replayed batches are detected by their commit.
    """

    def __init__(
        self, folder: SharedPath, schema: StructType | str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        existing_commits = map(Commit, folder.glob("commits/*.json"))
        self.commits = sorted(existing_commits, key=lambda commit: commit.batch_id)
        self._made: dict[int, list[ManagedPath]] = {}

    def has(self, batch_id: int) -> bool:
        return bool(self.commits) and batch_id <= self.commits[-1].batch_id

    @property
    def state(self) -> dict[str, Any]:
        """The state of the latest commit, or an empty dict if there are no commits."""
        return self.commits[-1].state if self.commits else {}

    def write(self, df: DataFrame) -> MaterializedTable:
        """Stage rows for a later `commit`."""
        folder = ManagedFolder(self.folder, "rows")
        return MaterializedTable(write_and_read(df, folder), folder)

    def commit(
        self, batch_id: int, staged: MaterializedTable | None = None, **state: Any
    ) -> None:
        commit_path = (
            self.folder
            / f"commits/{batch_id}.{staged.folder.name if staged else ''}.json"
        )
        managed_file = commit_path.write_text(json.dumps(state))
        self._made[batch_id] = (
            [managed_file, staged.folder] if staged else [managed_file]
        )
        self.commits.append(Commit(commit_path))

    def discard_before(self, batch_id: int) -> None:
        """Delete batches before ``batch_id`` committed by this run, keeping those of other runs."""
        stale_ids = {
            committed_id for committed_id in self._made if committed_id < batch_id
        }
        self.commits = [
            commit for commit in self.commits if commit.batch_id not in stale_ids
        ]
        for stale_id in sorted(stale_ids):
            # Delete the commit file first so that it never references missing data.
            for path in self._made.pop(stale_id):
                path.remove()

    def append(self, df: DataFrame, batch_id: int, **state: Any) -> None:
        """Write and commit a batch, unless it is already committed."""
        if self.has(batch_id):
            # Upstream operators still need to rebuild their state when a batch is replayed.
            df.write.format("noop").mode("append").save()
            return
        self.commit(batch_id, self.write(df), **state)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the rows of ``commits``, defaulting to all commits."""
        commits = self.commits if commits is None else commits
        paths = [(self.folder / commit.files).uri for commit in commits if commit.files]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


class UpsertTable:
    """A keyed, merge-on-read table to which each batch writes only its changed rows.

    Reads return the latest version of each key. A full snapshot is written periodically to limit
    how much history a read must scan. Anything this run wrote before the previous snapshot is
    then deleted, which gives in-flight readers one snapshot interval to finish.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType,
        keys: Sequence[str],
        batches_per_snapshot: int = _BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.log = BatchLog(folder, StructType(list(schema)).add("batch_id", "long"))
        self.keys = list(keys)
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        df = updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        live_commits = self._live_commits()
        is_snapshot = len(live_commits) >= self._batches_per_snapshot
        if is_snapshot:
            df = get_latest_versions(
                df.unionByName(self.log.read(live_commits)), self.keys, "batch_id"
            )
        self.log.append(df, batch_id, snapshot=is_snapshot)
        if is_snapshot:
            self.log.discard_before(live_commits[0].batch_id)

    def writer(self, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each batch's updates from a streaming aggregation."""
        return aggregate_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def read(self) -> DataFrame:
        versions = self.log.read(self._live_commits())
        return get_latest_versions(versions, self.keys, "batch_id").drop("batch_id")

    def _live_commits(self) -> list[Commit]:
        commits = self.log.commits
        snapshot_indices = (
            i for i in reversed(range(len(commits))) if commits[i].state["snapshot"]
        )
        return commits[next(snapshot_indices, 0) :]


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Versions must be unique per key."""
    window = Window.partitionBy(*keys).orderBy(F.desc(version_col))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
