"""Per-window results computed from streaming partial aggregates after every batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martkit.operators.bags import union_with_label
from martkit.storage import SharedPath
from martkit.streaming.sinks import BatchLog, get_latest_versions

_MIN_EVENT_TIME = -(2**53)


@dataclass(frozen=True)
class WindowedMeasure:
    """Streaming partial aggregates that ``finish`` turns into result rows with a ``window_start``.

    The first of the ``keys`` of ``parts`` is a timestamp within ``reach`` seconds of the start of
    every window the partial aggregate contributes to. No window is longer than ``reach``.
    """

    parts: DataFrame
    keys: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]
    reach: int
    lateness: int


class WindowedResults:
    """A sink that stores the results of all open windows after each batch.

    A window is written for the last time once no event within the allowed lateness can affect it.
    Its partial aggregates are then evicted, so per-batch work doesn't grow with stream history.
    """

    def __init__(self, measure: WindowedMeasure, folder: SharedPath) -> None:
        self._measure = measure
        self._parts = BatchLog(folder / "parts", measure.parts.schema)
        empty_results = measure.finish(self._parts.read([])).withColumn(
            "closed", F.lit(True)
        )
        self._results = BatchLog(folder / "results", empty_results.schema)

    def writer(self) -> DataStreamWriter:
        return self._measure.parts.writeStream.outputMode("update").foreachBatch(
            self._update
        )

    def read(self) -> DataFrame:
        """Return the closed windows from all batches and the open windows from the latest one."""
        log = self._results
        closed = log.read(log.commits[:-1]).filter("closed")
        return closed.union(log.read(log.commits[-1:])).drop("closed")

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        if self._parts.has(batch_id):
            self._parts.append(updates, batch_id)
            return
        measure = self._measure
        cutoff = self._parts.state.get("open_from", _MIN_EVENT_TIME)
        event_time = F.unix_seconds(measure.keys[0])
        window_start = F.unix_seconds("window_start")
        retained = self._parts.read(self._parts.commits[-1:]).filter(
            event_time >= cutoff - measure.reach
        )
        combined = union_with_label({False: retained, True: updates}, "is_new")
        partials = self._parts.write(
            get_latest_versions(combined, measure.keys, "is_new").drop("is_new")
        )

        next_cutoff = F.greatest(
            F.max(event_time) - measure.lateness - measure.reach, F.lit(cutoff)
        )
        state = partials.measure(open_from=next_cutoff)
        results = measure.finish(partials.frame).filter(window_start >= cutoff)
        self._results.append(
            results.withColumn("closed", window_start < state["open_from"]), batch_id
        )
        self._parts.commit(batch_id, partials, **state)
        self._parts.discard_before(batch_id)
