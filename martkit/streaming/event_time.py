"""Watermarks and windows that support any event time. All durations are in seconds.

Spark's watermark starts at the Unix epoch, so rows from unset clocks are dropped even in the
first batch. To avoid this, `watermarked` shifts event times forward by 2,000 years, and
`restore_event_time` removes the offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType, StringType

from martkit.storage import SharedPath

_TIME_OFFSET_SECONDS = 2000 * 365 * 24 * 3600
_END_OF_TIME = "+99999-01-01 00:00:00Z"


def watermarked(stream: DataFrame, time_col: str, lateness: int | None) -> DataFrame:
    """Drop rows with a null ``time_col``, apply the time offset and set the watermark.

    If ``lateness`` is None, no watermark is set and state is retained indefinitely.
    """
    shifted_time = F.expr(f"{time_col} + interval {_TIME_OFFSET_SECONDS} seconds")
    shifted = stream.filter(F.isnotnull(time_col)).withColumn(time_col, shifted_time)
    return (
        shifted
        if lateness is None
        else shifted.withWatermark(time_col, f"{lateness} seconds")
    )


def window(time_col: str, length: int, step: int | None = None) -> Column:
    """Build a window expression over a `watermarked` time column.

    Once the offset is removed, windows start at multiples of ``step`` since the Unix epoch.
    """
    step = length if step is None else step
    validate_window_step(length, step)
    return F.window(
        time_col,
        f"{length} seconds",
        f"{step} seconds",
        f"{_TIME_OFFSET_SECONDS % step} seconds",
    )


def validate_window_step(length: int, step: int) -> None:
    if not 0 < step <= length:
        raise ValueError("the step must be positive and at most the window's length")


def restore_event_time(time_col: str, alias: str | None = None) -> Column:
    """Remove the time offset from a `watermarked` column or a `window` start or end."""
    return F.expr(f"{time_col} - interval {_TIME_OFFSET_SECONDS} seconds").alias(
        alias or time_col
    )


def window_start() -> Column:
    return restore_event_time("window.start", "window_start")


def pane(time_col: str, *durations: int) -> Column:
    """Return the longest tumbling `window` that divides all the given window lengths and steps.

    Aggregating by pane updates one state row per event rather than one per overlapping window
    (Li, Maier, Tufte, Papadimos and Tucker, 2005).
    """
    return window(time_col, math.gcd(*durations))


def explode_windows(panes: DataFrame, length: int, step: int) -> DataFrame:
    """Explode each pane into one row per enclosing sliding window, keyed by ``window_start``."""
    validate_window_step(length, step)
    sliding_window = F.window("pane_start", f"{length} seconds", f"{step} seconds")
    return panes.withColumn("window_start", sliding_window["start"]).drop("pane_start")


class EndSignal:
    """Signals end of input to a streaming query through a marker file in a control folder.

    Only event times advance a watermark, so the signal is a sentinel row timestamped later than
    any real event. It is filtered out immediately after the watermark is applied.
    """

    def __init__(self, folder: SharedPath) -> None:
        folder.make_folder()
        self._folder = folder

    def watermarked(self, stream: DataFrame, time_col: str, lateness: int) -> DataFrame:
        """Apply `watermarked`, letting the end signal advance the watermark past all events."""
        # Downstream joins push inferred not-null filters down to the sources, so the sentinel row
        # needs non-null keys to pass them.
        placeholder_keys = [
            F.lit(0).cast(field.dataType).alias(field.name)
            for field in stream.schema
            if isinstance(field.dataType, NumericType | StringType)
        ]
        sentinel = stream.sparkSession.readStream.text(self._folder.uri)
        sentinel = sentinel.select(
            F.col("value").cast("timestamp").alias(time_col), *placeholder_keys
        )
        combined = watermarked(
            stream.unionByName(sentinel, allowMissingColumns=True), time_col, lateness
        )
        return combined.filter(F.col(time_col) < F.lit(_END_OF_TIME).cast("timestamp"))

    def announce(self) -> None:
        """Write the end-of-input marker. The next batch must also include all remaining input."""
        if not (marker_path := self._folder / "end").exists():
            marker_path.write_text(_END_OF_TIME)

    def send(self, query: StreamingQuery) -> None:
        """Signal end of input and wait for the final rows. ``query`` must run no-data batches."""
        self.announce()
        query.processAllAvailable()
