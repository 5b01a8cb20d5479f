"""Word counts and sentiment metrics over a stream of text lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.bags import stack
from martkit.parsing.lines import words
from martkit.reporting import create_local_df
from martkit.session import rows_per_task
from martkit.storage import SharedPath
from martkit.streaming.event_time import (
    restore_event_time,
    watermarked,
    window,
    window_start,
)
from martkit.streaming.feeds import read_file_stream
from martkit.streaming.sinks import BatchLog
from martkit.streaming.windowed import WindowedMeasure

WORD_TOTALS_SCHEMA = "word string, occurrences bigint"
INITIAL_TOTALS = {"hello": 1, "world": 1}
DROPPED_WORDS = ("a", "b", "c")


def running_word_totals(lines: DataFrame, initial_dir: SharedPath) -> DataFrame:
    """Return a running count per word, seeded with the Parquet totals in ``initial_dir``."""
    occurrences = words(lines).selectExpr("word", "1L AS occurrences")
    combined = occurrences.union(read_file_stream(initial_dir, WORD_TOTALS_SCHEMA))
    return combined.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


class BatchWordCounts:
    """A sink that appends each batch's word counts and keeps a running count of dropped words."""

    def __init__(
        self, folder: SharedPath, dropped: Sequence[str] = DROPPED_WORDS
    ) -> None:
        self.log = BatchLog(folder, WORD_TOTALS_SCHEMA)
        self._dropped = list(dropped)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            return
        word = F.col("word")
        word_or_null = F.when(~word.isin(self._dropped), word).alias("word")
        counts = (
            words(lines).groupBy(word_or_null).agg(F.count("*").alias("occurrences"))
        )
        staged = self.log.write(counts)
        dropped_count = sum(
            row.occurrences for row in staged.frame.filter(word.isNull()).take(1)
        )
        self.log.commit(batch_id, staged, dropped=self.dropped_so_far + dropped_count)

    @property
    def dropped_so_far(self) -> int:
        return self.log.state.get("dropped", 0)

    def totals(self) -> DataFrame:
        """Return word counts across all batches, with the dropped total under a null word."""
        counts = (
            self.log.read()
            .filter("word IS NOT NULL")
            .groupBy("word")
            .sum("occurrences")
        )
        dropped = create_local_df(
            counts.sparkSession, [(None, self.dropped_so_far)], WORD_TOTALS_SCHEMA
        )
        return dropped.union(counts)


def windowed_word_counts(
    lines: DataFrame, length: int, step: int, lateness: int | None = None
) -> DataFrame:
    """Count each word in sliding windows on ``sent_ts``. All durations are in seconds."""
    return (
        words(watermarked(lines, "sent_ts", lateness))
        .groupBy(window("sent_ts", length, step), "word")
        .agg(F.count("*").alias("occurrences"))
        .select(
            window_start(),
            "word",
            restore_event_time("window.end", "window_end"),
            "occurrences",
        )
    )


def word_happiness(
    lines: DataFrame,
    scores: DataFrame,
    window_seconds: int,
    lateness: int | None = None,
) -> DataFrame:
    """Compute happiness (sentiment score times occurrences) per window and scored word.

    Aggregating before the join avoids skew from common words. If ``scores`` is small, it is also
    broadcast as a filter, so that unscored words never enter the state store.
    """
    tokens = words(watermarked(lines, "sent_ts", lateness))
    if scores.count() <= rows_per_task(scores.sparkSession):
        tokens = tokens.join(F.broadcast(scores), "word", "left_semi")
    return (
        tokens.groupBy(window("sent_ts", window_seconds), "word")
        .count()
        .join(scores, "word")
        .select(
            window_start(), "word", (F.col("score") * F.col("count")).alias("happiness")
        )
    )


def happiest(happiness: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` words per window from a table of `word_happiness` results."""
    # Each window partition holds at most one row per entry in the sentiment table.
    window_spec = Window.partitionBy("window_start")
    ranked = happiness.select(
        "window_start",
        F.row_number()
        .over(window_spec.orderBy(F.desc("happiness"), "word"))
        .alias("place"),
        "word",
        "happiness",
        F.count("*").over(window_spec).alias("scored_words"),
    )
    return ranked.filter(F.col("place") <= places)


def measure_happiest_words(
    lines: DataFrame, lateness: int, scores: DataFrame, window_seconds: int, places: int
) -> WindowedMeasure:
    happiness = word_happiness(lines, scores, window_seconds, lateness)
    finalize = partial(happiest, places=places)
    return WindowedMeasure(
        happiness, ["window_start", "word"], finalize, window_seconds, lateness
    )


def count_matching_lines(
    streams: Sequence[DataFrame],
    text: str,
    window_seconds: int,
    lateness: int | None = None,
) -> DataFrame:
    """Count total lines and lines containing ``text`` per window, across all streams.

    Each stream has its own watermark, so a fast stream can't make a slower one's rows late.
    """
    return (
        stack(watermarked(lines, "sent_ts", lateness) for lines in streams)
        .groupBy(window("sent_ts", window_seconds))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("line").contains(text)).alias("matches"),
        )
        .select(window_start(), "line_count", "matches")
    )
