"""Streaming metrics over a landing folder that a collector writes Parquet files to.

Each call processes the files added since the previous call and returns the current result.
Checkpoints, state and results are stored in ``work``, so calls can be scheduled at any interval.
If ``every`` is set, a single call keeps polling for files at that interval in seconds.
Events may lag the newest event by up to ``lateness`` seconds; monitors without that parameter
accept arbitrarily late rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from martkit.analytics.custom import AVERAGE
from martkit.functions.numeric import is_finite
from martkit.functions.user_defined import Aggregate
from martkit.functions.vectors import is_valid_vector
from martkit.plans.bronze import unify
from martkit.sources.fleets import FLEETS, YELLOW, Fleet
from martkit.sources.formats import FORMATS, PARQUET, FileFormat
from martkit.sources.points import DIMENSIONS
from martkit.sources.tables import TABLE_SCHEMAS, read_table
from martkit.storage import SharedPath
from martkit.streaming import chat, clicks, learning
from martkit.streaming.event_time import watermarked
from martkit.streaming.feeds import run_stream, read_file_stream
from martkit.streaming.matching import ViewsWithChat
from martkit.streaming.retries import follow_retries
from martkit.streaming.sessions import SessionTracker
from martkit.streaming.significance import TipComparison
from martkit.streaming.sinks import BatchLog, UpsertTable
from martkit.streaming.trips import AverageCostTable
from martkit.streaming.windowed import WindowedMeasure, WindowedResults


def _update(measure: WindowedMeasure, work: SharedPath, every: int | None) -> DataFrame:
    results = WindowedResults(measure, work)
    run_stream(results.writer(), work / "progress", every)
    return results.read()


def _run_append(stream: DataFrame, work: SharedPath, every: int | None) -> DataFrame:
    output = BatchLog(work / "rows", stream.schema)
    run_stream(
        stream.writeStream.foreachBatch(output.append),
        work / "progress",
        every,
        idle_batches=True,
    )
    return output.read()


def _run_upsert(
    aggregate: DataFrame, keys: Sequence[str], work: SharedPath, every: int | None
) -> DataFrame:
    table = UpsertTable(work / "table", aggregate.schema, keys)
    run_stream(table.writer(aggregate), work / "progress", every)
    return table.read()


def _read_line_stream(
    files: SharedPath, file_format: FileFormat = PARQUET
) -> DataFrame:
    return read_file_stream(files, TABLE_SCHEMAS["chat_lines"], file_format)


def _trips(files: SharedPath, fleet: Fleet) -> DataFrame:
    return read_file_stream(files, TABLE_SCHEMAS[fleet.table])


def _read_point_stream(files: SharedPath) -> DataFrame:
    return read_file_stream(files, TABLE_SCHEMAS["labeled_points"]).filter(
        is_valid_vector("features", DIMENSIONS)
    )


def _read_view_stream(files: SharedPath) -> DataFrame:
    return read_file_stream(files, TABLE_SCHEMAS["page_views"])


def page_counts(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    length: int = 10,
    step: int = 2,
) -> DataFrame:
    """Count views per URL and sliding window."""
    return _update(
        clicks.measure_page_counts(_read_view_stream(files), lateness, {length: step}),
        work,
        every,
    )


def error_rates(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    length: int = 30,
    step: int = 2,
    alarm: float = 0.05,
) -> DataFrame:
    """Compute the page view error rate per zip code and sliding window."""
    measure = clicks.measure_error_rates(
        _read_view_stream(files), lateness, length, step, alarm
    )
    return _update(measure, work, every)


def active_users(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    length: int = 15,
    step: int = 2,
) -> DataFrame:
    """Count distinct accounts per sliding window."""
    return _update(
        clicks.measure_active_users(_read_view_stream(files), lateness, length, step),
        work,
        every,
    )


def sessions(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    idle_seconds: int = 10,
) -> DataFrame:
    """Return all browsing sessions so far, each with an ``expired`` flag."""
    tracker = SessionTracker(work / "sessions", idle_seconds, lateness)
    run_stream(
        _read_view_stream(files).writeStream.foreachBatch(tracker.update),
        work / "progress",
        every,
    )
    return tracker.all_sessions()


def words(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    length: int = 10,
    step: int = 5,
) -> DataFrame:
    """Count the words in chat lines per sliding window."""
    counts = chat.windowed_word_counts(_read_line_stream(files), length, step, lateness)
    return _run_upsert(counts, ["window_start", "word"], work, every)


def word_totals(
    files: SharedPath,
    work: SharedPath,
    every: int | None = None,
    initial: str | None = None,
) -> DataFrame:
    """Return a running count per chat word, seeded with the Parquet totals in ``initial``."""
    initial_dir = SharedPath(work.spark, initial) if initial else work / "initial"
    if not initial:
        initial_dir.make_folder()
    return _run_upsert(
        chat.running_word_totals(_read_line_stream(files), initial_dir),
        ["word"],
        work,
        every,
    )


def happiest_words(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    *,
    data_dir: str,
    seconds: int = 5,
    places: int = 5,
) -> DataFrame:
    """Return each window's top chat words by sentiment, using ``word_scores`` in ``data_dir``."""
    scores = read_table(work.spark, data_dir, "word_scores")
    measure = chat.measure_happiest_words(
        _read_line_stream(files), lateness, scores, seconds, places
    )
    return _update(measure, work, every)


def grep(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    *,
    text: str,
    seconds: int = 10,
) -> DataFrame:
    """Count total chat lines and lines containing ``text`` per window.

    Each subfolder named after a file format is a separate source. The set of sources must not
    change between runs that share a ``work`` folder.
    """
    streams = [
        _read_line_stream(files / fmt.name, fmt)
        for fmt in FORMATS
        if (files / fmt.name).exists()
    ]
    if not streams:
        raise FileNotFoundError(
            f"{files.uri} has no subfolder named after a file format"
        )
    counts = chat.count_matching_lines(streams, text, seconds, lateness)
    return _run_upsert(counts, ["window_start"], work, every)


def known_users(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    *,
    data_dir: str,
) -> DataFrame:
    """Count views per second for each account in the ``accounts`` table in ``data_dir``."""
    accounts = read_table(work.spark, data_dir, "accounts")
    tracker = clicks.KnownUsers(
        _read_view_stream(files), accounts, work / "sightings", lateness
    )
    run_stream(tracker.writer, work / "progress", every)
    return tracker.read()


def unique_views(
    files: SharedPath, work: SharedPath, every: int | None = None
) -> DataFrame:
    """Deduplicate views, regardless of how late a duplicate arrives."""
    return _run_append(clicks.deduplicate_views(_read_view_stream(files)), work, every)


def minute_counts(
    files: SharedPath, work: SharedPath, lateness: int, every: int | None = None
) -> DataFrame:
    """Return the final view count for each closed one-minute window."""
    watermarked_views = watermarked(_read_view_stream(files), "view_ts", lateness)
    return _run_append(clicks.views_per_minute(watermarked_views), work, every)


def views_with_chat(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    seconds: int = 10,
    how: str = "full",
) -> DataFrame:
    """Join views in the ``views`` subfolder to subsequent lines in the ``chat`` subfolder.

    ``how`` is the join type, with views on the left. It must not change between runs that share
    a ``work`` folder.
    """
    lines = read_file_stream(files / "chat", TABLE_SCHEMAS["chat_lines"])
    join = ViewsWithChat(
        _read_view_stream(files / "views"), lines, work, lateness, seconds, how
    )
    run_stream(join.writer, work / "progress", every, idle_batches=True)
    return join.output.read()


def average_cost(
    files: SharedPath, work: SharedPath, every: int | None = None
) -> DataFrame:
    """Compute the average trip cost per zone and month from subfolders named after the fleets."""
    bronze = unify({fleet: _trips(files / fleet.name, fleet) for fleet in FLEETS})
    table = AverageCostTable(work / "table")
    run_stream(bronze.writeStream.foreachBatch(table.add), work / "progress", every)
    return table.read()


def zone_tips(
    files: SharedPath,
    work: SharedPath,
    every: int | None = None,
    aggregate: Aggregate = AVERAGE,
) -> DataFrame:
    """Apply a user-defined ``aggregate`` to yellow taxi tips per pickup zone."""
    keys = ["pulocationid"]
    tips = aggregate.running(_trips(files, YELLOW), keys, "tip_amount", "tips")
    return _run_upsert(tips, keys, work, every)


def vendor_tips(
    files: SharedPath,
    work: SharedPath,
    every: int | None = None,
    vendors: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Run Welch's t-test on two vendors' mean yellow taxi tips after each ``file_date`` month."""
    comparison = TipComparison(work / "tests", vendors)
    dated_trips = _trips(files, YELLOW).filter("file_date IS NOT NULL")
    run_stream(
        dated_trips.writeStream.foreachBatch(comparison.add), work / "progress", every
    )
    return comparison.log.read()


def centres(
    files: SharedPath,
    work: SharedPath,
    every: int | None = None,
    decay: float = 1.0,
    start: Sequence[Sequence[float]] = learning.DEFAULT_CENTRES,
) -> DataFrame:
    """Train streaming k-means and return each cluster's size, weight and centre per batch."""
    model = learning.StreamingKMeans(work / "model", np.array(start, float), decay)
    run_stream(
        _read_point_stream(files).writeStream.foreachBatch(model.learn),
        work / "progress",
        every,
    )
    return model.history()


def linear_model(
    files: SharedPath,
    work: SharedPath,
    every: int | None = None,
    steps: int = 50,
    rate: float = 0.1,
) -> DataFrame:
    """Train a linear model and return each batch's pre-update RMSE and post-update weights."""
    model = learning.StreamingLinearModel(work / "model", DIMENSIONS, steps, rate)
    points = _read_point_stream(files).filter(is_finite("response"))
    run_stream(points.writeStream.foreachBatch(model.learn), work / "progress", every)
    return model.history()


def classifier(
    files: SharedPath, work: SharedPath, every: int | None = None
) -> DataFrame:
    """Predict each point's label using a model trained only on earlier batches."""
    model = learning.StreamingClassifier(work / "model", DIMENSIONS)
    run_stream(
        _read_point_stream(files).writeStream.foreachBatch(model.learn),
        work / "progress",
        every,
    )
    return model.log.read()


# MONITORS emit results as soon as an event arrives; WAITING_MONITORS wait for the watermark.
MONITORS: dict[str, Callable[..., DataFrame]] = {
    monitor.__name__: monitor
    for monitor in (
        page_counts,
        error_rates,
        active_users,
        sessions,
        words,
        unique_views,
    )
}
WAITING_MONITORS: dict[str, Callable[..., DataFrame]] = {
    "minute_counts": minute_counts,
    "views_with_chat": views_with_chat,
    "retries": follow_retries,
}
# LOOKUP_MONITORS require an extra argument (data_dir or text); RUNNING_MONITORS aggregate across
# all batches without a watermark.
LOOKUP_MONITORS: dict[str, Callable[..., DataFrame]] = {
    monitor.__name__: monitor for monitor in (happiest_words, grep, known_users)
}
RUNNING_MONITORS: dict[str, Callable[..., DataFrame]] = {
    "word_totals": word_totals,
    "average_cost": average_cost,
    "zone_tips": zone_tips,
    "vendor_tips": vendor_tips,
    "centres": centres,
    "linear_model": linear_model,
    "classifier": classifier,
}
