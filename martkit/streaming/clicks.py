"""Clickstream metrics. All durations are in seconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.bags import union_with_label, pre_aggregate_duplicates
from martkit.reporting import log_metrics
from martkit.sources.delivery import ParquetWriter
from martkit.storage import SharedPath
from martkit.streaming.event_time import (
    EndSignal,
    validate_window_step,
    explode_windows,
    pane,
    restore_event_time,
    watermarked,
    window,
)
from martkit.streaming.sinks import BatchLog, get_latest_versions
from martkit.streaming.windowed import WindowedMeasure

HTTP_OK = 200
# Maps each page count window length to its slide interval.
PAGE_WINDOWS = {1: 1, 10: 2}

_WINDOWS_PER_SPAN = 32


def pane_counts(
    views: DataFrame,
    group_cols: Sequence[str],
    durations: Sequence[int],
    lateness: int | None = None,
) -> DataFrame:
    """Count views per ``pane_start`` and group, as the state for windows of ``durations``."""
    return (
        watermarked(views, "view_ts", lateness)
        .groupBy(pane("view_ts", *durations), *group_cols)
        .agg(F.count("*").alias("views"))
        .select(restore_event_time("window.start", "pane_start"), *group_cols, "views")
    )


def page_counts(panes: DataFrame, windows: Mapping[int, int]) -> DataFrame:
    """Roll up per-URL `pane_counts` into views per URL and window, for each window length."""
    panes_by_length = {
        length: explode_windows(panes, length, step) for length, step in windows.items()
    }
    return (
        union_with_label(panes_by_length, "window_seconds")
        .groupBy("window_seconds", "window_start", "url")
        .agg(F.sum("views").alias("views"))
    )


def measure_page_counts(
    views: DataFrame, lateness: int, windows: Mapping[int, int]
) -> WindowedMeasure:
    panes = pane_counts(views, ["url"], [*windows, *windows.values()], lateness)
    finalize = partial(page_counts, windows=windows)
    return WindowedMeasure(
        panes, ["pane_start", "url"], finalize, max(windows), lateness
    )


def error_rates(panes: DataFrame, length: int, step: int, alarm: float) -> DataFrame:
    """Compute the error rate per window and zip code. A null status counts as an error.

    ``panes`` is the output of `pane_counts` grouped by zip code and status code.
    """
    status = F.col("status_code")
    is_error = ~status.eqNullSafe(HTTP_OK)
    view_count = F.sum("n")
    error_count = F.sum(F.when(is_error, F.col("n")).otherwise(0))
    return (
        explode_windows(panes, length, step)
        .groupBy("window_start", "zip_code", status)
        .agg(F.sum("views").alias("n"))
        .groupBy("window_start", "zip_code")
        .agg(
            view_count.alias("views"),
            error_count.alias("errors"),
            (error_count / view_count).alias("error_rate"),
            (error_count / view_count > alarm).alias("flagged"),
            F.sort_array(F.collect_list(F.when(is_error, status))).alias("error_codes"),
        )
    )


def measure_error_rates(
    views: DataFrame, lateness: int, length: int, step: int, alarm: float
) -> WindowedMeasure:
    group_cols = ["zip_code", "status_code"]
    panes = pane_counts(views, group_cols, [length, step], lateness)
    finalize = partial(error_rates, length=length, step=step, alarm=alarm)
    return WindowedMeasure(
        panes, ["pane_start", *group_cols], finalize, length, lateness
    )


def activity_bitmaps(
    views: DataFrame, length: int, step: int, lateness: int | None = None
) -> DataFrame:
    """Build a bitmap of ``active`` windows per account and span of consecutive windows.

    State is one integer per account and span, distributed across all tasks, rather than one set
    of accounts per window.
    """
    validate_window_step(length, step)
    span_seconds = _WINDOWS_PER_SPAN * step
    offset_seconds = "(unix_seconds(view_ts) - unix_seconds(window.start))"
    start_bit = f"greatest(floor(({offset_seconds} - {length}) / {step}) + 1, 0)"
    stop_bit = f"least({offset_seconds} div {step} + 1, {_WINDOWS_PER_SPAN})"
    return (
        watermarked(views, "view_ts", lateness)
        .filter("account_id IS NOT NULL")
        .select(
            window("view_ts", span_seconds + length, span_seconds),
            "account_id",
            "view_ts",
        )
        .withColumn(
            "bits", F.expr(f"shiftleft(1L, {stop_bit}) - shiftleft(1L, {start_bit})")
        )
        .groupBy("window", "account_id")
        .agg(F.bit_or("bits").alias("active"))
        .select(
            restore_event_time("window.start", "span_start"), "account_id", "active"
        )
    )


def active_users(spans: DataFrame, step: int) -> DataFrame:
    """Return the exact distinct account count per window from a table of `activity_bitmaps`."""
    counts_sql = ", ".join(
        f"sum(getbit(active, {bit}))" for bit in range(_WINDOWS_PER_SPAN)
    )
    window_start = F.expr(f"span_start + bit * interval {step} seconds").alias(
        "window_start"
    )
    return (
        spans.groupBy("span_start")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .select("span_start", F.posexplode("counts").alias("bit", "active_users"))
        .filter("active_users > 0")
        .select(window_start, "active_users")
    )


def measure_active_users(
    views: DataFrame, lateness: int, length: int, step: int
) -> WindowedMeasure:
    spans = activity_bitmaps(views, length, step, lateness)
    finalize = partial(active_users, step=step)
    span_length = _WINDOWS_PER_SPAN * step + length
    return WindowedMeasure(
        spans, ["span_start", "account_id"], finalize, span_length, lateness
    )


def sightings(
    views: DataFrame, accounts: DataFrame, lateness: int | None = None
) -> DataFrame:
    """Count views per second for known ``accounts``, aggregating first to avoid join skew."""
    return (
        watermarked(views, "view_ts", lateness)
        .groupBy(window("view_ts", 1), "account_id")
        .agg(F.count("*").alias("views"))
        .join(accounts, "account_id")
        .select(
            restore_event_time("window.start", "seen_at"),
            "account_id",
            "handle",
            "views",
        )
    )


class KnownUsers:
    """Writes per-second account view counts (`sightings`) to ``folder`` using a foreach sink."""

    def __init__(
        self, views: DataFrame, accounts: DataFrame, folder: SharedPath, lateness: int
    ) -> None:
        counts = sightings(views, accounts, lateness)
        # timestamp_ntz values reach the writer unchanged, regardless of its host's time zone.
        counts = counts.withColumn("seen_at", F.col("seen_at").cast("timestamp_ntz"))
        self._spark = folder.spark
        self._rows = ParquetWriter(folder, counts.schema)
        self.writer = counts.writeStream.outputMode("update").foreach(self._rows)

    def read(self) -> DataFrame:
        latest = get_latest_versions(
            self._rows.read(self._spark), ["seen_at", "account_id"], "epoch"
        )
        return latest.drop("epoch").withColumn(
            "seen_at", F.col("seen_at").cast("timestamp")
        )


def deduplicate_views(views: DataFrame) -> DataFrame:
    """Deduplicate views by ``view_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in state.
    """
    return pre_aggregate_duplicates(views).drop("copies").dropDuplicates(["view_id"])


def views_per_minute(watermarked_views: DataFrame) -> DataFrame:
    """Count views per ``minute_start``. The input must come from `watermarked`."""
    counts = watermarked_views.groupBy(window("view_ts", 60)).agg(
        F.count("*").alias("views")
    )
    return counts.select(restore_event_time("window.start", "minute_start"), "views")


class MinuteCounts:
    """Appends `views_per_minute` to ``output`` as each window closes, or on the ``end`` signal."""

    def __init__(self, views: DataFrame, work: SharedPath, lateness: int) -> None:
        self.end = EndSignal(work / "control")
        watermarked_views = self.end.watermarked(
            views.select("view_ts"), "view_ts", lateness
        )
        counts = views_per_minute(watermarked_views)
        self.output = BatchLog(work / "minutes", counts.schema)
        self.writer = counts.writeStream.outputMode("append").foreachBatch(
            self.output.append
        )

    def report_dropped(self, views: DataFrame) -> None:
        """Log how many views were dropped as late, given all ``views`` of a finished stream."""
        input_count = views.filter("view_ts IS NOT NULL").count()
        aggregated_count = self.output.read().agg(F.sum("views")).first()[0] or 0
        log_metrics(
            "late views", arrived=input_count, dropped=input_count - aggregated_count
        )
