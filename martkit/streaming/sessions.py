"""Clickstream sessionization.

Spark's session windows can't emit updates for open sessions, and a stateful Python function
would process all of a hot account's views in one task. Instead, open sessions are stored in a
table, and each batch is merged into its accounts' sessions with an aggregation and a window
function. The window holds at most one row per idle-timeout interval, regardless of view count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import MICROS_PER_SECOND, floor_to_multiple
from martkit.operators.bags import stack
from martkit.operators.blocks import cached
from martkit.storage import SharedPath
from martkit.streaming.sinks import BatchLog

_SESSION_UPDATES_SCHEMA = """account_id bigint, session_start timestamp, session_end timestamp,
    duration_ms bigint, num_events bigint, changed boolean, expired boolean"""


class SessionTracker:
    """A sink that emits the open sessions after each batch, and a final row when one expires.

    A session expires once views up to ``lateness`` seconds late can no longer extend it. A view
    that arrives even later starts a new session instead of being dropped.
    """

    def __init__(self, folder: SharedPath, idle_seconds: int, lateness: int) -> None:
        self.log = BatchLog(folder, _SESSION_UPDATES_SCHEMA)
        self._gap = idle_seconds * MICROS_PER_SECOND
        self._lateness = lateness * MICROS_PER_SECOND

    def update(self, views: DataFrame, batch_id: int) -> None:
        if self.log.state.get("ended"):
            raise RuntimeError("the stream has been ended")
        if self.log.has(batch_id):
            return
        existing = self.open_sessions().withColumn("changed", F.lit(False))
        end = F.unix_micros("session_end")
        max_event_time = self.log.state.get("newest")
        is_expired = (
            F.lit(False)
            if max_event_time is None
            else end + self._gap < max_event_time - self._lateness
        )
        with cached(self._bursts(views)) as partial_sessions:
            batch_accounts = partial_sessions.select("account_id").distinct()
            merged = self._merge(
                stack(
                    [
                        existing.join(batch_accounts, "account_id", "semi"),
                        partial_sessions,
                    ]
                )
            )
            sessions = stack(
                [merged, existing.join(batch_accounts, "account_id", "anti")]
            )
            staged = self.log.write(sessions.withColumn("expired", is_expired))
        self.log.commit(batch_id, staged, **staged.measure(newest=F.max(end)))

    def end(self) -> None:
        """Expire all open sessions at the end of the stream."""
        if self.log.commits:
            closed = self.open_sessions().withColumns({"expired": F.lit(True)})
            self.log.append(closed, self.log.commits[-1].batch_id + 1, ended=True)

    def open_sessions(self) -> DataFrame:
        return self.log.read(self.log.commits[-1:]).filter("NOT expired")

    def expired_sessions(self) -> DataFrame:
        return self.log.read().filter("expired").drop("changed", "expired")

    def all_sessions(self) -> DataFrame:
        """Return both expired and open sessions, distinguished by the ``expired`` column."""
        return (
            self.log.read()
            .filter("expired")
            .union(self.open_sessions())
            .drop("changed")
        )

    def _bursts(self, views: DataFrame) -> DataFrame:
        """Pre-aggregate each account's views by idle-timeout bucket, as these share a session."""
        time_bucket = floor_to_multiple(F.unix_micros("view_ts"), self._gap).alias(
            "stretch"
        )
        return (
            views.filter("account_id IS NOT NULL AND view_ts IS NOT NULL")
            .groupBy("account_id", time_bucket)
            .agg(
                F.min("view_ts").alias("session_start"),
                F.max("view_ts").alias("session_end"),
                F.count("*").alias("num_events"),
                F.lit(True).alias("changed"),
            )
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge each account's intervals that are at most the idle timeout apart."""
        account_window = Window.partitionBy("account_id").orderBy("start")
        preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_micros = F.col("start") - F.unix_micros(
            F.max("session_end").over(preceding_window)
        )
        duration_expr = "(unix_micros(max(session_end)) - min(start)) div 1000"
        return (
            intervals.withColumn("start", F.unix_micros("session_start"))
            .withColumn("after_pause", idle_micros > self._gap)
            .withColumn("session", F.count_if("after_pause").over(account_window))
            .groupBy("account_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.expr(duration_expr).alias("duration_ms"),
                F.sum("num_events").alias("num_events"),
                F.bool_or("changed").alias("changed"),
            )
            .drop("session")
        )
