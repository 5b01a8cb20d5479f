"""Inner and outer stream-stream interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.numeric import floor_to_multiple
from martkit.operators.bags import pre_aggregate_duplicates
from martkit.operators.ranking import explode_copies
from martkit.storage import SharedPath, materialize
from martkit.streaming.event_time import EndSignal, restore_event_time
from martkit.streaming.sinks import BatchLog

JOIN_TYPES = ("inner", "left", "right", "full")


def join_by_time_bucket(
    views: DataFrame, lines: DataFrame, seconds: int, how: str = "full"
) -> DataFrame:
    """Join watermarked views to the same account's chat lines sent within the next ``seconds``.

    A stream-stream join compares each new row with all buffered rows for its key, which is
    quadratic for a hot key. The join key therefore includes a time bucket, and each line is
    replicated to its own bucket and the previous one. ``views`` must come from
    `pre_aggregate_duplicates`. Pass each materialized batch through `finalize_join`.

    ``how`` is one of `JOIN_TYPES`: a left join keeps unmatched views, a right join unmatched lines.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(JOIN_TYPES)}")

    def to_time_bucket(time_col: str) -> Column:
        return floor_to_multiple(F.unix_seconds(time_col), seconds)

    left = views.withColumn("view_slot", to_time_bucket("view_ts"))
    right = lines.select(
        F.col("account_id").alias("writer_id"),
        "line_id",
        "sent_ts",
        F.explode(
            F.array(to_time_bucket("sent_ts"), to_time_bucket("sent_ts") - seconds)
        ).alias("line_slot"),
    )
    join_condition = F.expr(
        f"""account_id = writer_id AND view_slot = line_slot
            AND sent_ts >= view_ts AND sent_ts <= view_ts + interval {seconds} seconds"""
    )
    return left.join(right, join_condition, how).select(
        F.coalesce("account_id", "writer_id").alias("account_id"),
        "view_id",
        restore_event_time("view_ts"),
        "line_id",
        restore_event_time("sent_ts"),
        "copies",
    )


def finalize_join(joined: DataFrame) -> DataFrame:
    """Expand pre-aggregated duplicate views and resolve which chat lines are unmatched.

    A line is unmatched only if neither of its two replicas matched. Both replicas always expire
    in the same batch.
    """
    view_rows = explode_copies(joined.filter("view_ts IS NOT NULL"), joined).drop(
        "copies", "copy"
    )
    unmatched_counts = (
        joined.filter("view_ts IS NULL").groupBy(view_rows.columns).count()
    )
    return view_rows.union(unmatched_counts.filter("count = 2").drop("count"))


class ViewsWithChat:
    """Joins the view and chat streams, writing results to the ``output`` log under ``work``.

    Each batch goes through `finalize_join` before it is committed, so every output row is final.
    """

    def __init__(
        self,
        views: DataFrame,
        lines: DataFrame,
        work: SharedPath,
        lateness: int,
        seconds: int,
        how: str = "full",
    ) -> None:
        self.end = EndSignal(work / "control")
        has_account = "account_id IS NOT NULL"
        account_views = pre_aggregate_duplicates(
            views.select("view_ts", "account_id", "view_id").filter(has_account)
        )
        account_lines = lines.select("line_id", "sent_ts", "account_id").filter(
            has_account
        )
        joined = join_by_time_bucket(
            self.end.watermarked(account_views, "view_ts", lateness),
            self.end.watermarked(account_lines, "sent_ts", lateness),
            seconds,
            how,
        )
        self.output = BatchLog(work / "joined", joined.drop("copies").schema)
        self.writer = joined.writeStream.foreachBatch(self._commit)

    def _commit(self, joined: DataFrame, batch_id: int) -> None:
        materialized = materialize(joined)
        self.output.append(finalize_join(materialized.frame), batch_id)
        materialized.release()
