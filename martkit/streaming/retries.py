"""Failed page views in a clickstream, and the successful retries that follow them."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.numeric import floor_to_multiple
from martkit.operators.bags import pre_aggregate_duplicates
from martkit.session import temporary_settings
from martkit.sources.tables import TABLE_SCHEMAS
from martkit.storage import SharedPath, materialize
from martkit.streaming.clicks import HTTP_OK
from martkit.streaming.event_time import EndSignal, restore_event_time
from martkit.streaming.feeds import run_stream, read_file_stream
from martkit.streaming.sinks import BatchLog

UnmatchedSide = Literal["failures", "successes"]
# The outer join type that preserves each side's unmatched rows.
_JOIN_TYPES = {"failures": "left", "successes": "right"}
# RocksDB would preallocate 4 MB per state store, however small, and each partition has six here.
_NO_PREALLOCATION_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


def join_retries(views: DataFrame, seconds: int, unmatched: UnmatchedSide) -> DataFrame:
    """Join watermarked failures to successes with the same account and URL within ``seconds``.

    The join key includes a time bucket to avoid comparing all pairs of a hot account's rows.
    Each replica adds a state row, so the failures, as the smaller side, are replicated to the next
    bucket. When keeping unmatched failures, pass each materialized batch through `finalize_join`.
    """
    bucket_seconds = max(seconds, 1)
    start = floor_to_multiple(F.unix_seconds("view_ts"), bucket_seconds)
    # Timestamp buckets make Spark reject older state, whose numeric buckets have no replicas.
    bucket = F.timestamp_seconds(start)
    next_bucket = F.timestamp_seconds(start + bucket_seconds)

    failures = views.filter(F.col("status_code") != HTTP_OK)
    failures = failures.withColumn("slot", F.explode(F.array(bucket, next_bucket)))
    successes = views.filter(F.col("status_code") == HTTP_OK)
    successes = successes.withColumn("slot", bucket).selectExpr(
        "view_id AS retry_id",
        "account_id AS retry_account",
        "url AS retry_url",
        "view_ts AS retry_ts",
        "slot AS retry_slot",
    )
    join_condition = F.expr(
        f"""account_id = retry_account AND url = retry_url AND slot = retry_slot
            AND retry_ts >= view_ts AND retry_ts <= view_ts + interval {seconds} seconds"""
    )
    return failures.join(successes, join_condition, _JOIN_TYPES[unmatched]).select(
        "view_id",
        F.coalesce("account_id", "retry_account").alias("account_id"),
        F.coalesce("url", "retry_url").alias("url"),
        restore_event_time("view_ts"),
        "status_code",
        "retry_id",
        restore_event_time("retry_ts"),
    )


def finalize_join(joined: DataFrame) -> DataFrame:
    """Return the matched pairs, plus one row for each failure with no match in either bucket.

    A failure is unmatched only if both its replicas are; they always expire in the same batch.
    """
    unmatched = joined.filter("retry_ts IS NULL").groupBy(joined.columns).count()
    return joined.filter("retry_ts IS NOT NULL").union(
        unmatched.filter("count = 2").drop("count")
    )


def follow_retries(
    files: SharedPath,
    work: SharedPath,
    lateness: int,
    every: int | None = None,
    seconds: int = 10,
    unmatched: UnmatchedSide = "failures",
    ended: bool = False,
) -> DataFrame:
    """Run the retry join on the views that land in ``files``, and return all rows emitted so far.

    Output and checkpoints are stored in ``work``; ``every`` is the trigger for `run_stream`. Views
    are deduplicated, and those with nulls are dropped. An unmatched row is emitted once views up to
    ``lateness`` seconds late can no longer match it, or once the stream has permanently ``ended``.
    """
    end_signal = EndSignal(work / "control")
    columns = ("view_id", "account_id", "url", "view_ts", "status_code")
    valid_views = (
        read_file_stream(files, TABLE_SCHEMAS["page_views"]).select(*columns).dropna()
    )
    watermarked = end_signal.watermarked(
        pre_aggregate_duplicates(valid_views).drop("copies"), "view_ts", lateness
    )
    joined = join_retries(
        watermarked.dropDuplicates(["view_id", "view_ts"]), seconds, unmatched
    )
    output = BatchLog(work / "retries", joined.schema)

    def append_finalized(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch_df)
        output.append(finalize_join(materialized.frame), batch_id)
        materialized.release()

    if ended:
        end_signal.announce()
    append_batch = append_finalized if unmatched == "failures" else output.append
    writer = joined.writeStream.foreachBatch(append_batch)
    with temporary_settings(work.spark, _NO_PREALLOCATION_SETTINGS):
        run_stream(writer, work / "progress", every, idle_batches=True)
    return output.read()
