"""Tests for idempotent sinks, state recovery after restarts and model update rules."""

import pytest
from pyspark.errors import StreamingQueryException

from martkit.streaming.chat import BatchWordCounts
from martkit.streaming.event_time import window
from martkit.streaming.feeds import run_stream
from martkit.streaming.sessions import SessionTracker
from martkit.streaming.sinks import BatchLog, UpsertTable
from martkit.streaming.trips import AverageCostTable
from tests.compare import assert_rows_equal


def test_window_rejects_step_greater_than_length():
    with pytest.raises(ValueError):
        window("sent_ts", length=5, step=10)


def test_upserts_across_snapshots_restarts_and_replays(spark, folder):
    batches = [[(None, 1), ("a", 1)], [("b", 1)], [("a", 2)], [], [(None, 5)]]
    for batch_id, rows in enumerate(batches):
        updates_df = spark.createDataFrame(rows, "key string, value int")
        table = UpsertTable(folder, updates_df.schema, ["key"], batches_per_snapshot=2)
        table.upsert(updates_df, batch_id)
    table.upsert(spark.createDataFrame([("a", 1)], updates_df.schema), 0)
    assert_rows_equal(table.read(), [(None, 5), ("a", 2), ("b", 1)])


def test_upsert_removes_only_stale_batches_from_current_run(spark, folder):
    def make_batch(batch_id):
        return spark.sql(f"SELECT {min(batch_id, 2)} AS key, {batch_id} AS value")

    def open_table():
        return UpsertTable(
            folder, make_batch(0).schema, ["key"], batches_per_snapshot=2
        )

    open_table().upsert(make_batch(0), 0)
    table = open_table()
    for batch_id in range(1, 7):
        previous_df = table.read()
        table.upsert(make_batch(batch_id), batch_id)
    assert [commit.batch_id for commit in open_table().log.commits] == [0, 4, 5, 6]
    assert len(folder.glob("rows-*")) == 4
    assert_rows_equal(previous_df, [(0, 0), (1, 1), (2, 5)])
    assert_rows_equal(open_table().read(), [(0, 0), (1, 1), (2, 6)])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_batch_is_written_exactly_once_after_crash(spark, folder, committed):
    (folder / "in/first").write_text("x\ny\nx")
    deduplicated_df = spark.readStream.text((folder / "in").uri).dropDuplicates()

    def write_and_crash(batch_df, batch_id):
        log = BatchLog(folder / "out", batch_df.schema)
        staged_batch = log.write(batch_df)
        if committed:
            log.commit(batch_id, staged_batch)
        raise OSError("crashed")

    with pytest.raises(StreamingQueryException, match="crashed"):
        run_stream(
            deduplicated_df.writeStream.foreachBatch(write_and_crash),
            folder / "progress",
        )
    sink = BatchLog(folder / "out", deduplicated_df.schema)
    run_stream(
        deduplicated_df.writeStream.foreachBatch(sink.append), folder / "progress"
    )
    (folder / "in/second").write_text("y\nz")
    run_stream(
        deduplicated_df.writeStream.foreachBatch(sink.append), folder / "progress"
    )
    assert_rows_equal(sink.read(), [("x",), ("y",), ("z",)])


def test_dropped_words_are_counted_once_per_batch(spark, folder):
    lines_df = spark.createDataFrame([("a b A",), (None,)], "line string")
    for batch_id in (0, 0, 1):
        BatchWordCounts(folder).add(lines_df, batch_id)
    assert_rows_equal(BatchWordCounts(folder).totals(), [(None, 4), ("A", 2)])


def test_average_cost_rewrites_only_changed_groups(spark, folder):
    schema = "pickup_location_id long, pickup_year int, pickup_month int, total_amount double"
    table = AverageCostTable(folder)
    table.add(
        spark.createDataFrame([(None, 2021, 1, 10.0), (7, 2021, 1, None)], schema), 0
    )
    for _ in range(2):
        table.add(spark.createDataFrame([(None, 2021, 1, 20.0)], schema), 1)
    assert_rows_equal(table.read(), [(None, 2021, 1, 2, 15.0), (7, 2021, 1, 1, None)])
    assert table.parts.log.read().count() == 3


def test_late_event_merges_sessions_and_old_sessions_expire(spark, folder):
    for batch_id, seconds in enumerate([[0, 20], [10], [500], [505]]):
        views_df = spark.createDataFrame([(s,) for s in seconds], "s long")
        tracker = SessionTracker(folder, idle_seconds=10, lateness=30)
        tracker.update(
            views_df.selectExpr("1L account_id", "timestamp_seconds(s) view_ts"),
            batch_id,
        )
    metric_columns = ["duration_ms", "num_events"]
    assert_rows_equal(tracker.expired_sessions().select(metric_columns), [(20_000, 3)])
    assert_rows_equal(tracker.open_sessions().select(metric_columns), [(5000, 2)])
    tracker.end()
    assert tracker.open_sessions().isEmpty() and tracker.expired_sessions().count() == 2
