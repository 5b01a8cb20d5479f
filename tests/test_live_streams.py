"""Tests for file streams that receive new input between runs. All rows are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martkit.sources.catalog import CatalogSchema
from martkit.sources.fleets import FLEETS, GREEN, YELLOW
from martkit.sources.tables import TABLE_SCHEMAS
from martkit.streaming import clicks, monitors
from martkit.streaming.event_time import watermarked
from martkit.streaming.feeds import run_stream, running, read_file_stream
from martkit.streaming.live_gold import LiveGold
from martkit.streaming.retries import follow_retries, join_retries
from martkit.streaming.sinks import BatchLog
from tests.compare import assert_rows_equal
from tests.tables import at, write_tables

START = at("2021-06-15 18:00:00")


def write_page_views(folder, batch_id, *views):
    """Write page views for one account and URL from (id, offset in seconds, status) tuples."""
    rows = [
        (i, START + timedelta(seconds=s), START, "/", status, 1, 42)
        for i, s, status in views
    ]
    write_tables(Path(folder.uri, str(batch_id)), page_views=rows)


def test_gold_defers_incomplete_month_and_emits_only_changed_rows(spark, folder):
    folders = {fleet: folder / fleet.name for fleet in FLEETS}
    schema = CatalogSchema.new(spark, "live")

    def write_trip(fleet, month, pickup_month, miles):
        trip = {fleet.pickup: at(f"2021-0{pickup_month}-09"), "trip_distance": miles}
        name = f"{fleet.name}_tripdata_2021-0{month}.parquet"
        write_tables(Path(folders[fleet].uri, name), **{fleet.table: [trip]})

    def run():
        gold = LiveGold(folder / "work", schema, changes_only=True)
        gold.follow(folders, every=None)
        return gold

    for fleet, month in ((YELLOW, 1), (GREEN, 1), (YELLOW, 2)):
        write_trip(fleet, month, pickup_month=1, miles=9.0 / month)
    assert run().complete_through == date(2021, 1, 1)
    assert_rows_equal(
        schema.read("trips_per_month"), [(2021, 1, "yellow", 1), (2021, 1, "green", 1)]
    )
    assert len(run().emitted.commits) == 1

    write_trip(GREEN, 2, pickup_month=1, miles=20.0)
    emitted = run().emitted
    assert_rows_equal(
        emitted.read(emitted.commits[-1:]).select("gold_table", "taxi_type", "measure"),
        [
            ("trips_per_month", "yellow", 2.0),
            ("trips_per_month", "green", 2.0),
            ("monthly_longest_trip", "green", 20.0),
        ],
    )


@pytest.mark.parametrize(
    ("unmatched", "alone"), [("failures", (2, None)), ("successes", (None, 4))]
)
def test_unmatched_view_is_emitted_only_after_watermark_passes(
    folder, unmatched, alone
):
    def run():
        emitted = follow_retries(
            folder / "in", folder / "work", lateness=30, unmatched=unmatched
        )
        return emitted.select("view_id", "retry_id")

    write_page_views(folder / "in", 0, (1, 5, 500), (2, 20, 404))
    assert_rows_equal(run(), [])
    write_page_views(
        folder / "in", 1, (1, 5, 500), (3, 15, 200), (4, 31, 200), (5, 900, 200)
    )
    assert_rows_equal(run(), [(1, 3), alone])


@pytest.mark.parametrize("unmatched", ["failures", "successes"])
def test_retry_join_stores_each_success_in_state_once(folder, unmatched):
    write_page_views(
        folder / "in", 0, (0, 0, 500), *((i, i, 200) for i in range(1, 41))
    )
    views = watermarked(
        read_file_stream(folder / "in", TABLE_SCHEMAS["page_views"]), "view_ts", 60
    )
    writer = join_retries(views, 10, unmatched).writeStream.format("noop")
    with running(writer, folder / "progress") as query:
        query.processAllAvailable()
        assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 40 + 2


@pytest.mark.parametrize(
    ("unmatched", "alone"),
    [("failures", [(4, None), (5, None)]), ("successes", [(None, 15)])],
)
def test_retries_match_across_time_buckets_with_duplicates_and_nulls(
    folder, unmatched, alone
):
    input_dir = folder / "in"
    # Failure 1 is retried in its own time bucket, 2 in the next, 3 in both; 4 and 5 have no match.
    failures = [(1, 1, 500), (2, 105, 500), (3, 205, 404), (4, 305, 500), (5, 305, 500)]
    retries = [(12, 115, 200), (13, 209, 200), (14, 210, 200), (15, 315.000001, 200)]
    write_page_views(input_dir, 0, *failures, *failures, (11, 1, 200))
    follow_retries(input_dir, folder / "work", lateness=999, unmatched=unmatched)
    # Deduplication keeps the first record for each view, even if a later one has another status.
    write_page_views(
        input_dir, 1, *failures, *retries, *retries, (4, 305, 200), (11, 1, 500)
    )
    view = {
        "view_id": 6,
        "view_ts": START,
        "url": "/",
        "status_code": 500,
        "account_id": 42,
    }
    write_batch_tables(
        input_dir, 2, page_views=[view | {column: None} for column in view]
    )
    emitted = follow_retries(
        input_dir, folder / "work", lateness=999, unmatched=unmatched, ended=True
    )
    assert_rows_equal(
        emitted.select("view_id", "retry_id"),
        [(1, 11), (2, 12), (3, 13), (3, 14), *alone],
    )


def test_retry_state_store_uses_little_disk_for_small_input(spark, folder, monkeypatch):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    existing = set(local_dir.iterdir())
    original_append = BatchLog.append
    disk_usage = []

    def append_and_measure(*args):
        original_append(*args)
        files = (
            file
            for path in set(local_dir.iterdir()) - existing
            for file in path.rglob("MANIFEST-*")
        )
        disk_usage.append(sum(512 * file.stat().st_blocks for file in files))

    monkeypatch.setattr(BatchLog, "append", append_and_measure)
    write_page_views(folder / "in", 0, (1, 5, 500), (2, 7, 200))
    follow_retries(folder / "in", folder / "work", lateness=30)
    assert 0 < max(disk_usage) < 2**20


def test_batch_does_not_rewrite_closed_windows(folder):
    for batch_id in range(3):
        write_page_views(
            folder / "in", batch_id, (batch_id, 1000 * batch_id, clicks.HTTP_OK)
        )
        counts = monitors.page_counts(folder / "in", folder / "work", lateness=60)
        assert (
            counts.agg(F.count("*"), F.sum("views")).first()
            == (5 * (batch_id + 1),) * 2
        )
    batch_log = BatchLog(folder / "work/results", counts.schema)
    assert batch_log.read(batch_log.commits[-1:]).count() == 10


def test_monitors_emit_results_finalized_by_watermark(folder):
    write_page_views(folder / "in/views", 0, (1, 5, 200), (2, 50, 200), (3, 900, 200))
    lines = [
        (i, START + timedelta(seconds=s), 42, "hi")
        for i, s in ((7, 12), (8, 30), (9, 990))
    ]
    write_tables(Path(folder.uri, "in/chat"), chat_lines=lines)
    assert_rows_equal(
        monitors.minute_counts(folder / "in/views", folder / "minutes", 60),
        [(START, 2)],
    )
    joined = monitors.views_with_chat(folder / "in", folder / "joined", 60)
    assert_rows_equal(
        joined.select("view_id", "line_id"), [(1, 7), (2, None), (None, 8)]
    )


def test_processing_time_trigger_picks_up_new_files(spark, folder):
    def write_next_file(batch_df, batch_id):
        if batch_id:
            raise InterruptedError(f"batch {batch_id} holds {batch_df.first().value}")
        (folder / "in/second").write_text("more")

    (folder / "in/first").write_text("some")
    writer = spark.readStream.text((folder / "in").uri).writeStream.foreachBatch(
        write_next_file
    )
    with pytest.raises(StreamingQueryException, match="batch 1 holds more"):
        run_stream(writer, folder / "progress", every=1)


def write_batch_tables(folder, batch_id, **tables):
    return write_tables(Path(folder.uri, str(batch_id)), **tables)


def test_word_monitors_resume_from_checkpoint(spark, folder):
    input_dir = folder / "in/parquet"
    initial_path = (folder / "initial").uri
    spark.sql("SELECT 'sun' AS word, 10L AS occurrences").write.parquet(initial_path)
    scores = [{"word": "sun", "score": 2}, {"word": "fun", "score": 3}]
    data_dir = write_batch_tables(folder, "tables", word_scores=scores)
    for batch_id, line in enumerate(["sun fun", "sun rain"]):
        write_batch_tables(
            input_dir, batch_id, chat_lines=[(batch_id, START, 42, line)]
        )
        totals = monitors.word_totals(
            input_dir, folder / "totals", initial=initial_path
        )
        happiest = monitors.happiest_words(
            input_dir, folder / "happiest", 60, data_dir=data_dir
        )
        matches = monitors.grep(folder / "in", folder / "grep", 60, text="rain")
    assert_rows_equal(totals, [("sun", 12), ("fun", 1), ("rain", 1)])
    assert_rows_equal(happiest, [(START, 1, "sun", 4, 2), (START, 2, "fun", 3, 2)])
    assert_rows_equal(matches, [(START, 2, 1)])


def test_known_users_are_counted_across_runs(folder):
    data_dir = write_batch_tables(
        folder, "tables", accounts=[{"account_id": 42, "handle": "someone"}]
    )
    for batch_id in range(2):
        write_page_views(folder / "in", batch_id, (batch_id, 0, 200))
        view_counts = monitors.known_users(
            folder / "in", folder / "work", 60, data_dir=data_dir
        )
    assert_rows_equal(view_counts, [(START, 42, "someone", 2)])


def test_trip_monitors_resume_from_checkpoint(folder):
    input_dir = folder / "in/yellow"
    months = [date(2021, 6, 1), date(2021, 7, 1)]
    (folder / "in/green").make_folder()
    for vendor, month in enumerate(months, 1):
        trip = {
            YELLOW.pickup: START,
            "file_date": month,
            "vendorid": vendor,
            "pulocationid": 7,
        }
        amounts = {"tip_amount": 2.0 * vendor, "total_amount": 10.0 * vendor}
        write_batch_tables(input_dir, vendor, yellow_trips=[trip | amounts])
        costs = monitors.average_cost(folder / "in", folder / "costs")
        tips = monitors.zone_tips(input_dir, folder / "tips")
        stats = monitors.vendor_tips(input_dir, folder / "tests")
    assert_rows_equal(costs, [(7, 2021, 6, 2, 15.0)])
    assert_rows_equal(tips.select("pulocationid", "tips"), [(7, 3.0)])
    assert_rows_equal(
        stats.select("file_date", "n_a", "n_b"), [(months[0], 1, 0), (months[1], 1, 1)]
    )


def test_models_resume_from_checkpoint(folder):
    input_dir = folder / "in"
    for batch_id in range(2):
        point = {
            "point_id": batch_id,
            "batch_no": batch_id,
            "response": 1.0,
            "binary_label": 1,
        }
        write_batch_tables(
            input_dir,
            batch_id,
            labeled_points=[point | {"features": [1.0] * 10}, point],
        )
        centres = monitors.centres(input_dir, folder / "centres")
        linear = monitors.linear_model(input_dir, folder / "linear")
        predictions = monitors.classifier(input_dir, folder / "labels")
    centre_history = centres.filter("cluster = 1").selectExpr(
        "batch_no", "weight", "centre[0]"
    )
    assert_rows_equal(centre_history, [(0, 2.0, 0.55), (1, 3.0, 0.7)])
    assert_rows_equal(
        linear.selectExpr("batch_no", "round(rmse_before, 4)"), [(0, 1.0), (1, 0.0)]
    )
    assert_rows_equal(predictions.select("point_id", "prediction"), [(0, 0), (1, 1)])
