"""Check crosstabs and cohort retention on synthetic rows against hand-computed results."""

from datetime import date

from martkit.analytics.cohorts import cohort_retention
from martkit.analytics.crosstabs import Crosstab
from martkit.session import temporary_settings
from martkit.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.tables import NAN, at, write_tables


def test_crosstab_includes_every_cell_in_long_and_wide_form(spark, folder):
    rows = [
        (1, "n", 2.0),
        (1, "n", -5.0),
        (1, None, NAN),
        (None, "N", 1.0),
        (None, "a.b", None),
    ]
    crosstab = Crosstab(
        spark.createDataFrame(rows, "r int, c string, x double"), "r", "c", "x"
    )
    nonempty_cells = crosstab.long_form().filter("count > 0")
    expected = [
        (1, "n", 2, -3),
        (1, None, 1, None),
        (None, "N", 1, 1),
        (None, "a.b", 1, None),
    ]
    assert_rows_equal(nonempty_cells, expected)
    assert crosstab.long_form().count() == 8

    crosstab.write_wide(folder, panel_columns=4)
    counts = spark.read.parquet((folder / "count/panel-0").uri)
    assert counts.columns == ["row_value", "null", "N (1)", "a.b", "n (3)"]
    assert_rows_equal(counts, [(1, 1, 0, 0, 2), (None, 0, 1, 1, 0)])
    crosstab.write_wide(folder / "narrow", panel_columns=3)
    assert_rows_equal(
        spark.read.parquet((folder / "narrow/amount/panel-1").uri),
        [(1, -3), (None, None)],
    )


def test_cohorts_use_local_calendar_months_regardless_of_session_time_zone(
    spark, tmp_path
):
    # In New York, the first timestamp falls on January 31 and the second on February 28.
    times = {
        1: ["2021-02-01 03:00", "2021-03-01 03:00", "2021-03-30 12:00"],
        2: ["2021-01-05"],
    }
    ratings = [
        (account, 1, None, at(ts)) for account, values in times.items() for ts in values
    ]
    events = read_table(
        spark, write_tables(tmp_path, movie_ratings=ratings), "movie_ratings"
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows_equal(
            cohort_retention(events, "account_id", "rated_ts", "America/New_York"),
            [(date(2021, 1, 1), 0, 2, 2, 2, 1.0), (date(2021, 1, 1), 1, 2, 1, 2, 0.5)],
        )
