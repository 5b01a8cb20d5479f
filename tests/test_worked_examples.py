"""Test reports on small synthetic inputs against results computed by hand, not by their SQL."""

import math
from datetime import date

from martkit.analytics.fares import fare_histogram, zone_fare_statistics
from martkit.analytics.trip_fields import trip_calendar_fields, trip_measures
from martkit.ml.text_features import tf_idf
from martkit.plans.cleaning import trips_latest_version
from tests.compare import assert_rows_equal
from tests.tables import NAN, at, write_tables


def test_fare_statistics(spark, tmp_path):
    rows = [(1.0, 5, None), (1.0, 5, 3), (2.0, None, 2), (4.0, 6, 2), (NAN, 7, 9)]
    trips = [
        {
            "pulocationid": 8,
            "fare_amount": fare,
            "dolocationid": zone,
            "tpep_pickup_datetime": day and at(f"2021-01-0{day}"),
        }
        for fare, zone, day in rows
    ]
    data_dir = write_tables(tmp_path, yellow_trips=[*trips, {"fare_amount": 3.0}])
    # Deviations from the mean are -1, -1, 0 and 2, so central moments 2 to 4 are 1.5, 1.5 and 4.5.
    assert_rows_equal(
        zone_fare_statistics(spark, data_dir),
        [
            (8, 4, 2, 7, 2, 1.5, math.sqrt(2), 1.5**-0.5, -1, 2, 1),
            (None, 1, 0, 3, 3, 0, None, None, None, None, None),
        ],
    )


def test_fare_histogram_bucket_boundaries(spark, tmp_path):
    trips = [
        {"fare_amount": fare} for fare in (-10.0, 0.0, 5.0, 100.0, 190.0, NAN, None)
    ]
    buckets = fare_histogram(spark, write_tables(tmp_path, yellow_trips=trips))
    custom = [("given", 0, 0, 5, 1), ("given", 1, 5, 10, 1), ("given", 4, 50, 100, 1)]
    equal_width = [(0, -10, 0, 1), (1, 0, 10, 2), (11, 100, 110, 1), (19, 180, 190, 1)]
    assert_rows_equal(
        buckets.filter("trips > 0"), custom + [("even", *row) for row in equal_width]
    )
    assert buckets.count() == 25


def test_deduplicates_by_latest_file_date_then_highest_total(spark, tmp_path):
    records = [
        (1, 99.0, 9.0),
        (1, 99.0, 9.0),
        (2, None, 8.0),
        (2, -5.0, None),
        (2, -5.0, 1.0),
    ]
    trips = [
        {
            "vendorid": 1,
            "file_date": date(2021, month, 1),
            "total_amount": total,
            "tip_amount": tip,
        }
        for month, total, tip in records
    ]
    latest = trips_latest_version(spark, write_tables(tmp_path, yellow_trips=trips))
    assert_rows_equal(
        latest, [(1, None, None, None, None, date(2021, 2, 1), -5, 1, 5, 4)]
    )


def test_tf_idf_includes_empty_documents_in_corpus_size(spark, tmp_path):
    documents = [(1, "Tea tea\tmilk"), (2, "TEA milk,"), (3, None), (4, ""), (5, " ")]
    weights = tf_idf(spark, write_tables(tmp_path, documents=documents))
    assert_rows_equal(
        weights, [(1, "tea", 2, 2, 2 * math.log(2)), (2, "tea", 1, 2, math.log(2))]
    )


def test_calendar_fields_at_month_and_iso_year_boundaries(spark, tmp_path):
    trips = [
        {"tpep_pickup_datetime": at(timestamp), "file_date": date(2021, 1, 1)}
        for timestamp in (
            "2020-01-31 23:59:59",
            "2021-01-03 00:00:00",
            "2021-01-04 12:30:00",
        )
    ]
    fields = trip_calendar_fields(spark, write_tables(tmp_path, yellow_trips=trips))
    numeric_cols = ("weekday", "day_of_year", "iso_week", "days_after_file")
    assert_rows_equal(
        fields.select(*numeric_cols, "month_end", "next_monday", "month_later"),
        [
            (6, 31, 5, -336, date(2020, 1, 31), date(2020, 2, 3), date(2020, 2, 29)),
            (1, 3, 53, 2, date(2021, 1, 31), date(2021, 1, 4), date(2021, 2, 3)),
            (2, 4, 1, 3, date(2021, 1, 31), date(2021, 1, 11), date(2021, 2, 4)),
        ],
    )


def test_trip_measures_round_half_up_and_half_even_and_exclude_zero_distance(
    spark, tmp_path
):
    timestamps = {
        "tpep_pickup_datetime": at("2021-01-01 05:00:00"),
        "tpep_dropoff_datetime": at("2021-01-01 05:15:00"),
    }
    rows = [(2.25, 2.5, 1.0), (4.0, -3.5, None), (0.0, 9.0, 1.0), (1.0, NAN, 1.0)]
    trips = [
        timestamps
        | {"trip_distance": miles, "fare_amount": fare, "tip_amount": tip, "extra": 0.5}
        for miles, fare, tip in rows
    ]
    measures = trip_measures(spark, write_tables(tmp_path, yellow_trips=trips))
    rounded_cols = ("miles_up", "fare_half_up", "fare_half_even")
    assert_rows_equal(
        measures.select("mph", "root_distance", *rounded_cols, "largest_addon"),
        [(9, 1.5, 3, 3, 2, 1), (16, 2, 4, -4, -4, 0.5)],
    )
