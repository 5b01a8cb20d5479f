"""Tests for building gold tables from monthly files: landing, readiness, reruns and recovery."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from martkit.plans.catchup import gold_catchup_runs, month_starts
from martkit.plans.cleaning import trips_clean
from martkit.sources.catalog import CatalogSchema
from martkit.sources.fleets import GREEN, YELLOW
from tests.compare import assert_rows_equal, rows_of
from tests.tables import at, write_tables

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


def write_month_file(folder, fleet, month, num_trips=1, **columns):
    """Write a fleet's monthly source file with only a subset of the declared columns."""
    pickups = pa.array([at(f"{month} 08:00")] * num_trips, pa.timestamp("us"))
    path = Path(folder.uri, f"{fleet.name}_tripdata_{month}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({fleet.pickup: pickups, **columns}), path)
    return path


def write_month_files_for_both_fleets(folder, month):
    for fleet in (YELLOW, GREEN):
        write_month_file(folder, fleet, month)


def test_catchup_restart_includes_rows_from_completed_runs(spark, tmp_path, folder):
    tables = {
        fleet.table: [
            {fleet.pickup: at("2021-01-05"), "file_date": m}
            for m in (JANUARY, FEBRUARY)
        ]
        for fleet in (YELLOW, GREEN)
    }
    data_dir = write_tables(tmp_path, **tables)
    schema = CatalogSchema.new(spark, "restarted")
    for end_month in (JANUARY, FEBRUARY):
        runs = gold_catchup_runs(
            spark, data_dir, JANUARY, end_month, schema, output_dir=folder.uri
        )
    assert_rows_equal(
        runs.select("run_date", "trips_count"), [(JANUARY, 1), (FEBRUARY, 2)] * 2
    )


def test_month_starts_cross_year_boundary():
    assert month_starts(date(2020, 12, 31), FEBRUARY) == [
        date(2020, 12, 1),
        JANUARY,
        FEBRUARY,
    ]
    assert month_starts(MARCH, JANUARY) == []


def test_cleaning_separates_valid_and_quarantined_rows(spark, odd_dir, folder):
    trips_clean(spark, odd_dir, output_dir=folder.uri)
    clean_statuses, quarantine_statuses = (
        set(pq.read_table(f"{folder.uri}/table={name}")["status"].to_pylist())
        for name in ("clean", "quarantine")
    )
    assert clean_statuses == {"ok"}
    assert quarantine_statuses == {"missing", "bad_time", "bad_amount", "bad_distance"}
