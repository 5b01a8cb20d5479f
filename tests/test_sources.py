"""Tests for databases, catalogs, exports, custom writers and shared storage."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from martkit.sources.catalog import CatalogSchema
from martkit.sources.database import Connection, DatabaseSchema, validate_identifier
from martkit.sources.delivery import ParquetWriter, write_rows
from martkit.sources.exports import trips_sorted_export
from martkit.sources.fleets import YELLOW
from martkit.sources.formats import reconcile_exports, export, trips_format_roundtrip
from martkit.storage import CHECKPOINT_SETTING, materialize
from tests.compare import assert_rows_equal
from tests.tables import INF, NAN, write_tables


@pytest.fixture
def database(spark):
    schema = DatabaseSchema(spark, Connection.from_session(spark), "trial")
    schema.create()
    return schema


@pytest.fixture
def catalog(spark):
    return CatalogSchema.new(spark, "trial")


@pytest.mark.parametrize("kind", ["database", "catalog"])
def test_table_replacement_is_atomic(spark, request, kind):
    schema = request.getfixturevalue(kind)
    rows = [(1, NAN), (2, INF), (3, -INF), (4, None), (None, 0.5)]
    schema.replace("measures", spark.range(9))
    schema.replace("measures", spark.createDataFrame(rows, "id bigint, value double"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        schema.replace(
            "measures", spark.range(9).selectExpr("id", "1 / (id - 8) AS value")
        )
    assert_rows_equal(schema.read("measures"), rows)


def test_parallel_reads_return_each_row_once(spark, database):
    zones = [(zone,) for zone in (None, -5, 0, 3, 3, 9, 2**40)]
    database.replace("zones", spark.createDataFrame(zones, "ZONE bigint"))
    assert_rows_equal(database.read_ranges("zones", "ZONE", 0, 8, 4), zones)
    assert_rows_equal(
        database.read_where("zones", ["ZONE < 3", "ZONE >= 3", "ZONE IS NULL"]), zones
    )
    assert not [table for table in database.tables() if table.startswith("zones_")]


def test_identifiers_are_validated_and_passwords_redacted():
    with pytest.raises(ValueError):
        validate_identifier("gold; DROP TABLE trips")
    # These are dummy credentials for the test.
    assert "made-up" not in repr(
        Connection("jdbc:derby:memory:x", "someone", "made-up")
    )


def test_sorted_export_splits_duplicate_rows_across_ordered_files(
    spark, tmp_path, folder
):
    data_dir = write_tables(tmp_path, yellow_trips=[{"total_amount": 5.0}] * 400)
    trips_sorted_export(spark, data_dir, files=4, output_dir=folder.uri)
    files = sorted(Path(folder.uri).glob("part-*"))
    indexes = [
        index
        for file in files
        for index in pq.read_table(file)["row_index"].to_pylist()
    ]
    assert len(files) == 4
    assert indexes == list(range(400))


def test_reconciliation_counts_changed_rows(spark, tmp_path):
    rows = [
        {"store_and_fwd_flag": flag, "file_date": date(2021, 5, 1)}
        for flag in ("", "Y", "Y")
    ]
    df = YELLOW.read(spark, write_tables(tmp_path, yellow_trips=rows))
    exports = {"same": df, "blanks": df.replace("", None), "repeats": df.distinct()}
    audit_df = reconcile_exports(df, exports).select("file_format", "changed_rows")
    assert_rows_equal(audit_df, [("same", 0), ("blanks", 2), ("repeats", 1)])


def test_reconciliation_handles_missing_moved_and_null_date_rows(spark, tmp_path):
    may, june = date(2021, 5, 1), date(2021, 6, 1)
    rows = [{"file_date": month} for month in (may, may, june, None)]
    df = YELLOW.read(spark, write_tables(tmp_path, yellow_trips=rows))
    moved_df = df.withColumn("file_date", F.lit(may))
    audit_df = reconcile_exports(
        df, {"same": df, "lost": df.limit(0), "moved": moved_df}
    )
    assert_rows_equal(
        audit_df.select(
            "file_format", "file_date", "trips", "null_flags", "changed_rows"
        ),
        [
            ("same", may, 2, 2, 0),
            ("same", june, 1, 1, 0),
            ("lost", may, 0, 0, 2),
            ("lost", june, 0, 0, 1),
            ("moved", may, 4, 4, 2),
            ("moved", june, 0, 0, 1),
        ],
    )


def test_round_trip_reports_format_with_lossy_options(spark, tmp_path):
    trip = {"store_and_fwd_flag": "Y ", "file_date": date(2021, 5, 1)}
    data_dir = write_tables(tmp_path, yellow_trips=[trip, trip])
    audit_df = trips_format_roundtrip(
        spark, data_dir, {"csv": {"ignoreTrailingWhiteSpace": "true"}}
    )
    changes_df = audit_df.select("file_format", "changed_rows")
    assert_rows_equal(changes_df, [("csv", 4), ("json", 0), ("orc", 0), ("parquet", 0)])


def test_matching_exports_are_reconciled_without_rescanning_source(
    spark, tmp_path, monkeypatch
):
    def export_and_corrupt_source(*args):
        exports = export(*args)
        # Deliberately corrupt the source table so that any later scan fails.
        (tmp_path / "yellow_trips.parquet").write_text("not Parquet")
        return exports

    monkeypatch.setattr("martkit.sources.formats.export", export_and_corrupt_source)
    trips = [{"vendorid": i % 7, "file_date": date(2021, 5, 1)} for i in range(50)]
    audit_df = trips_format_roundtrip(spark, write_tables(tmp_path, yellow_trips=trips))
    assert_rows_equal(audit_df.select("trips", "changed_rows"), [(50, 0)] * 4)


def test_write_rows_is_exactly_once_when_tasks_fail_after_commit(spark, folder):
    class FailOnceWriter(ParquetWriter):
        def close(self, error):
            super().close(error)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    df = spark.range(100)
    writer = FailOnceWriter(folder, df.schema)
    assert write_rows(df, writer) == 100
    assert_rows_equal(writer.read(spark).select("id"), [(i,) for i in range(100)])


def test_write_rows_handles_per_row_writer_and_empty_input(spark, tmp_path):
    class MarkerFileWriter:
        def open(self, partition_id, epoch_id):
            return True

        def process(self, row):
            (tmp_path / f"row-{row.id}").touch()

        def close(self, error):
            (tmp_path / "closed").touch()

    assert write_rows(spark.range(0), MarkerFileWriter()) == 0
    assert not list(tmp_path.iterdir())
    assert write_rows(spark.range(2), MarkerFileWriter()) == 2
    assert {path.name for path in tmp_path.iterdir()} == {"row-0", "row-1", "closed"}


def test_materialized_tables_stay_in_checkpoint_dir_until_released(spark):
    table = materialize(spark.range(5))
    assert table.folder.uri.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert table.rows == 5
    table.release()
    assert not table.folder.exists()


def test_write_text_does_not_overwrite_existing_file(folder):
    (folder / "note").write_text("first")
    with pytest.raises(FileExistsError):
        (folder / "note").write_text("second")
    assert (folder / "note").read_text() == "first"
