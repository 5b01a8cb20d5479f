"""Tests for hash digests and quarantining of invalid records. Malformed records are synthetic."""

import base64
import hashlib
import zlib

import pyarrow.parquet as pq

from martkit.parsing.flights import daily_flight_delays
from martkit.parsing.profiles import ingest_profiles, read_profile_files
from martkit.parsing.web import log_line_digests
from tests.compare import assert_rows_equal, rows_of
from tests.tables import read_rows, write_tables


def test_digests_match_the_standard_library(spark, odd_dir, folder):
    lines = {
        row["line_id"]: row["line"].encode() for row in read_rows(odd_dir, "access_log")
    }
    expected = [
        (
            line_id,
            len(content),
            *(
                hashlib.new(name, content).hexdigest()
                for name in ("md5", "sha1", "sha256")
            ),
            zlib.crc32(content),
            base64.b64encode(content).decode(),
        )
        for line_id, content in lines.items()
    ]
    digests = log_line_digests(spark, odd_dir, output_dir=folder.uri)
    assert_rows_equal(digests.drop("shard"), expected)
    shards = {
        (lines[line], shard)
        for line, shard in rows_of(digests.select("line_id", "shard"))
    }
    assert len(shards) == len(set(lines.values()))
    assert 48 < len({shard for _, shard in shards}) and all(
        0 <= s < 64 for _, s in shards
    )
    assert len(pq.read_table(folder.uri)["run_time"].unique()) == 1


def test_invalid_flights_are_quarantined_with_raw_text(spark, tmp_path, folder):
    invalid_lines = [
        "2021-02-30,AA,1,XYZ,1,2,0,",
        "2021-02-03,AA,1,XYZ,soon,2,0,",
        "too,short",
    ]
    lines = ["date,carrier", "", '2021-02-03,AA,1,XYZ,4,NA,0,"a, b"', *invalid_lines]
    data_dir = write_tables(tmp_path, flight_lines=enumerate(lines))
    delays = daily_flight_delays(spark, data_dir, output_dir=folder.uri)
    assert_rows_equal(delays.drop("flight_date"), [(1, 4.0, None), (3, None, None)])
    quarantine = pq.read_table(f"{folder.uri}/records/table=quarantine")
    assert sorted(quarantine["invalid_text"].to_pylist()) == sorted(invalid_lines)


def test_ingests_profiles_from_multiline_json(spark, tmp_path, folder):
    (tmp_path / "whole.json").write_text(
        '{\n "visits": 3,\n "address": {"city": "Ulm"}\n}\n'
    )
    (tmp_path / "cut.json").write_text('{\n "visits":')
    profiles = read_profile_files(spark, f"{tmp_path}/*.json", multi_line=True)
    assert_rows_equal(
        ingest_profiles(profiles, folder).select(
            "status", "visits", "city", "corrupt_text"
        ),
        [("ok", 3, "Ulm", None), ("corrupt", None, None, '{\n "visits":')],
    )
