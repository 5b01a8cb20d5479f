"""End-to-end tests for CLI commands, from arguments to output files. All input is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martkit import cli
from martkit.jobs import all_jobs
from martkit.ml.factorization import Factors
from martkit.sources.database import Connection, DatabaseSchema
from martkit.sources.fleets import FLEETS
from martkit.streaming.monitors import MONITORS
from tests.tables import at, write_tables


@pytest.fixture
def run(spark):
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args(map(str, args))
    )


@pytest.fixture
def output_of(run, tmp_path_factory):
    def run_and_read_output(*args):
        output = tmp_path_factory.mktemp("command") / "rows"
        assert run(*args, "--output", output) == 0
        return sorted(
            (tuple(row.values()) for row in pq.read_table(output).to_pylist()), key=str
        )

    return run_and_read_output


@pytest.fixture
def files(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_jobs_command_describes_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    job_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith(" ")
    ]
    assert (
        dict(line.split(maxsplit=1) for line in job_lines).keys() == all_jobs().keys()
    )
    assert cli.main(["jobs", "zone_top_trips"]) == 0
    assert "levels = 3" in capsys.readouterr().out


def test_land_refresh_and_catch_up(spark, run, sample_dir, tmp_path):
    url = "jdbc:derby:memory:commands;create=true"
    landing = tmp_path / "landing"
    ledger = tmp_path / "ledger"
    mart_args = [
        "--landing",
        landing,
        "--url",
        url,
        "--user",
        "someone",
        "--password",
        "made-up",
    ]
    gold = DatabaseSchema(spark, Connection(url), "gold")

    assert run("land", "--data", sample_dir, "--landing", landing) == 0
    assert run("refresh", *mart_args, "--month", "2022-01") == cli.EXIT_NOT_READY
    assert not gold.tables()
    assert run("refresh", *mart_args, "--month", "2021-12") == 0
    assert gold.tables() == {
        "trips_per_month",
        "monthly_longest_trip",
        "avg_cost_by_pickuploc",
    }
    assert (
        run(
            "catch-up",
            *mart_args,
            "--ledger",
            ledger,
            "--first=2021-12",
            "--last=2022-01",
        )
        == 0
    )
    assert len(list(ledger.glob("2*.json"))) == 2


def test_ingest_bronze_is_idempotent(spark, run, tmp_path):
    folders = {
        name: tmp_path / name for name in ("yellow", "green", "table", "progress")
    }
    write_tables(
        folders["yellow"], yellow_trips=[{"tpep_pickup_datetime": at("2021-03-04")}]
    )
    write_tables(
        folders["green"], green_trips=[{"lpep_pickup_datetime": at("2019-03-04")}]
    )
    for _ in range(2):
        assert (
            run(
                "ingest-bronze", *(f"--{name}={path}" for name, path in folders.items())
            )
            == 0
        )
    assert spark.read.parquet(str(folders["table"])).count() == 1


def test_run_with_parameter_and_sql_command(output_of, sample_dir):
    assert (
        len(
            output_of(
                "run", "nearest_points", "--data", sample_dir, "--set=neighbours=3"
            )
        )
        == 3
    )
    statement = "SELECT DISTINCT taxi_type FROM taxis_bronze"
    assert output_of("sql", statement, "--data", sample_dir) == [
        ("green",),
        ("yellow",),
    ]


@pytest.mark.parametrize(
    ("command", "text", "expected"),
    [
        (["word-count"], "b a\nb", [("a", 1), ("b", 2)]),
        (["graph", "triangles"], "# ids\n1 2\n\n2\t3\n 3 1", [(1, 1), (2, 1), (3, 1)]),
        (
            ["log-usage"],
            '10.0.0.1 - "u" [01/Jun/2021:00:00:00 +0000] "GET /" 200 12 "-" "x"\ncut',
            [("10.0.0.1", '"u"', "GET /", 1, 12), (None, None, None, 1, 0)],
        ),
    ],
)
def test_commands_on_text_files(output_of, files, command, text, expected):
    (files / "lines.txt").write_text(text)
    assert output_of(*command, "--files", files) == expected


@pytest.mark.parametrize(
    ("command", "text", "expected"),
    [
        ("flight-delays", "date,carrier\ntoo,short", [(None, 1, None, None)]),
        ("profiles", '{"visits": 1}\n{"visits":', [("corrupt", 1), ("ok", 1)]),
    ],
)
def test_commands_that_store_records(
    output_of, files, tmp_path, command, text, expected
):
    (files / "lines.txt").write_text(text)
    assert (
        output_of(command, "--files", files, "--records", tmp_path / "records")
        == expected
    )


def test_count_new_words_resumes_from_checkpoint(output_of, files, tmp_path):
    args = [
        "--files",
        files,
        "--progress",
        tmp_path / "progress",
        "--counts",
        tmp_path / "out",
    ]
    for name in ("first", "second"):
        (files / name).write_text(f"a {name} file")
        totals = output_of("count-new-words", *args)
    assert totals == [("file", 2), ("first", 1), ("second", 1), (None, 2)]


@pytest.mark.parametrize("measure", MONITORS)
def test_incremental_monitor_runs_match_single_run(output_of, files, tmp_path, measure):
    def run_monitor(work_dir: Path):
        return output_of(
            "monitor", measure, "--files", files, "--work", work_dir, "--lateness", 60
        )

    for index, event_time in enumerate(
        [at("2021-06-15 18:00:07"), at("2021-06-15 18:00:01")]
    ):
        views = {
            "page_views": [(index, event_time, event_time, "/", 200 + index, 1, 42)]
        }
        lines = {"chat_lines": [(index, event_time, 42, "hello")]}
        write_tables(files / str(index), **(lines if measure == "words" else views))
        incremental_rows = run_monitor(tmp_path / "stepwise")
    assert incremental_rows and incremental_rows == run_monitor(tmp_path / "at once")


def test_live_gold_once(spark, run, tmp_path):
    for fleet in FLEETS:
        trip = {fleet.pickup: at("2021-01-09"), "file_date": at("2021-01-01").date()}
        write_tables(tmp_path / fleet.name, **{fleet.table: [trip]})
    args = [
        arg
        for name in ("yellow", "green", "work")
        for arg in (f"--{name}", tmp_path / name)
    ]
    connection = Connection.from_session(spark)
    assert run("live-gold", *args, "--url", connection.url, "--once") == 0
    assert (
        DatabaseSchema(spark, connection, "gold").read("trips_per_month").count() == 2
    )


def test_json_schema(output_of, tmp_path):
    (tmp_path / "records.json").write_text('{"tags": ["a", null]}')
    actual = output_of("json-schema", "--files", tmp_path)
    assert actual == [("tags", "array", 1, 1), ("tags[]", "string", 2, 1)]


def test_recommend(spark, output_of, tmp_path):
    factors = spark.range(1, 3).selectExpr("id", "array(double(id)) AS vector")
    Factors(factors, factors).save(f"{tmp_path}/model")
    spark.range(2).write.parquet(ids_dir := f"{tmp_path}/ids")
    args = [
        "--model",
        tmp_path / "model",
        "--accounts",
        ids_dir,
        "--movies",
        ids_dir,
        "--places",
        1,
    ]
    assert output_of("recommend", *args) == [
        ("account", 1, [2], [2]),
        ("movie", 1, [2], [2]),
    ]
