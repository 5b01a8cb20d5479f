"""The command line. The master and cluster settings come from the launcher."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import martkit
from martkit.graph.edges import read_edge_list, vertices
from martkit.graph.neighbours import count_triangles
from martkit.graph.pagerank import pagerank_until_converged
from martkit.graph.paths import label_components, reachable_pairs
from martkit.jobs import all_jobs, describe, format_job_list
from martkit.ml.recommendations import recommend
from martkit.parsing.flights import delays_per_day, ingest_flights
from martkit.parsing.json_schema import discover_file_paths
from martkit.parsing.lines import count_words, read_lines
from martkit.parsing.profiles import ingest_profiles, read_profile_files
from martkit.parsing.web import log_usage
from martkit.plans.catchup import RunLedger, catch_up
from martkit.plans.dashboard import sql_report
from martkit.plans.gold import GOLD_SCHEMA, GoldSchema
from martkit.plans.refresh import Mart
from martkit.reporting import LOG, log_metrics
from martkit.session import build_session
from martkit.sources.catalog import CatalogSchema
from martkit.sources.database import Connection, DatabaseSchema
from martkit.sources.fleets import FIRST_YEAR, FLEETS, LAST_YEAR
from martkit.sources.landing import LandingFolder
from martkit.sources.tables import TABLE_SCHEMAS
from martkit.storage import SharedPath, release_scratch
from martkit.streaming.chat import BatchWordCounts
from martkit.streaming.feeds import run_stream, read_file_stream
from martkit.streaming.live_gold import LiveGold
from martkit.streaming.monitors import (
    LOOKUP_MONITORS,
    MONITORS,
    RUNNING_MONITORS,
    WAITING_MONITORS,
)
from martkit.streaming.trips import ingest_bronze

PASSWORD_ENV_VAR = "MARTKIT_DB_PASSWORD"
# The exit status of a refresh whose files have not landed yet; a scheduler may try again later.
EXIT_NOT_READY = os.EX_TEMPFAIL

Command = Callable[[SparkSession, argparse.Namespace], "DataFrame | int | None"]

_GRAPH_ANALYSES = {
    "pagerank": lambda edges: pagerank_until_converged(
        edges, vertices(edges), tolerance=0.0001
    ),
    "components": label_components,
    "triangles": count_triangles,
    "closure": reachable_pairs,
}
_STREAMING_MONITORS = MONITORS | WAITING_MONITORS | LOOKUP_MONITORS | RUNNING_MONITORS


def _month(text: str) -> date:
    """The first day of a month that is given as yyyy-mm or by any of its dates."""
    return date.fromisoformat(text if text.count("-") == 2 else f"{text}-01").replace(
        day=1
    )


def _parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE, where the value is a Python literal, a date or else plain text."""
    name, value = text.split("=", 1)
    for parse in (ast.literal_eval, date.fromisoformat):
        try:
            return name, parse(value)
        except (ValueError, SyntaxError):
            continue
    return name, value


def _build_gold_schema(spark: SparkSession, options: argparse.Namespace) -> GoldSchema:
    if not options.url:
        return CatalogSchema(spark, GOLD_SCHEMA, options.warehouse)
    password = options.password or os.environ.get(PASSWORD_ENV_VAR)
    return DatabaseSchema(
        spark, Connection(options.url, options.user, password), GOLD_SCHEMA
    )


def _build_mart(spark: SparkSession, options: argparse.Namespace) -> Mart:
    landing = LandingFolder(SharedPath(spark, options.landing))
    return Mart(
        landing,
        _build_gold_schema(spark, options),
        options.first_year,
        options.last_year,
    )


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Lay out both fleets' input tables as month files."""
    records = {fleet: fleet.read(spark, options.data) for fleet in FLEETS}
    LandingFolder(SharedPath(spark, options.landing)).land(records)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace the gold tables from all month files, if those of the run month have landed."""
    return 0 if _build_mart(spark, options).refresh(options.month) else EXIT_NOT_READY


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the monthly refreshes from the first to the last month, skipping finished ones."""
    ledger = RunLedger(SharedPath(spark, options.ledger))
    outcomes = catch_up(
        _build_mart(spark, options), ledger, options.first, options.last, options.pause
    )
    log_metrics(
        "catch-up", **{str(month): outcome for month, outcome in outcomes.items()}
    )


def _ingest_bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the files that are new in each fleet's folder to a stored bronze table."""
    streams = {
        fleet: read_file_stream(
            SharedPath(spark, getattr(options, fleet.name)), TABLE_SCHEMAS[fleet.table]
        )
        for fleet in FLEETS
    }
    ingest_bronze(
        streams, SharedPath(spark, options.table), SharedPath(spark, options.progress)
    )


def _live_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the gold tables current from each fleet's folder, through the month that both share."""
    folders = {
        fleet: SharedPath(spark, getattr(options, fleet.name)) for fleet in FLEETS
    }
    gold = LiveGold(
        SharedPath(spark, options.work),
        _build_gold_schema(spark, options),
        options.changes_only,
    )
    gold.follow(folders, options.every, options.first_year, options.last_year)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve lists from a saved recommender, for the ids in two one-column Parquet tables."""
    requests = map(spark.read.parquet, (options.accounts, options.movies))
    return recommend(options.model, *requests, options.places)


def _json_schema(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the paths and types at every depth of JSON-lines files."""
    return discover_file_paths(spark, options.files).drop("steps")


def _word_count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the words in text files."""
    return count_words(read_lines(spark, options.files))


def _log_usage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Total the hits and bytes in web server logs."""
    return log_usage(read_lines(spark, options.files))


def _flight_delays(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the valid and the invalid records of flight CSV files, and average delays by day."""
    lines = read_lines(spark, options.files)
    return delays_per_day(ingest_flights(lines, SharedPath(spark, options.records)))


def _profiles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the flattened and the corrupt profiles of JSON-lines files, and count them."""
    profiles = read_profile_files(spark, options.files)
    return (
        ingest_profiles(profiles, SharedPath(spark, options.records))
        .groupBy("status")
        .count()
    )


def _count_new_words(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the word counts of the text files that are new in a folder, and give the totals."""
    counts = BatchWordCounts(SharedPath(spark, options.counts))
    lines = spark.readStream.text(options.files).toDF("line")
    run_stream(
        lines.writeStream.foreachBatch(counts.add), SharedPath(spark, options.progress)
    )
    return counts.totals()


def _monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update a streaming measure with the Parquet files that are new in a folder."""
    folders = (SharedPath(spark, path) for path in (options.files, options.work))
    measure = _STREAMING_MONITORS[options.measure]
    settings = {"every": options.every, **dict(options.set)}
    if "lateness" in inspect.signature(measure).parameters:
        if options.lateness is None:
            raise SystemExit(f"martkit monitor: {options.measure} needs --lateness")
        settings["lateness"] = options.lateness
    return measure(*folders, **settings)


def _graph(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Analyse a graph that is given as text files with two ids per line."""
    return _GRAPH_ANALYSES[options.analysis](read_edge_list(spark, options.files))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the input tables and the view taxis_bronze."""
    return sql_report(spark, options.data, options.statement)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job of the catalogue on the input tables."""
    return all_jobs()[options.job](spark, options.data, **dict(options.set))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martkit", description=martkit.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *paths: str, returns_rows: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        if returns_rows:
            sub.add_argument(
                "--output", metavar="PATH", help="a new folder for the whole result"
            )
        return sub

    add(_land, "data", "landing")
    refresh = add(_refresh, "landing")
    catch = add(_catch_up, "landing", "ledger")
    for sub, months in ((refresh, ["month"]), (catch, ["first", "last"])):
        for month in months:
            sub.add_argument(
                f"--{month}", required=True, type=_month, metavar="YYYY-MM"
            )
        _add_mart_options(sub)
    catch.add_argument(
        "--pause", type=float, default=60, help="the seconds before a retry"
    )
    add(_ingest_bronze, "yellow", "green", "table", "progress")
    live = add(_live_gold, "yellow", "green", "work")
    _add_mart_options(live)
    live.add_argument(
        "--changes-only", action="store_true", help="emit only the changed rows"
    )
    live.add_argument("--every", type=int, default=30, metavar="SECONDS")
    live.add_argument(
        "--once", dest="every", action="store_const", const=None, help="then stop"
    )
    serve = add(_recommend, "model", "accounts", "movies", returns_rows=True)
    serve.add_argument("--places", type=int, default=10)
    add(_json_schema, "files", returns_rows=True)
    add(_word_count, "files", returns_rows=True)
    add(_log_usage, "files", returns_rows=True)
    add(_flight_delays, "files", "records", returns_rows=True)
    add(_profiles, "files", "records", returns_rows=True)
    add(_count_new_words, "files", "progress", "counts", returns_rows=True)
    add(_graph, "files", returns_rows=True).add_argument(
        "analysis", choices=_GRAPH_ANALYSES
    )
    add(_sql, "data", returns_rows=True).add_argument("statement")
    monitor = add(_monitor, "files", "work", returns_rows=True)
    monitor.add_argument("measure", choices=_STREAMING_MONITORS)
    monitor.add_argument(
        "--lateness", type=int, metavar="SECONDS", help="for measures in windows"
    )
    monitor.add_argument("--every", type=int, metavar="SECONDS", help="keep watching")
    run = add(_run, "data", returns_rows=True)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    for sub in (monitor, run):
        sub.add_argument(
            "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE"
        )
    jobs = commands.add_parser(
        "jobs", help="List the catalogue, or describe one of its jobs."
    )
    jobs.add_argument("job", nargs="?", choices=all_jobs(), metavar="JOB")
    jobs.set_defaults(command=None)
    return parser


def _add_mart_options(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--url", help="the JDBC address of the database to publish to")
    target.add_argument(
        "--warehouse", metavar="PATH", help="publish catalog tables here instead"
    )
    parser.add_argument("--user")
    parser.add_argument(
        "--password", help=f"safer in the environment, as {PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    parser.add_argument("--last-year", type=int, default=LAST_YEAR)


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status. Rows are written, or else previewed."""
    result = options.command(spark, options)
    if not isinstance(result, DataFrame):
        return result or 0
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    if options.command is None:
        print(describe(options.job) if options.job else format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    LOG.setLevel(logging.INFO)
    with build_session("martkit") as spark:
        try:
            return execute(spark, options)
        finally:
            release_scratch(spark)
