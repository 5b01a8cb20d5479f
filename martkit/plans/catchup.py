"""Backfill a range of monthly refreshes, retrying failures once and recording every outcome."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.plans.gold import GOLD_SCHEMA, LONGEST_TRIP, TRIPS_PER_MONTH, GoldSchema
from martkit.plans.refresh import LATEST_MONTH, Mart
from martkit.sources.catalog import CatalogSchema
from martkit.sources.fleets import FLEETS, LAST_YEAR
from martkit.sources.landing import LandingFolder
from martkit.storage import ManagedFolder, SharedPath, output_folder

PUBLISHED = "published"
SKIPPED = "skipped"
FAILED = "failed"

_SNAPSHOT_COLUMNS = """run_date date, pickup_year int, pickup_month int, taxi_type string,
    trips_count bigint, longest_trip double"""


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month in the date range, including the start and end months."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


class RunLedger:
    """Run history, stored in a shared folder as one small JSON file per attempt."""

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder

    def outcomes(self, run_date: date) -> list[str]:
        paths = self.folder.glob(f"{run_date}.*.json")
        return [json.loads(path.read_text())["outcome"] for path in paths]

    def record(self, run_date: date, outcome: str, cause: str | None = None) -> None:
        attempt = len(self.outcomes(run_date)) + 1
        entry = {
            "run_date": str(run_date),
            "attempt": attempt,
            "outcome": outcome,
            "cause": cause,
        }
        (self.folder / f"{run_date}.{attempt:05d}.json").write_text(json.dumps(entry))

    def unfinished(self, start_date: date, end_date: date) -> Iterator[date]:
        """Yield the months after the last published run. Earlier ones would roll the mart back."""
        entries = (json.loads(path.read_text()) for path in self.folder.glob("*.json"))
        published_dates = [
            entry["run_date"] for entry in entries if entry["outcome"] == PUBLISHED
        ]
        last_published = max(map(date.fromisoformat, published_dates), default=date.min)
        return (
            month
            for month in month_starts(start_date, end_date)
            if month > last_published
        )


def run_month(
    mart: Mart,
    ledger: RunLedger,
    run_date: date,
    retries: int = 1,
    pause: float = 0,
    finish: Callable[[], None] | None = None,
) -> str:
    """Refresh the mart from files up to ``run_date``, retrying ``pause`` seconds after a failure.

    A run is recorded as published only after the ``finish`` callback succeeds. The last exception
    is re-raised once retries are exhausted.
    """
    try:
        outcome = PUBLISHED if mart.refresh(run_date, until=run_date) else SKIPPED
        if outcome == PUBLISHED and finish is not None:
            finish()
    except Exception as error:
        ledger.record(run_date, FAILED, f"{type(error).__name__}: {error}")
        if retries == 0:
            raise
        time.sleep(pause)
        return run_month(mart, ledger, run_date, retries - 1, pause, finish)
    ledger.record(run_date, outcome)
    return outcome


def catch_up(
    mart: Mart, ledger: RunLedger, start_date: date, end_date: date, pause: float = 0
) -> dict[date, str]:
    """Backfill pending months in order. A skipped month does not block later ones."""
    pending_months = ledger.unfinished(start_date, end_date)
    return {
        month: run_month(mart, ledger, month, pause=pause) for month in pending_months
    }


@job
def gold_catchup_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(LAST_YEAR, 11, 1),
    last_run: date = LATEST_MONTH,
    schema: GoldSchema | None = None,
    on_published: Callable[[str], None] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the monthly runs as their files land, and return each run's published snapshot.

    ``on_published`` is called with each table's name once it is published. Restarting with the
    same ``output_dir`` skips completed runs but still returns their rows.
    """
    work_dir = output_folder(spark, output_dir, "catchup")
    ledger = RunLedger(work_dir / "runs")
    snapshots = work_dir / "snapshots"
    schema = schema or CatalogSchema(spark, GOLD_SCHEMA)
    mart = Mart(LandingFolder(work_dir / "landing"), schema, on_published=on_published)
    not_landed = F.lit(True)
    for run_date in ledger.unfinished(first_run, last_run):
        is_due = not_landed & (F.col("file_date") <= run_date)
        mart.landing.land(
            {fleet: fleet.read(spark, data_dir).filter(is_due) for fleet in FLEETS}
        )
        not_landed = F.col("file_date") > run_date
        run_month(
            mart,
            ledger,
            run_date,
            finish=partial(_save_snapshot, schema, snapshots, run_date),
        )
    paths = (snapshots / str(month) for month in month_starts(first_run, last_run))
    return spark.read.schema(_SNAPSHOT_COLUMNS).parquet(
        *(path.uri for path in paths if path.exists())
    )


def _save_snapshot(schema: GoldSchema, snapshots: SharedPath, run_date: date) -> None:
    """Write a snapshot of a run's published output, unless an earlier attempt already did."""
    if not (target_dir := snapshots / str(run_date)).exists():
        counts_df = schema.read(TRIPS_PER_MONTH.name)
        longest_df = schema.read(LONGEST_TRIP.name)
        snapshot_df = counts_df.join(longest_df, list(TRIPS_PER_MONTH.keys))
        staging_dir = ManagedFolder(snapshots, "draft")
        snapshot_df.withColumn("run_date", F.lit(run_date)).write.parquet(
            staging_dir.uri
        )
        staging_dir.move_to(target_dir)
