"""Incremental refresh of all three gold tables from the fleets' monthly trip files.

A month is published only once both fleets have delivered it, or have both delivered the same
later month, so dashboards never compare one fleet's complete data with the other's partial data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.bags import stack
from martkit.operators.joins import null_safe_join
from martkit.plans.gold import (
    GOLD_TABLES,
    MONTH,
    GoldSchema,
    publish_all,
    stack_gold,
    subtotals,
)
from martkit.session import configure_session
from martkit.sources.fleets import FIRST_YEAR, FLEETS, LAST_YEAR, Fleet, picked_up_in
from martkit.sources.tables import TABLE_SCHEMAS
from martkit.storage import SharedPath
from martkit.streaming.feeds import run_stream, read_file_stream
from martkit.streaming.sinks import BatchLog

_KEYS = ("taxi_type", "file_date", *MONTH, "pickup_location_id")
_SUBTOTALS_SCHEMA = """taxi_type string, file_date date, pickup_year int, pickup_month int,
    pickup_location_id bigint, trips bigint, longest double, amount double, priced_trips bigint"""


class LiveGold:
    """Publishes gold tables to ``schema``, storing checkpoints and per-file subtotals in ``work``.

    After each batch, a full snapshot of the tables is appended to the ``emitted`` log in
    `stack_gold` format. With ``changes_only``, only the changed rows are appended.
    """

    def __init__(
        self, work: SharedPath, schema: GoldSchema, changes_only: bool = False
    ) -> None:
        self._work = work
        self._schema = schema
        self._changes_only = changes_only
        self._subtotals = BatchLog(work / "subtotals", _SUBTOTALS_SCHEMA)
        self.emitted = BatchLog(work / "emitted", stack_gold(work.spark, {}).schema)

    @property
    def complete_through(self) -> date | None:
        """The latest month that both fleets have delivered."""
        return _latest_common_date(self._subtotals.state)

    def follow(
        self,
        folders: Mapping[Fleet, SharedPath],
        every: int | None = 30,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
    ) -> None:
        """Ingest new files from each fleet's landing folder.

        ``every`` is the trigger interval in seconds; if None, process the available files and stop.
        A file's month comes from its ``file_date`` column, falling back to the date in its name.
        """
        configure_session(self._work.spark)
        path_month = F.regexp_substr(
            "_metadata.file_path", F.lit(r"(?<=_tripdata_)\d{4}-\d\d")
        )
        month = F.coalesce(
            "file_date", path_month.cast("date"), F.raise_error("a file has no month")
        )
        records = stack(
            fleet.with_common_names(
                read_file_stream(folder, TABLE_SCHEMAS[fleet.table]).withColumn(
                    "file_date", month
                )
            )
            for fleet, folder in folders.items()
        )
        # Trips outside the year range are never published, but still show that their file landed.
        in_range_pickup_ts = F.when(
            picked_up_in(first_year, last_year), F.col("pickup_ts")
        )
        trips = records.withColumnRenamed(
            "pulocationid", "pickup_location_id"
        ).withColumns(
            {
                "pickup_year": F.year(in_range_pickup_ts),
                "pickup_month": F.month(in_range_pickup_ts),
            }
        )
        run_stream(
            trips.writeStream.foreachBatch(self.add), self._work / "progress", every
        )

    def add(self, trips: DataFrame, batch_id: int) -> None:
        """Refresh the gold tables. The batch is committed last, so it is safe to retry."""
        if self._subtotals.has(batch_id):
            return
        staged = self._subtotals.write(subtotals(trips, _KEYS))
        months_by_fleet = {
            fleet.name: set(self._subtotals.state.get(fleet.name, ()))
            for fleet in FLEETS
        }
        for fleet, month in (
            staged.frame.select("taxi_type", "file_date").distinct().collect()
        ):
            months_by_fleet[fleet].add(str(month))

        was_published = F.col("file_date") <= F.lit(self.complete_through).cast("date")
        committed = self._subtotals.read().withColumn("was_published", was_published)
        is_publishable = F.col("file_date") <= F.lit(
            _latest_common_date(months_by_fleet)
        ).cast("date")
        publishable = stack([committed, staged.frame]).filter(
            is_publishable & F.isnotnull("pickup_year")
        )
        publish_all(publishable, self._schema)
        self.emitted.append(
            (
                _changed_rows(publishable)
                if self._changes_only
                else _build_gold_tables(publishable)
            ),
            batch_id,
        )
        self._subtotals.commit(
            batch_id,
            staged,
            **{name: sorted(months) for name, months in months_by_fleet.items()},
        )


def _latest_common_date(
    months_by_fleet: Mapping[str, Sequence[str] | set[str]],
) -> date | None:
    common_months = set.intersection(
        *(set(months_by_fleet.get(fleet.name, ())) for fleet in FLEETS)
    )
    return date.fromisoformat(max(common_months)) if common_months else None


def _build_gold_tables(subtotals_df: DataFrame) -> DataFrame:
    return stack_gold(
        subtotals_df.sparkSession,
        {table: table.from_subtotals(subtotals_df) for table in GOLD_TABLES},
    )


def _changed_rows(publishable: DataFrame) -> DataFrame:
    """Return the gold rows that are new or changed since the last publish.

    Only groups with new trips are compared, since others could differ by rounding alone.
    """
    affected_keys = _build_gold_tables(
        publishable.filter("was_published IS NOT TRUE")
    ).drop("measure")
    diff = _build_gold_tables(publishable).exceptAll(
        _build_gold_tables(publishable.filter("was_published"))
    )
    return null_safe_join(diff, affected_keys, affected_keys.columns)
