"""SparkSession configuration and task sizing helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK_SETTING = "spark.martkit.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
MAX_CONCURRENT_JOBS = 6

# Performance settings that jobs rely on: always split skewed join partitions, and reuse generated
# code across identical stages in a loop.
_JOB_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Local files are cheap to open, so even small tables benefit from being split across tasks.
_SINGLE_PROCESS_DEFAULTS = {"spark.sql.files.openCostInBytes": "512k"}

# Unlike Spark's default INT96, this type supports predicate pushdown on timestamp columns.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# For jobs that materialize each step. Spark would otherwise retain a completed step's shuffle
# files until a later garbage collection.
LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

RECOMMENDED_SETTINGS = {
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The caller or launcher sets the master."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the job defaults to a session without overriding existing tuning settings.

    The time zone is always set to UTC: stored timestamps are timezone-naive UTC values, and date
    functions must interpret them that way.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    local_defaults = _SINGLE_PROCESS_DEFAULTS if is_single_process(spark) else {}
    for key, value in {**_JOB_DEFAULTS, **local_defaults}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before jobs split it across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose partitions must not be coalesced.

    Uses the configured shuffle partition count, falling back to the default parallelism.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def estimate_task_count(spark: SparkSession, num_rows: int, row_cost: int = 1) -> int:
    """Estimate the number of tasks a workload needs, capped at `task_count`.

    ``row_cost`` is the per-row cost relative to a simple aggregation.
    """
    return max(
        1, min(task_count(spark), math.ceil(num_rows * row_cost / rows_per_task(spark)))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext, isolating ``settings`` from concurrent jobs."""
    session = spark.newSession()
    configure_session(session)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, returning results in the order of ``items``."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # One wrapper per item: each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
