from __future__ import annotations

import logging
import os
from collections import defaultdict
from pathlib import Path

import pytest

from martkit.reporting import LOG
from martkit.session import build_session, temporary_settings
from martkit.sources.tables import TABLE_SCHEMAS
from martkit.storage import CHECKPOINT_SETTING, SharedPath, release_scratch
from tests.tables import LARGE_DATA_SETTINGS, read_rows, inject_edge_cases, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry a failed task once, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        CHECKPOINT_SETTING: str(base_dir / "shared"),
    }
    session = build_session("martkit tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """A dataset large enough to train a model on."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """The sample dataset with hot keys, duplicates, nulls, non-finite numbers and edge-case text."""
    tables = {
        name: inject_edge_cases(name, read_rows(sample_dir, name))
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path / "a folder"))


@pytest.fixture
def reported(caplog):
    """A function that returns the metrics logged so far, grouped into lists by subject."""
    caplog.set_level(logging.INFO, LOG.name)

    def get_metrics() -> dict[str, list[dict]]:
        metrics = defaultdict(list)
        for record in caplog.records:
            if record.name == LOG.name:
                metrics[record.args[0]].append(record.figures)
        return metrics

    return get_metrics
