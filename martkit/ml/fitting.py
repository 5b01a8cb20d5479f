"""Utilities for fitting ``pyspark.ml`` estimators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from martkit.operators.blocks import cached
from martkit.session import (
    run_concurrently,
    rows_per_task,
    task_count,
    estimate_task_count,
)

SEED = 7
TREE_DEPTH = 5
# Per-row cost of one training pass, relative to that of an aggregation.
_TRAINING_COST = 25


def fit_all(
    estimators: Mapping[str, Estimator],
    training: DataFrame,
    model_dir: str | None = None,
) -> dict[str, Model]:
    """Fit estimators concurrently on a shared cached copy of ``training``.

    If ``model_dir`` is set, save each model to a new subdirectory named after it.
    """
    spark = training.sparkSession
    with training_copy(training) as cached_df:
        fitted_models = run_concurrently(
            spark, lambda estimator: estimator.fit(cached_df), estimators.values()
        )
    models = dict(zip(estimators, fitted_models))
    if model_dir:
        for name, model in models.items():
            model.save(f"{model_dir}/{name}")
    return models


@contextmanager
def training_copy(training: DataFrame) -> Iterator[DataFrame]:
    """Cache ``training`` for iterative fitting, repartitioning small datasets by estimated cost."""
    spark = training.sparkSession
    with cached(_in_new_session(training)) as cached_df:
        row_count = cached_df.count()
        if not row_count:
            raise ValueError("there are no rows to learn from")
        if row_count > rows_per_task(spark):
            yield cached_df
        else:
            with cached(
                cached_df.repartition(
                    estimate_task_count(spark, row_count, _TRAINING_COST)
                )
            ) as repartitioned_df:
                yield repartitioned_df


def _in_new_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a new session, since classifiers serialize their training session to tasks.

    In Spark 4.1 that serialization fails for any session that has used an ``Observation``.
    """
    spark = df.sparkSession
    view_name = f"training_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", task_count(spark))
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
