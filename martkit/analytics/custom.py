"""Trip reports computed with Python user-defined functions (UDFs)."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite
from martkit.functions.user_defined import (
    Aggregate,
    GroupFunction,
    RowFunction,
    with_group_aggregate,
    map_groups,
)
from martkit.jobs import job
from martkit.sources.fleets import YELLOW
from martkit.sources.tables import stored_row_id


def _passenger_miles(passengers: float | None, miles: float | None) -> float | None:
    if passengers is None or miles is None or not math.isfinite(passengers * miles):
        return None
    return passengers * miles


def _passenger_miles_vectorized(passengers: pd.Series, miles: pd.Series) -> pd.Series:
    return (passengers * miles).where(np.isfinite)


def _add_finite(state: tuple[float, int], value: float | None) -> tuple[float, int]:
    if value is None or not math.isfinite(value):
        return state
    return state[0] + value, state[1] + 1


PASSENGER_MILES = RowFunction(_passenger_miles, "double", _passenger_miles_vectorized)

# The aggregation state is the (sum, count) of the finite values.
AVERAGE = Aggregate(
    start=lambda: (0.0, 0),
    add=_add_finite,
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: state[0] / state[1] if state[1] else None,
    result_type="double",
)


@job
def custom_row_function(
    spark: SparkSession, data_dir: str, function: RowFunction = PASSENGER_MILES
) -> DataFrame:
    """Apply a UDF to yellow passenger counts and distances: row-wise, vectorized and via SQL."""
    input_cols = ("passenger_count", "trip_distance")
    function.register(spark, "trip_function")
    return YELLOW.trips(spark, data_dir).select(
        "pickup_ts",
        *input_cols,
        function.by_row(*input_cols).alias("by_row"),
        function.by_batch(*input_cols).alias("by_batch"),
        F.expr("trip_function(passenger_count, trip_distance) AS by_sql"),
    )


def _centre_fares(group: pd.DataFrame) -> pd.DataFrame:
    group["centered_fare"] = group["fare_amount"] - group["group_mean"]
    return group


# Each row only needs its precomputed group mean, so groups can safely be split.
CENTRE_FARES = GroupFunction(
    _centre_fares,
    "fare_amount double, group_mean double, centered_fare double",
    splittable=True,
)


@job
def custom_group_centering(
    spark: SparkSession,
    data_dir: str,
    function: GroupFunction = CENTRE_FARES,
    aggregate: Aggregate = AVERAGE,
    aggregate_name: str = "group_mean",
) -> DataFrame:
    """Mean-centre yellow fares within each pickup zone and monthly file.

    More generally, ``function`` receives each group's ``fare_amount`` values, with the group's
    ``aggregate`` added to every row as the ``aggregate_name`` column.
    """
    keys = ["pulocationid", "file_date"]
    trips = YELLOW.read(spark, data_dir).where(is_finite("fare_amount"))
    fares = trips.select(*keys, "fare_amount", stored_row_id().alias("row_id"))
    fares_with_agg = with_group_aggregate(
        fares, keys, "fare_amount", aggregate, aggregate_name
    )
    return map_groups(fares_with_agg, keys, function)


@job
def custom_average(
    spark: SparkSession, data_dir: str, aggregate: Aggregate = AVERAGE
) -> DataFrame:
    """Average yellow tips per pickup zone with a UDAF, via both the DataFrame API and SQL.

    The aggregation state must start with a sum and a count, which are also returned.
    """
    aggregate.register(spark, "custom_average")
    count_agg = replace(aggregate, finish=lambda state: state[1], result_type="bigint")
    sum_agg = replace(aggregate, finish=lambda state: state[0], result_type="double")
    states = aggregate.partial_states(
        YELLOW.read(spark, data_dir), ["pulocationid"], "tip_amount"
    )
    return states.groupBy("pulocationid").agg(
        count_agg.of_states().alias("tip_count"),
        sum_agg.of_states().alias("tip_sum"),
        aggregate.of_states().alias("avg_tip"),
        F.expr("custom_average(state) AS avg_tip_sql"),
    )
