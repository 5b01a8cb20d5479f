"""Isotonic regression using the pool adjacent violators algorithm (PAVA) on bounded-size slices.

The result does not depend on the pooling order, so slices can be processed independently. Slice
boundaries shift between passes until a single slice remains or no more blocks can be merged.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.ml.datasets import priced_trips
from martkit.operators.ranking import running_totals, with_row_index
from martkit.session import rows_per_task
from martkit.storage import MaterializedTable, materialize

_BLOCKS_SCHEMA = "x double, weight bigint, total double"


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until their means strictly increase; ``x`` is a block's lower bound."""
    pooled: list[tuple[float, int, float]] = []
    for x, weight, total in blocks.sort_values("x")[
        ["x", "weight", "total"]
    ].itertuples(False):
        while pooled and pooled[-1][2] / pooled[-1][1] >= total / weight:
            x, prev_weight, prev_total = pooled.pop()
            weight = weight + prev_weight
            total = total + prev_total
        pooled.append((x, weight, total))
    return pd.DataFrame(pooled, columns=["x", "weight", "total"])


def _pool_globally(blocks: MaterializedTable) -> DataFrame:
    slice_size = max(2, rows_per_task(blocks.frame.sparkSession))
    offset, unchanged_passes = 0, 0
    while blocks.rows > slice_size and unchanged_passes < 2:
        indexed_df = with_row_index(blocks.frame, ["x"], "index")
        sliced_df = indexed_df.withColumn(
            "slice", F.expr(f"(index + {offset}) div {slice_size}")
        )
        pooled = materialize(
            sliced_df.groupBy("slice").applyInPandas(
                _pool_adjacent_violators, _BLOCKS_SCHEMA
            )
        )
        unchanged_passes = unchanged_passes + 1 if pooled.rows == blocks.rows else 0
        blocks, offset = pooled, slice_size // 2 - offset
    if blocks.rows > slice_size:
        return blocks.frame
    return (
        blocks.frame.withColumn("slice", F.lit(0))
        .groupBy("slice")
        .applyInPandas(_pool_adjacent_violators, _BLOCKS_SCHEMA)
    )


def fit_isotonic(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return the ``weight``, ``mean`` of ``y_col`` and ``fitted`` value per distinct ``x_col``."""
    totals = materialize(
        df.groupBy(F.col(x_col).alias("x")).agg(
            F.count("*").alias("weight"), F.sum(y_col).alias("total")
        )
    )
    block_starts = _pool_globally(totals).selectExpr(
        "x", "total / weight AS fitted", "1 AS starts"
    )
    flagged_df = totals.frame.join(block_starts, "x", "left").fillna(0, "starts")
    numbered_df = running_totals(flagged_df, "x", ["starts"])
    numbered_df = numbered_df.withColumn(
        "block", F.col("starts_before") + F.col("starts")
    )
    block_means = numbered_df.where("starts = 1").select("block", "fitted")
    fitted_df = numbered_df.drop("fitted").join(block_means, "block")
    return fitted_df.selectExpr("x", "weight", "total / weight AS mean", "fitted")


@job
def fare_isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fare as a non-decreasing function of distance, minimizing squared error."""
    fitted_df = fit_isotonic(
        priced_trips(spark, data_dir), "trip_distance", "fare_amount"
    )
    return fitted_df.toDF("trip_distance", "trips", "mean_fare", "fitted_fare")
