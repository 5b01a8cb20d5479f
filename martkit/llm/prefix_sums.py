"""Prefix sums over groups too large to sort in one task, using only DataFrame operations.

Sort columns are listed from coarse to fine. A cell is the set of rows in a group that match on all
but the last. A window function sums within each cell, and cell totals are summed recursively, so
no window partition holds more than one cell's rows or the distinct values of one level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import task_count


def hash_prefix_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Bucket a 64-bit hash by its leading bits, preserving order, with about one bucket per task."""
    return F.shiftright(hash_col, 63 - math.floor(math.log2(task_count(spark))))


def prefix_sums(
    df: DataFrame, value_col: str, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` partitioned by ``group_col``."""
    *coarse_cols, fine_col = order_cols
    cell_keys = [group_col, *coarse_cols]
    if not coarse_cols:
        zero_offset_df = df.withColumns({"cell": F.col(group_col), "before": F.lit(0)})
        return add_local_prefix_sums(zero_offset_df, value_col, fine_col)
    totals_df = df.groupBy(cell_keys).agg(
        F.sum(value_col).cast(df.schema[value_col].dataType).alias(value_col)
    )
    offsets_df = prefix_sums(totals_df, value_col, group_col, coarse_cols).drop(
        value_col
    )
    return add_local_prefix_sums(
        join_cells(df, offsets_df, cell_keys), value_col, fine_col
    )


def join_cells(df: DataFrame, cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join to ``cells_df``, which has one row per ``keys``, and add the join key as ``cell``."""
    # A struct key makes the join null-safe. Nullable fields on both sides avoid an implicit cast,
    # so a window partitioned by cell can reuse the join's shuffle.
    join_key = F.struct(*keys).cast(df.select(*keys).schema.simpleString())
    return df.withColumn("cell", join_key).join(
        cells_df.withColumn("cell", join_key).drop(*keys), "cell"
    )


def add_local_prefix_sums(
    df: DataFrame, value_col: str, *order_cols: Column | str
) -> DataFrame:
    """Increment ``before`` by the exclusive prefix sum of ``value_col`` within each ``cell``."""
    preceding_rows = (
        Window.partitionBy("cell")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Cast back to the input type: Spark widens decimals on each sum and would eventually lose scale.
    data_type = df.schema[value_col].dataType
    local_sum = F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0)).cast(
        data_type
    )
    return df.withColumn("before", (F.col("before") + local_sum).cast(data_type)).drop(
        "cell"
    )
