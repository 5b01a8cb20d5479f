"""Ranks, running totals and exact quantiles without sorting a large group in a single task.

A plain window sorts each group in a single task. Here rows are first aggregated by value, and
high-cardinality values are range-partitioned into slices at sampled quantiles. One window sums
within each slice, and a second window over one summary row per slice provides the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martkit.session import rows_per_task, task_count
from martkit.storage import MaterializedTable, checkpoint_to_scratch, materialize

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 200
_REPEATS_PER_CHUNK = 10_000
_MAX_REPEATS_WITHOUT_SHUFFLE = 100
# monotonically_increasing_id stores the position within the partition in its low 33 bits.
_POSITION_MASK = 2**33 - 1


def running_totals(
    df: DataFrame, value_col: str, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute running totals of ``weights`` per ``by`` group, ordered by ascending ``value_col``.

    ``df`` must have one row per group and value. Values are numbers or timestamps, and nulls sort
    last. Each weight column ``w`` adds ``w_before`` (the sum over smaller values) and ``w_total``
    (the group sum). ``previous_value`` and ``next_value`` are the adjacent values in the group.
    """
    return _running_totals(materialize(df), value_col, weights, by)


def _running_totals(
    table: MaterializedTable, value_col: str, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    if table.rows > rows_per_task(table.frame.sparkSession):
        return _totals_by_slice(
            _with_slice_id(table, value_col), value_col, weights, by
        )
    window = _ascending_window(by, value_col)
    return table.frame.withColumns(
        {
            **_running_total_columns(weights, window),
            "previous_value": F.lag(value_col).over(window),
            "next_value": F.lead(value_col).over(window),
        }
    )


def _ascending_window(by: Sequence[str], value_col: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(F.asc_nulls_last(value_col))


def _sum_preceding(weight: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))


def _running_total_columns(
    weights: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{f"{weight}_before": _sum_preceding(weight, window) for weight in weights},
        **{f"{weight}_total": F.sum(weight).over(full_window) for weight in weights},
    }


def _with_slice_id(table: MaterializedTable, value_col: str) -> DataFrame:
    """Bucket ``value_col`` by range into ``_slice``. Sampling affects balance, not results."""
    n_slices = _SLICES_PER_TASK * task_count(table.frame.sparkSession)
    keyed = table.frame.withColumn("_key", F.col(value_col).cast("double") + 0.0)
    sample = keyed.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / table.rows), seed=0)
    bounds = sample.approxQuantile(
        "_key", [i / n_slices for i in range(1, n_slices)], 0.1 / n_slices
    )
    splits = sorted({-math.inf, 0.0, math.inf, *bounds})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_slice", handleInvalid="keep"
    )
    return bucketizer.transform(keyed).withMetadata("_slice", {}).drop("_key")


def _totals_by_slice(
    sliced: DataFrame, value_col: str, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    # A struct join key also matches null groups, and lets the join reuse the window's shuffle.
    slice_key = F.struct(*by, "_slice").alias("_cell")
    summary_window = _ascending_window(by, "_slice")
    summaries = sliced.groupBy(*by, "_slice").agg(
        F.min(value_col).alias("_lowest"),
        F.max(value_col).alias("_highest"),
        *[F.sum(weight).alias(weight) for weight in weights],
    )
    offsets = summaries.select(
        slice_key,
        *[
            col.alias(name)
            for name, col in _running_total_columns(weights, summary_window).items()
        ],
        F.lag("_highest").over(summary_window).alias("previous_value"),
        F.lead("_lowest").over(summary_window).alias("next_value"),
    )
    window = _ascending_window(["_cell"], value_col)
    with_offsets = sliced.select("*", slice_key).join(offsets, "_cell")
    return with_offsets.withColumns(
        {
            **{
                f"{w}_before": F.col(f"{w}_before") + _sum_preceding(w, window)
                for w in weights
            },
            "previous_value": F.coalesce(
                F.lag(value_col).over(window), "previous_value"
            ),
            "next_value": F.coalesce(F.lead(value_col).over(window), "next_value"),
        }
    ).drop("_cell", "_slice")


def _store_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> MaterializedTable:
    return materialize(df.groupBy(*by, value_col).agg(F.count("*").alias("copies")))


def rank_values(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct value, with its count ``copies`` and running totals."""
    return _running_totals(
        _store_value_counts(df, value_col, by), value_col, ["copies"], by
    )


def rank_rows(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Like `rank_values`, but per input row; ``place`` is the 1-based row number in the group."""
    counts = _store_value_counts(df, value_col, by)
    exploded = explode_copies(
        _running_totals(counts, value_col, ["copies"], by), counts.frame
    )
    return exploded.withColumn("place", F.col("copies_before") + F.col("copy") + 1)


def explode_copies(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, skipping the `repeat_rows` shuffle if all counts are small.

    The size check reads ``counts``, the materialized table that ``df`` gets ``copies`` from.
    """
    if counts.filter(F.col("copies") > _MAX_REPEATS_WITHOUT_SHUFFLE).count():
        return repeat_rows(df, "copies")
    return df.withColumn("copy", F.expr("explode(sequence(0L, copies - 1))"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), with a 0-based index in ``copy``.

    Counts are split into chunks, which are repartitioned across all tasks before being exploded.
    """
    last_index = F.col(count_col) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), last_index, F.lit(_REPEATS_PER_CHUNK)
    )
    chunks = df.withColumn("_first", F.explode(chunk_starts))
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (_REPEATS_PER_CHUNK - 1), last_index)
    )
    repartitioned = chunks.repartition(task_count(df.sparkSession))
    return repartitioned.withColumn("copy", F.explode(indices)).drop("_first")


def exact_quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate `rank_values` output to the value at 1-based position ceil(q * n)."""
    scaled_rank = (F.col("copies_before") + F.col("copies")) * q.denominator
    return F.min(
        F.when(scaled_rank >= F.col("copies_total") * q.numerator, F.col(value_col))
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based row index by ``order_by``. Output is sorted within and across partitions.

    Rows that tie on ``order_by`` go to the same partition, so end it with a unique column if
    there can be many ties.
    """
    num_partitions = num_partitions or task_count(df.sparkSession)
    # Checkpoint so that counting and indexing use the same sampled range boundaries.
    partitioned = df.repartitionByRange(num_partitions, *order_by)
    sorted_df = checkpoint_to_scratch(partitioned.sortWithinPartitions(*order_by))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
    )
    offsets = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return sorted_df.withColumn(index_col, offsets[F.spark_partition_id()] + position)
