"""Union and compare DataFrames as bags (multisets): nulls compare equal and duplicates count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union with `stack`, prepending ``label_col`` with the key of each row's source DataFrame."""
    return stack(df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items())


def pre_aggregate_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch and add a ``copies`` count, without a shuffle.

    Streaming joins and ``dropDuplicates`` shuffle all duplicates of a row to one task. This
    stateless pre-aggregation reduces them to one row per Arrow batch first.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return df.mapInArrow(
        aggregate_batches, StructType(list(df.schema)).add("copies", "long")
    )


def bag_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its ``in_left`` and ``in_right`` counts.

    Any set or multiset operation can be derived from these two counts with a single shuffle.
    """
    combined = union_with_label({True: left, False: right}, "_left")
    return combined.groupBy(left.columns).agg(
        F.count_if("_left").alias("in_left"),
        F.count_if(~F.col("_left")).alias("in_right"),
    )


def changed_rows(left: DataFrame, right: DataFrame, group_col: str) -> DataFrame:
    """Count the rows in the multiset symmetric difference, grouped by ``group_col``."""
    count_diff = F.abs(F.col("in_left") - F.col("in_right"))
    return (
        bag_counts(left, right)
        .groupBy(group_col)
        .agg(F.sum(count_diff).alias("changed_rows"))
    )


def bag_checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum aggregate that does not require shuffling rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *[F.isnull(column) for column in columns])
    return F.sum(row_hash.cast("decimal(28, 0)"))
