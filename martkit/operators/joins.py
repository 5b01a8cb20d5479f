"""Joins for skew that adaptive query execution (AQE) doesn't handle.

AQE splits a hot key based on the join's shuffle input size in bytes. It misses rows that
compress well, and can't split a side that is already partitioned (see `KeySalter`). It also
can't detect output skew in a many-to-many join (see `tiled_join` and `bucket_pairs`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import rows_per_task, task_count
from martkit.storage import MaterializedTable, materialize

# Salts are hash-partitioned, so several per task are needed for every task to receive data.
_SALTS_PER_TASK = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class KeySalter:
    """Salts only the hot values of a join key to distribute them across all tasks."""

    key: str
    hot_values: tuple
    width: int

    @classmethod
    def measure(cls, table: MaterializedTable, key: str) -> KeySalter:
        """Build a salter by detecting the hot values of ``key`` in ``table``."""
        if table.rows <= rows_per_task(table.frame.sparkSession):
            return cls(key, (), 1)
        return cls.of_counts(table.frame.groupBy(key).count(), key, "count")

    @classmethod
    def of_counts(cls, counts: DataFrame, key: str, count_col: str) -> KeySalter:
        """Build a salter from per-key row counts.

        At most one hot value per task is selected, since any less frequent value must have
        fewer rows than the per-task average.
        """
        num_tasks = task_count(counts.sparkSession)
        limit = rows_per_task(counts.sparkSession)
        hot_keys = (
            counts.filter(F.col(count_col) > limit)
            .orderBy(F.desc(count_col))
            .take(num_tasks)
        )
        return cls(
            key, tuple(row[key] for row in hot_keys), _SALTS_PER_TASK * num_tasks
        )

    @property
    def join_keys(self) -> list[str]:
        return [self.key, "_salt"] if self.hot_values else [self.key]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign one salt to each row on the skewed side of the join.

        The salt depends on the input partition ID, so even duplicate rows are distributed.
        """
        if not self.hot_values:
            return df
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(self.width))
        return df.withColumn("_salt", F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt on the lookup side of the join."""
        if not self.hot_values:
            return df
        max_salt = F.when(self._is_hot(), self.width - 1).otherwise(0)
        return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.col(self.key).isin(*self.hot_values)


def salted_join(
    table: MaterializedTable, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the hot values of ``key`` in ``table``."""
    salter = KeySalter.measure(table, key)
    return (
        salter.scatter(table.frame)
        .join(salter.replicate(lookup), salter.join_keys, how)
        .drop("_salt")
    )


def skew_aware_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted `null_safe_join` against a materialized lookup table.

    ``count_col`` in ``lookup`` holds the number of rows in ``df`` for each key. Hot-key rows are
    distributed across all tasks, whether or not the lookup table is broadcast.
    """
    df, lookup = (side.withColumn("_tag", F.xxhash64(*keys)) for side in (df, lookup))
    salter = KeySalter.of_counts(lookup.select("_tag", count_col), "_tag", count_col)
    salted = (
        side.drop("_tag") for side in (salter.scatter(df), salter.replicate(lookup))
    )
    return null_safe_join(*salted, [*keys, *salter.join_keys[1:]], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner many-to-many join with the output roughly balanced across tasks.

    For hot keys, both sides are split into blocks by row hash, and each pair of blocks (a tile)
    becomes a separate join key. Rows should be distinct within each side. Both sides are read
    twice, so materialize them first if they are expensive to compute.
    """
    spark = left.sparkSession
    rows_per_block = math.isqrt(rows_per_task(spark))
    all_keys = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    block_counts = all_keys.groupBy(key).agg(
        F.ceil(F.count_if("_left") / rows_per_block).alias("_left_blocks"),
        F.ceil(F.count_if(~F.col("_left")) / rows_per_block).alias("_right_blocks"),
    )
    hot_keys = materialize(
        block_counts.filter(F.greatest("_left_blocks", "_right_blocks") > 1)
    )
    tile_keys = []
    if hot_keys.rows:
        tile_keys = ["_left_block", "_right_block"]
        left = _assign_tiles(
            left, hot_keys.frame, key, own="_left_block", other="_right_block"
        )
        right = _assign_tiles(
            right, hot_keys.frame, key, own="_right_block", other="_left_block"
        )
    num_partitions = task_count(spark)
    left, right = (
        side.repartition(num_partitions, key, *tile_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), [key, *tile_keys]).drop(*tile_keys)


def _assign_tiles(
    df: DataFrame, hot_keys: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    def block_count(block_col: str) -> Column:
        return F.coalesce(F.col(f"{block_col}s"), F.lit(1))

    matched = df.join(hot_keys, key, "left").filter(block_count(other) > 0)
    return matched.select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), block_count(own)).alias(own),
        F.explode(F.sequence(F.lit(0), block_count(other) - 1)).alias(other),
    )


def bucket_pairs(
    members: DataFrame, bucket_col: str, id_col: str, details: DataFrame | None = None
) -> DataFrame:
    """Self-join ``members`` within each bucket, suffixing the other columns with ``_a`` and ``_b``.

    ``id_col`` must be unique within a bucket, and side a has the smaller ID. Single-member buckets
    are dropped before the join, and large buckets are split into tiles across tasks. ``members``
    is read twice, so materialize it first if it is expensive to compute. Put wide columns in
    ``details``, which is keyed by ``id_col`` and joined only for multi-member buckets.
    """
    spark = members.sparkSession
    num_blocks = F.ceil(F.col("count") / math.isqrt(rows_per_task(spark)))
    shared_buckets = members.groupBy(bucket_col).count().filter("count > 1")
    shared_buckets = materialize(
        shared_buckets.select(bucket_col, num_blocks.alias("_blocks"))
    )
    candidates = members.join(shared_buckets.frame, bucket_col)
    if details is not None:
        candidates = candidates.join(details, id_col)
    payload_cols = [*candidates.drop(bucket_col, "_blocks").columns, "_block"]
    tile_keys = [bucket_col, "_low", "_high"]
    tiled = (
        candidates.withColumn("_block", F.pmod(F.xxhash64(id_col), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns(
            {
                "_low": F.least("_block", "_other"),
                "_high": F.greatest("_block", "_other"),
            }
        )
        .select(*tile_keys, *payload_cols)
        .repartition(task_count(spark), *tile_keys)
    )
    a, b = (
        tiled.withColumnsRenamed({c: f"{c}_{side}" for c in payload_cols})
        for side in "ab"
    )
    return (
        a.join(b.hint("merge"), tile_keys)
        .filter(f"{id_col}_a < {id_col}_b AND (_low = _high OR _block_a != _block_b)")
        .drop(*tile_keys, "_block_a", "_block_b")
    )
