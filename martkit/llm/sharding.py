"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no lookup table is needed. Adding a
shard moves a proportional share of keys to it and leaves all other keys in place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.corpus import unpack_row, pack_row
from martkit.llm.prefix_sums import hash_prefix_bucket, prefix_sums
from martkit.storage import SharedPath, write_and_read

# The multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + 1
        targets = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def _stable_hash(*key: Column | str) -> Column:
    """Hash the key as a string with XXH64, so widening the column type doesn't change the hash."""
    return F.xxhash64(F.concat_ws(" ", *key))


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any scalar type. Null hashes as an empty string."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(_stable_hash(key))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with equal keys, including null, go to the same shard. Slots are ordered by a hash of
    ``id_cols``, which defaults to ``doc_id``, or to the key if that column is missing. This gives
    each shard a deterministic pseudorandom order and spreads the numbering of a hot key, such as a
    source, across many tasks. Rows in a shard with equal ``id_cols`` get consecutive slots.
    """
    if id_cols is None:
        id_cols = ["doc_id" if "doc_id" in map(str.lower, df.columns) else key]
    sharded_df = df.select(
        pack_row(),
        shard_for_key(key, num_shards).alias("shard"),
        _stable_hash(*id_cols).alias("hash"),
    )
    bucketed_df = sharded_df.withColumns(
        {
            "slice": hash_prefix_bucket(df.sparkSession, "hash"),
            "one": F.lit(1).cast("bigint"),
        }
    )
    numbered_df = prefix_sums(bucketed_df, "one", "shard", ["slice", "hash"])
    return unpack_row(numbered_df.withColumnRenamed("before", "slot"), "shard", "slot")


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory and return the written data.

    Each shard is a subdirectory whose Parquet files are in slot order when read in filename order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_and_read(
        sorted_df, SharedPath(sharded_df.sparkSession, output_dir), "shard"
    )
