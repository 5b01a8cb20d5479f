"""Exact top-k maximum inner product search without scoring all pairs.

The candidates with the largest norms account for most top matches. A fixed number of them are sent
to every task to establish a score threshold for each query. The rest are clustered into cells
around sampled centres. A cell's centre, radius and maximum norm give an upper bound on its scores,
so each query probes only the cells whose bound exceeds its threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from martkit.operators.blocks import to_list_array, to_numpy
from martkit.operators.ranking import repeat_rows
from martkit.reporting import log_metrics
from martkit.session import rows_per_task, task_count
from martkit.storage import materialize

_TOP_MATCHES_SCHEMA = (
    "id bigint, vector array<double>, match_ids array<bigint>, scores array<double>"
)
# Scores are stored in a dense numeric array, so a task can hold many more scores than rows.
_SCORES_PER_ROW = 64
_CELLS_PER_BLOCK = 8
_QUERIES_PER_CHUNK = 1000


def find_top_matches(
    queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` matches per query as ``id``, ``match_id``, ``score`` and ``place``.

    Both inputs need ``id`` and ``vector`` columns. ``candidates_df`` is scanned several times, so
    materialize it first.
    """
    block_size = math.isqrt(_SCORES_PER_ROW * rows_per_task(queries_df.sparkSession))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norms_df = candidates_df.select("id", "vector", norm.alias("length"))
    top_norm_df = with_norms_df.orderBy(F.desc("length"), F.desc("id")).limit(
        max(block_size, k)
    )
    seeds = top_norm_df.toArrow()

    def score_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from _select_top_matches(k, chunk, seeds).to_batches()

    matches_df = queries_df.select("id", "vector").mapInArrow(
        score_seeds, _TOP_MATCHES_SCHEMA
    )
    if num_remaining := candidates_df.count() - seeds.num_rows:
        cutoff = F.struct(
            *(F.lit(seeds[key][-1].as_py()).alias(key) for key in ("length", "id"))
        )
        remaining_df = with_norms_df.filter(F.struct("length", "id") < cutoff)
        num_cells = min(
            math.ceil(_CELLS_PER_BLOCK * num_remaining / block_size), block_size
        )
        matches_df = materialize(matches_df).frame
        matches_df = matches_df.union(
            _search_cells(matches_df, remaining_df, num_cells, block_size, k)
        )
    rank_window = Window.partitionBy("id").orderBy(F.desc("score"), "match_id")
    return (
        matches_df.select("id", F.inline(F.arrays_zip("match_ids", "scores")))
        .toDF("id", "match_id", "score")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )


def _search_cells(
    seed_matches_df: DataFrame,
    candidates_df: DataFrame,
    num_cells: int,
    block_size: int,
    k: int,
) -> DataFrame:
    """Find the top matches in each cell that survives pruning, splitting large cells into tiles."""
    sample_df = candidates_df.orderBy(F.xxhash64("id")).limit(num_cells)
    centres = to_numpy(sample_df.toArrow()["vector"])
    schema = (
        "id bigint, vector array<double>, length double, cell bigint, distance double"
    )
    members_df = materialize(
        candidates_df.mapInArrow(partial(_assign_cells, centres), schema)
    ).frame
    cell_stats = (
        members_df.groupBy("cell").agg(F.max("distance"), F.max("length")).toArrow()
    )
    cell_ids, radii, max_norms = map(to_numpy, cell_stats.columns)
    index = _CellIndex(cell_ids, centres[cell_ids], radii, max_norms)
    probes = materialize(
        seed_matches_df.mapInArrow(
            index.visits, "id bigint, vector array<double>, cell bigint"
        )
    )
    log_metrics("best matches", cells=len(cell_ids), visits=probes.rows)

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias(f"{block_col}s")
        )

    # Safe to broadcast: there are at most ``num_cells`` rows, which never exceeds ``block_size``.
    block_counts_df = count_blocks(probes.frame, "query_block").join(
        count_blocks(members_df, "member_block"), "cell"
    )
    block_counts_df, tile_keys = F.broadcast(materialize(block_counts_df).frame), [
        "cell",
        "query_block",
        "member_block",
    ]

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        blocked_df = df.join(block_counts_df, "cell").withColumn(
            block_col, F.pmod(F.xxhash64("id"), f"{block_col}s")
        )
        replicated_df = repeat_rows(
            blocked_df, f"{other_block_col}s"
        ).withColumnRenamed("copy", other_block_col)
        partitioned_df = replicated_df.repartition(
            task_count(df.sparkSession), *tile_keys
        )
        return partitioned_df.select("id", "vector", *tile_keys).groupBy(tile_keys)

    query_tiles = group_by_tile(probes.frame, "query_block", "member_block")
    tiles = query_tiles.cogroup(
        group_by_tile(members_df, "member_block", "query_block")
    )
    return tiles.applyInArrow(
        lambda queries, candidates: _select_top_matches(k, queries, candidates),
        _TOP_MATCHES_SCHEMA,
    )


def _assign_cells(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        vectors = to_numpy(chunk["vector"])
        cell_ids = (vectors @ centres.T - 0.5 * np.square(centres).sum(axis=1)).argmax(
            axis=1
        )
        distances = np.linalg.norm(vectors - centres[cell_ids], axis=1)
        yield chunk.append_column("cell", cell_ids).append_column("distance", distances)


@dataclass(frozen=True)
class _CellIndex:
    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query once per cell whose upper bound exceeds its lowest top-k score."""
        for chunk in _iter_chunks(batches):
            vectors = to_numpy(chunk["vector"])
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            ball_bounds = vectors @ self.centres.T + norms * self.radii
            thresholds = to_numpy(chunk["scores"]).min(axis=1, keepdims=True)
            row_idx, cell_idx = np.nonzero(
                np.minimum(ball_bounds, norms * self.longest) > thresholds
            )
            queries = chunk.select(["id", "vector"]).take(row_idx)
            yield queries.append_column("cell", self.numbers[cell_idx])


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _QUERIES_PER_CHUNK):
            yield batch.slice(offset, _QUERIES_PER_CHUNK)


def _select_top_matches(
    k: int, queries: pa.Table | pa.RecordBatch, candidates: pa.Table
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return pa.table({})
    k = min(k, candidates.num_rows)
    scores = to_numpy(queries["vector"]) @ to_numpy(candidates["vector"]).T
    top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
    return pa.table(
        {
            "id": queries["id"],
            "vector": queries["vector"].cast(pa.list_(pa.float64())),
            "match_ids": to_list_array(to_numpy(candidates["id"])[top_idx]),
            "scores": to_list_array(np.take_along_axis(scores, top_idx, axis=1)),
        }
    )
