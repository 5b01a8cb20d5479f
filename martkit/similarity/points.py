"""Radius and nearest-neighbour search over vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.vectors import squared_distance, squared_distance_to
from martkit.jobs import job
from martkit.operators.blocks import to_list_array, to_numpy
from martkit.operators.joins import bucket_pairs
from martkit.reporting import log_metrics
from martkit.similarity.copies import pairs_with_copies
from martkit.sources.points import DIMENSIONS, read_valid_points
from martkit.storage import MaterializedTable, materialize

DEFAULT_KEY = (0.5,) * DIMENSIONS
# Hypercube bucket widths, as multiples of the radius. In ten dimensions, each bucket has less than
# a tenth of the volume of the previous one.
_CUBE_WIDTHS = (3.0, 2.0, 1.5, 1.15, 0.9)


def find_pairs_within_radius(
    df: DataFrame, size: int, radius: float, recall: float = 0.99, seed: int = 7
) -> DataFrame:
    """Find pairs in ``df`` (``id``, ``content``) closer than ``radius``, with exact distances.

    Uses locality-sensitive hashing (LSH): randomly rotated and shifted grids partition the space
    into hypercube buckets, and only vectors in the same bucket are compared. Denser data gets
    narrower buckets, aiming for about one candidate pair per vector in each grid. At any width,
    enough grids are used that even a pair at the full radius collides with probability ``recall``.
    """

    def assign_buckets(vectors_df: DataFrame, width: float, grids: int) -> DataFrame:
        hash_vectors = partial(_hash_to_cubes, size, width * radius, grids, seed)
        hashed = materialize(
            vectors_df.mapInArrow(hash_vectors, "id bigint, cubes array<bigint>")
        )
        return hashed.frame.select("id", F.explode("cubes").alias("cube"))

    def find_pairs(deduped: MaterializedTable) -> DataFrame:
        for width in (width for width in _CUBE_WIDTHS if width * math.sqrt(size) >= 2):
            bucket_sizes_df = (
                assign_buckets(deduped.frame, width, 1).groupBy("cube").count()
            )
            num_candidates = (
                bucket_sizes_df.agg(F.expr("sum(count * (count - 1D) / 2)")).first()[0]
                or 0
            )
            if num_candidates <= deduped.rows:
                break
        # Collision probability is lowest when a pair's offset is spread evenly across all axes.
        collision_prob = (1 - 1 / (width * math.sqrt(size))) ** size
        grids = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        log_metrics(
            "close vectors",
            cube_radii=width,
            grids=grids,
            candidates_per_grid=num_candidates,
        )
        pairs_df = bucket_pairs(
            assign_buckets(deduped.frame, width, grids), "cube", "id", deduped.frame
        )
        distance = F.sqrt(squared_distance("content_a", "content_b", size)).alias(
            "distance"
        )
        distances_df = pairs_df.select("id_a", "id_b", distance)
        return distances_df.filter(F.col("distance") < radius).distinct()

    return pairs_with_copies(df, find_pairs)


def _hash_to_cubes(
    size: int, width: float, grids: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each vector to one hypercube bucket per grid."""
    rng = np.random.default_rng(seed)
    axes = np.hstack(
        [np.linalg.qr(rng.normal(size=(size, size))).Q for _ in range(grids)]
    )
    shifts = rng.uniform(size=grids * size)
    hash_multipliers = rng.integers(2**63, size=(grids, size)) | 1
    for batch in batches:
        scaled = np.clip(
            to_numpy(batch["content"]) @ axes / width + shifts, -(2.0**62), 2.0**62
        )
        grid_coords = np.floor(scaled).astype(np.int64).reshape(-1, grids, size)
        bucket_ids = (grid_coords * hash_multipliers).sum(axis=2) + np.arange(grids)
        yield pa.record_batch([batch["id"], to_list_array(bucket_ids)], ["id", "cubes"])


@job
def near_point_pairs(
    spark: SparkSession, data_dir: str, radius: float = 0.2
) -> DataFrame:
    """Find pairs of points closer than ``radius``, with high recall and no false positives."""
    points_df = read_valid_points(spark, data_dir).selectExpr(
        "point_id AS id", "features AS content"
    )
    return find_pairs_within_radius(points_df, DIMENSIONS, radius).toDF(
        "point_a", "point_b", "distance"
    )


@job
def nearest_points(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[float] = DEFAULT_KEY,
    neighbours: int = 10,
) -> DataFrame:
    """Return the nearest neighbours of ``key``.

    For a single query vector, an exact scan is cheaper than building an index.
    """
    distance = F.sqrt(squared_distance_to("features", key)).alias("distance")
    distances_df = read_valid_points(spark, data_dir).select("point_id", distance)
    return distances_df.orderBy("distance", "point_id").limit(neighbours)
