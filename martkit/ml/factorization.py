"""Rating matrix factorization using alternating least squares (ALS).

Account and movie factors are both stored as DataFrames. To solve one side (the owners), each block
of ratings receives the factors of the other side (the partners) and returns partial normal
equations. These are additive, so the ratings of a very popular movie can be spread over many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.draws import standard_normal
from martkit.ml.fitting import SEED
from martkit.ml.kernels import gram_matrix
from martkit.ml.table_models import TrainingBlocks, Vectors, block_count
from martkit.operators.blocks import to_list_array, to_numpy
from martkit.operators.joins import KeySalter
from martkit.storage import MaterializedTable, materialize

_FACTORS_SCHEMA = "id bigint, vector array<double>"
# Per-rating cost of one pass, relative to the per-row cost of an aggregation.
_RATING_COST = 4


@dataclass(frozen=True)
class Factors:
    """Account and movie latent factors, as DataFrames with ``id`` and ``vector`` columns."""

    accounts: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        for side, factors in vars(self).items():
            factors.write.parquet(f"{path}/{side}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Factors:
        reader = spark.read.schema(_FACTORS_SCHEMA)
        return cls(reader.parquet(f"{path}/accounts"), reader.parquet(f"{path}/movies"))


def factorize(
    ratings_df: DataFrame,
    rank: int,
    num_iterations: int,
    penalty: float,
    implicit: bool = False,
) -> Factors:
    """Fit ALS factors to distinct (``account_id``, ``movie_id``) pairs with a ``rating``.

    The regularization ``penalty`` is scaled by each account's and movie's rating count. With
    ``implicit``, a positive rating indicates a preference and its magnitude sets the confidence
    (Hu, Koren and Volinsky, 2008).
    """
    if num_iterations < 1:
        raise ValueError("there must be at least one round")
    ratings = materialize(ratings_df.select("account_id", "movie_id", "rating"))
    account_blocks = _blocks(ratings, "account_id", "movie_id")
    movie_blocks = _blocks(ratings, "movie_id", "account_id")

    def solve_factors(blocks: TrainingBlocks, partners: DataFrame) -> DataFrame:
        unrated = np.zeros((rank, rank))
        if implicit:
            partners = materialize(partners).frame
            unrated = gram_matrix(partners.select("vector"), rank)
        packed_size = rank * (rank + 3) // 2
        equations = blocks.sum_parts(
            partners, partial(_build_normal_equations, penalty, implicit), packed_size
        )
        return equations.mapInArrow(
            partial(_solve_normal_equations, unrated), _FACTORS_SCHEMA
        )

    # Initialize all movie factors near a common direction to capture each account's mean rating.
    noise = (0.1 * standard_normal(SEED, f"factor {i}", "id") for i in range(1, rank))
    movie_ids = ratings.frame.selectExpr("movie_id AS id").distinct()
    movie_factors = movie_ids.withColumn("vector", F.array(F.lit(1.0), *noise))
    for _ in range(num_iterations - 1):
        movie_factors = materialize(
            solve_factors(movie_blocks, solve_factors(account_blocks, movie_factors))
        ).frame
    account_factors = materialize(solve_factors(account_blocks, movie_factors)).frame
    return Factors(
        account_factors, materialize(solve_factors(movie_blocks, account_factors)).frame
    )


def _blocks(
    ratings: MaterializedTable, owner_col: str, partner_col: str
) -> TrainingBlocks:
    """Partition ratings into blocks by ``owner_col``, salting keys too large for one block."""
    salter = KeySalter.measure(ratings, owner_col)
    salted_df = salter.scatter(ratings.frame).select(
        owner_col, partner_col, "rating", F.hash(*salter.join_keys)
    )
    num_blocks = block_count(ratings.frame.sparkSession, ratings.rows, _RATING_COST)
    rows = salted_df.toDF("owner", "partner", "rating", "draw")
    return TrainingBlocks(
        materialize(rows).frame, F.col("draw"), num_blocks, F.array("partner")
    )


def _build_normal_equations(
    penalty: float, implicit: bool, rows: pa.Table, partners: Vectors
) -> Vectors:
    """Return each owner's normal equations as the upper triangle of the augmented matrix [A | b]."""
    owner_ids, owner_indices = np.unique(rows["owner"].to_numpy(), return_inverse=True)
    ratings = rows["rating"].to_numpy()
    factors = partners.values[partners.rows_of(rows["partner"])].T.copy()
    if implicit:
        columns = [*(factors * np.abs(ratings)), np.where(ratings > 0, 1 + ratings, 0)]
    else:
        columns = [*factors, ratings]
    entries = [
        np.bincount(owner_indices, factors[i] * columns[j] + penalty * (i == j))
        for i, j in zip(*np.triu_indices(len(factors), m=len(columns)))
    ]
    return Vectors(pa.array(owner_ids), np.column_stack(entries))


def _solve_normal_equations(
    unrated: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rank = len(unrated)
    for batch in batches:
        augmented = np.zeros((batch.num_rows, rank, rank + 1))
        augmented[:, *np.triu_indices(rank, m=rank + 1)] = to_numpy(batch["vector"])
        upper = augmented[:, :, :-1]
        # Inflate the diagonal: a huge rating can round away the penalty, leaving a singular matrix.
        matrices = (upper + np.triu(upper, 1).mT + unrated) * (1 + 1e-12 * np.eye(rank))
        vectors = np.linalg.solve(matrices, augmented[:, :, -1:])[:, :, 0]
        yield pa.record_batch([batch["id"], to_list_array(vectors)], ["id", "vector"])
