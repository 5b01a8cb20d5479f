"""Distributed training of models too large for one machine, stored as ``(id, vector)`` tables.

Training rows are assigned to blocks once. On each iteration, a block receives only the vectors for
the ids it references and returns a partial result per id, which Spark sums. This avoids skew: an id
that appears in a third of all rows costs one model row per block, like any other id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.blocks import to_list_array, to_numpy
from martkit.session import rows_per_task, task_count
from martkit.storage import materialize

# Startup overhead would dominate for smaller blocks.
_MIN_BLOCK_ROWS = 2000


@dataclass(frozen=True)
class Vectors:
    """Vectors keyed by id: a subset of the model, or one block's partial results."""

    ids: pa.Array
    values: np.ndarray

    def rows_of(self, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the row index of each id, or -1 if it is not in the model."""
        return pc.index_in(ids, self.ids).fill_null(-1).to_numpy()


def block_count(spark: SparkSession, rows: int, cost_factor: int = 1) -> int:
    """Return the block count for ``rows``, given per-row cost relative to a simple aggregation."""
    return max(
        1, math.ceil(rows / max(rows_per_task(spark) / cost_factor, _MIN_BLOCK_ROWS))
    )


class TrainingBlocks:
    """Training ``rows`` partitioned into ``count`` blocks by ``partition_hash``.

    ``ids`` is an array column of the model ids that each row references.
    """

    def __init__(
        self, rows: DataFrame, partition_hash: Column, count: int, ids: Column
    ) -> None:
        self._width = min(count, task_count(rows.sparkSession))
        self._rows = rows.withColumn(
            "block", F.pmod(partition_hash, F.lit(count)).cast("int")
        )
        self._needs = materialize(
            self._rows.select("block", F.explode(ids).alias("id")).distinct()
        ).frame

    def sum_parts(
        self,
        model: DataFrame,
        partial_fn: Callable[[pa.Table, Vectors], Vectors],
        vector_size: int,
    ) -> DataFrame:
        """Apply ``partial_fn`` to each block and sum the resulting vectors element-wise by id."""
        sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(vector_size))
        partials = self.apply(
            model, partial_fn, model.schema["id"].dataType.simpleString()
        )
        return partials.groupBy("id").agg(F.expr(f"array({sum_exprs}) AS vector"))

    def apply(
        self,
        model: DataFrame,
        block_fn: Callable[[pa.Table, Vectors], Vectors],
        id_type: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's rows and vectors, skipping blocks with no vectors."""

        def process_block(rows: pa.Table, vectors: pa.Table) -> pa.Table:
            if not vectors.num_rows:
                return pa.table({})
            vectors = vectors.sort_by("id")
            result = block_fn(
                rows,
                Vectors(vectors["id"].combine_chunks(), to_numpy(vectors["vector"])),
            )
            return pa.table({"id": result.ids, "vector": to_list_array(result.values)})

        rows, vectors = (
            df.repartitionById(self._width, "block").groupBy("block")
            for df in (self._rows, self._needs.join(model, "id"))
        )
        return rows.cogroup(vectors).applyInArrow(
            process_block, f"id {id_type}, vector array<double>"
        )


def sum_by_index(
    group_indices: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Sum the rows of ``values`` into ``count`` groups according to ``group_indices``."""
    return np.column_stack(
        [np.bincount(group_indices, col, count) for col in values.T]
    ).astype(float)
