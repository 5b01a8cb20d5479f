"""Distributed sums of NumPy statistics, used for the single pass in each model fit iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED_BATCH_COLUMN = "_packed_batch"


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column to a vector (numbers) or matrix (equal-length lists)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    rows: DataFrame,
    stat_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``stat_fn`` over the Arrow batches of ``rows``, returning zeros for empty input.

    ``stat_fn`` must return an array of ``shape``. Each task computes a partial sum and Spark
    aggregates them, so only one array is collected. ``rows`` may come from `cached_batches`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in unpack_batches(batches):
            total += stat_fn(batch)
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = rows.mapInArrow(sum_partition, "cell bigint, part double")
    indices, sums = partial_sums.groupBy("cell").agg(F.sum("part")).toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def sum_over_blocks(
    rows: DataFrame, stat_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Like `sum_over_batches`, but ``stat_fn`` takes one NumPy array per column."""
    return sum_over_batches(
        rows, lambda batch: stat_fn(*map(to_numpy, batch.columns)), shape
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cached_batches(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache ``rows`` as serialized Arrow batches to avoid row-by-row conversion on later passes."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            yield pa.record_batch(
                {_PACKED_BATCH_COLUMN: [sink.getvalue().to_pybytes()]}
            )

    return cached(rows.mapInArrow(serialize_batches, f"{_PACKED_BATCH_COLUMN} binary"))


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's non-empty batches, deserializing any that come from `cached_batches`."""
    for batch in batches:
        if batch.schema.names == [_PACKED_BATCH_COLUMN]:
            for serialized in batch[_PACKED_BATCH_COLUMN]:
                yield from unpack_batches(pa.ipc.open_stream(serialized.as_buffer()))
        elif batch.num_rows:
            yield batch
