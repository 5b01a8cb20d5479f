"""Wrappers for Python scalar UDFs, user-defined aggregates and grouped map functions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, StructType

from martkit.operators.joins import skew_aware_lookup_join
from martkit.session import rows_per_task, task_count
from martkit.storage import materialize


@dataclass(frozen=True)
class RowFunction:
    """A scalar UDF over one row's values, with null represented as None.

    ``vectorized`` is an optional pandas Series-to-Series implementation. Set ``repeatable`` to
    False if the function is nondeterministic, so that Spark neither duplicates nor reorders calls.
    """

    function: Callable[..., Any]
    result_type: str
    vectorized: Callable[..., pd.Series] | None = None
    repeatable: bool = True

    def by_row(self, *columns: Column | str) -> Column:
        """Call the function once per row; the rows still reach Python in Arrow batches."""
        return self._row_udf()(*columns)

    def by_batch(self, *columns: Column | str) -> Column:
        """Call ``vectorized`` once per batch, falling back to per-row calls if it is not set."""
        return self._batch_udf()(*columns)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function as a SQL UDF under ``name``."""
        spark.udf.register(name, self._batch_udf())

    def _row_udf(self) -> Callable[..., Column]:
        function = self.function
        return self._udf(
            lambda *arrays: list(map(function, *(a.to_pylist() for a in arrays)))
        )

    def _batch_udf(self) -> Callable[..., Column]:
        vectorized = self.vectorized
        if vectorized is None:
            return self._row_udf()
        return self._udf(
            lambda *arrays: vectorized(*(array.to_pandas() for array in arrays))
        )

    def _udf(self, batch_func: Callable[..., Any]) -> Callable[..., Column]:
        """Always build an Arrow UDF, since UDFs of one eval type share a Python round trip."""
        arrow_type = to_arrow_type(DataType.fromDDL(self.result_type))

        def evaluate(*arrays: pa.Array) -> pa.Array:
            return pa.array(batch_func(*arrays), arrow_type)

        udf = F.arrow_udf(evaluate, self.result_type)
        return udf if self.repeatable else udf.asNondeterministic()


@dataclass(frozen=True)
class Aggregate:
    """An aggregate defined by four functions over a picklable state; ``add`` gets None for null.

    States are mergeable, so each task pre-aggregates its own rows and only states are shuffled.
    """

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str

    def partial_states(
        self, df: DataFrame, keys: Sequence[str], input_col: str
    ) -> DataFrame:
        """Pre-aggregate each partition into ``keys``, ``state`` and ``rows`` without a shuffle."""
        max_groups = rows_per_task(df.sparkSession)
        start, add = self.start, self.add

        def to_record_batch(
            buffers: dict[tuple, list], input_schema: pa.Schema
        ) -> pa.RecordBatch:
            key_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*buffers), input_schema.types)
            ]
            states = pa.array(
                [pickle.dumps(state) for state, _ in buffers.values()], pa.binary()
            )
            counts = pa.array([count for _, count in buffers.values()], pa.int64())
            return pa.record_batch(
                [*key_arrays, states, counts], [*keys, "state", "rows"]
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers: dict[tuple, list] = {}
            for batch in batches:
                *key_values, values = (array.to_pylist() for array in batch.columns)
                for key, value in zip(
                    zip(*key_values) if keys else [()] * len(values), values
                ):
                    buffer = buffers.get(key) or buffers.setdefault(key, [start(), 0])
                    buffer[0] = add(buffer[0], value)
                    buffer[1] += 1
                if len(buffers) >= max_groups:
                    yield to_record_batch(buffers, batch.schema)
                    buffers = {}
            if buffers:
                yield to_record_batch(buffers, batch.schema)

        schema = StructType([df.schema[key] for key in keys])
        input_df = df.select(*keys, F.col(input_col).alias("_value"))
        return input_df.mapInArrow(
            aggregate_partition, schema.add("state", "binary").add("rows", "long")
        )

    def of_states(self, state_col: Column | str = "state") -> Column:
        """Return the aggregate expression that merges and finalises `partial_states`."""
        return self._udf()(state_col)

    def by_group(
        self, df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Return one row per group: its aggregate as ``output_col`` and size as ``group_rows``."""
        states = self.partial_states(df, keys, input_col)
        group_size = F.arrow_udf(_total, "bigint")("rows")
        return states.groupBy(*keys).agg(
            self.of_states().alias(output_col), group_size.alias("group_rows")
        )

    def running(
        self, stream: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Stream each key's running aggregate as ``output_col``, updated every micro-batch.

        A key's task merges one partial state per input task, however many rows the key has.
        """
        start = self.start
        merge = self.merge
        finish = self.finish

        def update_state(
            key: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
        ) -> Iterator[pd.DataFrame]:
            state = pickle.loads(group_state.get[0]) if group_state.exists else start()
            for batch in batches:
                state = reduce(merge, map(pickle.loads, batch["state"]), state)
            group_state.update((pickle.dumps(state),))
            yield pd.DataFrame([(*key, finish(state))], columns=[*keys, output_col])

        output_schema = StructType([stream.schema[key] for key in keys])
        output_schema.add(output_col, DataType.fromDDL(self.result_type))
        grouped_states = self.partial_states(stream, keys, input_col).groupBy(*keys)
        return grouped_states.applyInPandasWithState(
            update_state,
            output_schema,
            "state binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the aggregate under ``name`` for use in SQL, including over windows.

        Pass the ``state`` column of `partial_states` when groups may be large. A column of raw
        non-binary values also works, but Spark then passes each entire group in a single call.
        """
        spark.udf.register(name, self._udf())

    def _udf(self) -> Callable[..., Column]:
        start = self.start
        add = self.add
        merge = self.merge
        finish = self.finish

        def evaluate(column: pa.Array) -> Any:
            if pa.types.is_binary(column.type):
                return finish(
                    reduce(merge, map(pickle.loads, column.to_pylist()), start())
                )
            return finish(reduce(add, column.to_pylist(), start()))

        return F.arrow_udf(evaluate, self.result_type)


def _total(counts: pa.Array) -> int:
    return counts.sum().as_py()


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    aggregate: Aggregate,
    output_col: str,
) -> DataFrame:
    """Add the group's aggregate (``output_col``) and size (``group_rows``) to every row."""
    aggregated_df = materialize(
        aggregate.by_group(df, keys, input_col, output_col)
    ).frame
    return skew_aware_lookup_join(df, aggregated_df, keys, "group_rows")


@dataclass(frozen=True)
class GroupFunction:
    """A grouped map function from a group's pandas DataFrame to one with ``result_columns``.

    By default, each group is processed in a single task regardless of size. Set ``splittable`` if
    processing a group in chunks gives the same rows, such as when the function depends on other
    rows only through a precomputed group aggregate. Large groups are then salted across tasks.
    """

    function: Callable[[pd.DataFrame], pd.DataFrame]
    result_columns: str
    splittable: bool = False


def map_groups(
    df: DataFrame, keys: Sequence[str], group_func: GroupFunction
) -> DataFrame:
    """Apply ``group_func`` to each group and prepend the ``keys`` columns to its output.

    For a splittable function, ``df`` needs ``group_rows`` from `with_group_aggregate`, and a
    ``row_id`` to derive the salt from. Neither column is passed to the function.
    """
    salt = F.lit(0)
    if group_func.splittable:
        num_buckets = F.ceil(F.col("group_rows") / rows_per_task(df.sparkSession))
        salt = F.pmod(F.xxhash64("row_id"), num_buckets)
    salted_df = df.withColumn("_piece", salt).drop("row_id", "group_rows")
    result_schema = StructType.fromDDL(group_func.result_columns)
    function = group_func.function
    arrow_schema = to_arrow_schema(result_schema)

    def apply(key: tuple, group: pa.Table) -> pa.Table:
        result_pdf = function(group.drop_columns([*keys, "_piece"]).to_pandas())
        key_arrays = [pa.repeat(value, len(result_pdf)) for value in key[:-1]]
        result_arrays = [
            pa.array(result_pdf[field.name], field.type) for field in arrow_schema
        ]
        return pa.table([*key_arrays, *result_arrays], [*keys, *arrow_schema.names])

    output_schema = StructType([*(df.schema[key] for key in keys), *result_schema])
    # The cost is per call, not per byte, so small partitions must not be coalesced.
    repartitioned_df = salted_df.repartition(
        task_count(df.sparkSession), *keys, "_piece"
    )
    return repartitioned_df.groupBy(*keys, "_piece").applyInArrow(apply, output_schema)
