"""Helpers for reading document tables and adding operator results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.llm.spans import run_starts
from martkit.session import configure_session

# Process texts in slices of about this size to keep intermediate arrays small.
SLICE_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with internal columns."""
    return F.struct("*").alias("row")


def unpack_row(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `pack_row` struct and add ``result_columns``, replacing columns of the same name."""
    names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns.update({name: F.col(name) for name in result_columns})
    return packed_df.select(*columns.values())


def make_text_udf(
    compute: Callable[..., dict], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, and optional extra columns, to a struct.

    ``compute`` receives a list of complete texts as bytes and one list per extra column. It returns
    a dict with a sequence of values for each field in ``schema_ddl``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                compute(*(array[row_slice].to_pylist() for array in arrays)),
                schema=arrow_schema,
            )
            for row_slice in slice_by_bytes(arrays[0], slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    udf = F.arrow_udf(process_batch, spark_schema)
    return lambda text, *extra_columns: udf(as_bytes(text), *extra_columns)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``slice_bytes``, not counting each one's first row."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(slice_ids).tolist(), len(texts)])
    )


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns so that downstream filters don't recompute the struct."""
    return F.inline(F.array(struct))
