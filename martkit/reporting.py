"""Log job metrics and build small DataFrames from driver-side results."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOG = logging.getLogger("martkit")


def log_metrics(label: str, **figures: Any) -> None:
    """Log job metrics as JSON and expose them to handlers as the log record's ``figures``."""
    LOG.info(
        "%s %s",
        label,
        json.dumps(figures, default=_to_serializable),
        extra={"figures": figures},
    )


def _to_serializable(value: Any) -> Any:
    return value.tolist() if isinstance(value, (np.ndarray, np.generic)) else str(value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. model coefficients) that needs no Spark task to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    return create_local_df(spark, [], ddl)
