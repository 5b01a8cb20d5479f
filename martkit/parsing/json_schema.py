"""Nested schema inference for schemaless JSON records."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from martkit.jobs import job
from martkit.parsing.profiles import infer_field_types
from martkit.reporting import log_metrics
from martkit.sources.tables import read_table
from martkit.storage import output_folder, materialize

# The schema is built in driver memory, so the number of paths is capped.
MAX_SCHEMA_PATHS = 100_000
_ARRAY_ELEMENT = "[]"
_SPECIAL_CHAR_PATTERN = re.compile(r"[.\[\\]")
_TYPE_NAMES = {
    tuple: "struct",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "double",
}


def _parse_int(text: str) -> int | float:
    return (
        int(text) if len(text) <= 20 and -(2**63) <= int(text) < 2**63 else float(text)
    )


def _reject_constant(text: str) -> None:
    raise ValueError(f"{text} is no JSON value")


def _walk_values(record: tuple) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Yield the path segments and type name (None for null) of each value in a parsed record."""
    stack: list[tuple[tuple[str, ...], Any]] = [((), record)]
    while stack:
        segments, value = stack.pop()
        if isinstance(value, tuple):
            for name, child in value:
                escaped = _SPECIAL_CHAR_PATTERN.sub(
                    r"\\\g<0>", name.encode(errors="replace").decode()
                )
                stack.append(((*segments, f".{escaped}"), child))
        elif isinstance(value, list):
            stack += [((*segments, _ARRAY_ELEMENT), element) for element in value]
        if segments:
            yield segments, (
                None if value is None else _TYPE_NAMES.get(type(value), "bigint")
            )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the JSON values in each batch by path and type.

    Uses Python's JSON parser because Spark's parsers keep only one value of a duplicate key.
    """
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple, parse_int=_parse_int, parse_constant=_reject_constant
    )
    for batch in batches:
        counts: Counter = Counter()
        for text in batch[0].drop_null().to_pylist():
            try:
                record = decoder.decode(text)
            except (ValueError, RecursionError):
                continue
            if isinstance(record, tuple):
                counts.update(_walk_values(record))
        if counts:
            paths, type_names = zip(*counts)
            columns = [
                pa.array(paths),
                pa.array(type_names, pa.string()),
                list(counts.values()),
            ]
            yield pa.record_batch(columns, ["steps", "kind", "count"])


def discover_paths(df: DataFrame, text: str) -> DataFrame:
    """Find every field path in the JSON objects in column ``text``, skipping other values.

    Returns ``field_path`` (such as ``orders[].price``), ``inferred_type``, ``occurrences``,
    ``filled`` (the non-null count) and ``steps`` (the path segments). Dots, opening brackets and
    backslashes in field names are backslash-escaped. Paths with conflicting types fall back to
    string, and their descendants are omitted.
    """
    schema = "steps array<string>, kind string, count bigint"
    counts = df.select(text).mapInArrow(_count_values, schema)
    paths = materialize(infer_field_types(counts, "steps")).frame
    prefix = F.expr(
        "explode(transform(steps, (step, i) -> slice(steps, 1, i))) AS above"
    )
    str_paths = paths.filter("inferred_type = 'string'").selectExpr("steps AS above")
    excluded = (
        paths.select("steps", prefix)
        .filter("size(above) > 0")
        .join(str_paths, "above", "semi")
    )
    return paths.join(excluded, "steps", "anti").selectExpr(
        "substr(array_join(steps, ''), 2) AS field_path",
        *("inferred_type", "occurrences", "filled", "steps"),
    )


def discover_file_paths(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Run `discover_paths` on files with one record per line, or per file if ``multi_line``."""
    return discover_paths(spark.read.text(path, wholetext=multi_line), "value")


def nested_schema(paths: DataFrame) -> StructType:
    """Build a schema for ``spark.read.json`` or ``from_json`` from the discovered ``paths``."""
    path_rows = paths.select("steps", "inferred_type").take(MAX_SCHEMA_PATHS + 1)
    if len(path_rows) > MAX_SCHEMA_PATHS:
        raise ValueError(f"more than {MAX_SCHEMA_PATHS} paths make no usable schema")
    children_by_parent = defaultdict(list)
    for path in sorted(path_rows):
        children_by_parent[tuple(path.steps[:-1])].append(path)

    def build_struct(fields: list[Row]) -> StructType:
        names = (re.sub(r"\\(.)", r"\1", field.steps[-1][1:]) for field in fields)
        return StructType(list(map(StructField, names, map(build_type, fields))))

    def build_type(path: Row) -> DataType:
        children = children_by_parent[tuple(path.steps)]
        if path.inferred_type == "struct":
            return build_struct(children)
        if path.inferred_type == "array":
            return ArrayType(build_type(children[0]) if children else StringType())
        return DataType.fromDDL(path.inferred_type)

    return build_struct(children_by_parent[()])


@job
def json_nested_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the field paths and types at every nesting level of the accounts' JSON profiles.

    Also writes the Spark schema to ``schema.json``, unless the path count exceeds
    `MAX_SCHEMA_PATHS`.
    """
    paths = materialize(
        discover_paths(read_table(spark, data_dir, "accounts"), "profile_json")
    )
    schema_file = None
    if paths.rows <= MAX_SCHEMA_PATHS:
        schema_file = output_folder(spark, output_dir, "schema") / "schema.json"
        schema_file.write_text(nested_schema(paths.frame).json())
    log_metrics("nested schema", paths=paths.rows, file=schema_file and schema_file.uri)
    return paths.frame.drop("steps")
