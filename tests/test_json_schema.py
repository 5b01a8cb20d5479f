"""Tests for JSON schema inference on synthetic records, some deliberately malformed."""

import json

from pyspark.sql.types import StructType

from martkit.parsing.json_schema import (
    discover_file_paths,
    json_nested_schema,
    nested_schema,
)
from martkit.parsing.profiles import json_schema_discovery
from tests.compare import assert_rows_equal
from tests.tables import write_tables


def write_profiles(folder, *json_strings):
    rows = [
        {"account_id": i, "profile_json": text} for i, text in enumerate(json_strings)
    ]
    return write_tables(folder, accounts=rows)


def test_records_with_duplicate_json_keys_are_not_dropped(spark, tmp_path):
    data_dir = write_profiles(tmp_path, '{"x":{"k":1,"k":2},"z":1}', '{"z":2,"z":2.5}')
    assert_rows_equal(
        json_schema_discovery(spark, data_dir), [("x", "struct", 1), ("z", "double", 2)]
    )


def test_discovers_paths_at_every_nesting_level(spark, tmp_path, folder):
    data_dir = write_profiles(
        tmp_path,
        r'{"a": [{"n": 1, "n": null}, null], "mix": {"deep": {"er": 1}}, "x.y[\\": [[]]}',
        '{"a": [], "mix": [1], "big": 9223372036854775808, "A": -9223372036854775808, "e": 1e2}',
        *('{"cut": 1', '[{"listed": 1}]', '{"odd": NaN}', '{"more": 1} x', "", None),
    )
    assert_rows_equal(
        json_nested_schema(spark, data_dir, folder.uri),
        [
            ("a", "array", 2, 2),
            ("a[]", "struct", 2, 1),
            ("a[].n", "bigint", 2, 1),
            ("mix", "string", 2, 2),
            (r"x\.y\[\\", "array", 1, 1),
            (r"x\.y\[\\[]", "array", 1, 1),
            ("big", "double", 1, 1),
            ("A", "bigint", 1, 1),
            ("e", "double", 1, 1),
        ],
    )
    schema = StructType.fromJson(json.loads((folder / "schema.json").read_text()))
    assert schema["x.y[\\"].dataType.simpleString() == "array<array<string>>"


def test_files_can_be_read_with_inferred_schema(spark, folder):
    (folder / "orders.json").write_text(
        '{"items": [{"price": 1}, {"price": 2.5}]}\n{"paid": true}'
    )
    schema = nested_schema(discover_file_paths(spark, folder.uri))
    orders = spark.read.schema(schema).json(folder.uri, mode="FAILFAST")
    assert_rows_equal(
        orders.select("items.price", "paid"), [([1.0, 2.5], None), (None, True)]
    )
