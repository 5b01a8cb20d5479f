"""Schema validation, ingestion and schema inference for JSON profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.session import temporary_settings
from martkit.sources.tables import read_table
from martkit.storage import SharedPath, output_folder, materialize, write_and_read

# Expected type of each declared top-level profile field.
DECLARED_TYPES = {
    "visits": "bigint",
    "verified": "boolean",
    "address": "struct",
    "aka": "array",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``fields``, a ``map<string, variant>``; null unless the input is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an envelope that ends with a checksum of the input. The parser only reaches the
    checksum if there is no trailing content.
    """
    checksum = F.xxhash64(json_col)
    envelope = F.concat(
        F.lit('{"body":'),
        json_col,
        F.lit(',"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.col("_members")
    is_valid = (F.size(parsed) == 2) & (
        F.try_variant_get(parsed["seal"], "$", "bigint") == checksum
    )
    return (
        df.withColumn(
            "_members",
            F.from_json(envelope, "map<string, variant>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "fields", F.when(is_valid, parsed["body"].try_cast("map<string, variant>"))
        )
        .drop("_members")
    )


def json_type(value: Column) -> Column:
    """Return a variant's type: bigint, double, boolean, string, struct or array; null for null."""
    type_by_prefix = F.expr(
        """map('BIG', 'bigint', 'DEC', 'double', 'DOU', 'double', 'BOO', 'boolean',
               'STR', 'string', 'OBJ', 'struct', 'ARR', 'array')"""
    )
    return F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(value), 1, 3)
    )


def parse_profiles(df: DataFrame, json_col: str = "profile_json") -> DataFrame:
    """Replace ``json_col`` with ``status``, the flattened fields and ``corrupt_text``."""
    fields = F.col("fields")
    is_corrupt = fields.isNull()
    for name, expected_type in DECLARED_TYPES.items():
        is_corrupt |= json_type(fields[name]) != expected_type
    is_blank = F.isnull(json_col) | ~F.col(json_col).rlike(r"\S")
    status = F.when(is_blank, "missing").when(is_corrupt, "corrupt").otherwise("ok")

    def extract_field(name: str, path: str, data_type: str) -> Column:
        return F.when(
            F.col("status") == "ok", F.try_variant_get(fields[name], path, data_type)
        )

    return (
        with_json_fields(df, json_col)
        .withColumn("status", status)
        .select(
            *(column for column in df.columns if column != json_col),
            "status",
            extract_field("visits", "$", "bigint").alias("visits"),
            extract_field("verified", "$", "boolean").alias("verified"),
            extract_field("address", "$.city", "string").alias("city"),
            extract_field("address", "$.state", "string").alias("state"),
            F.array_size(extract_field("aka", "$", "array<variant>")).alias(
                "aka_count"
            ),
            extract_field("aka", "$[0]", "string").alias("first_aka"),
            F.when(F.col("status") == "corrupt", F.col(json_col)).alias("corrupt_text"),
        )
    )


def read_profile_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON profiles for `ingest_profiles`: one per line, or per file if ``multi_line``."""
    records = spark.read.text(path, wholetext=multi_line)
    return records.selectExpr(
        "_metadata.file_path AS source_file", "value AS profile_json"
    )


def ingest_profiles(df: DataFrame, output_path: SharedPath) -> DataFrame:
    """Parse once and write partitioned by status, quarantining bad rows in ``status=corrupt``."""
    return write_and_read(parse_profiles(df), output_path, "status")


@job
def json_profiles_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each account's JSON profile, and quarantine corrupt ones with their raw text."""
    profiles = read_table(spark, data_dir, "accounts").select(
        "account_id", "profile_json"
    )
    output_path = output_folder(spark, output_dir, "profiles")
    return ingest_profiles(profiles, output_path).drop("corrupt_text")


def infer_field_types(counts: DataFrame, field_col: str) -> DataFrame:
    """Infer each field's type from rows of ``field_col``, ``kind`` (a `json_type`) and ``count``.

    Returns ``field_col``, ``inferred_type``, ``occurrences`` and ``filled`` (the non-null count).
    """
    field_stats = counts.groupBy(field_col).agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.sum("count").alias("occurrences"),
        F.expr("sum(if(kind IS NULL, 0, count)) AS filled"),
    )
    type_expr = """CASE WHEN size(kinds) = 1 THEN kinds[0]
                      WHEN kinds = array('bigint', 'double') THEN 'double'
                      ELSE 'string' END AS inferred_type"""
    return field_stats.selectExpr(field_col, type_expr, "occurrences", "filled")


def discover_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Infer the top-level fields and their types from the JSON objects in ``json_col``.

    If an object has duplicate keys, the last value is used.
    """
    counts = (
        with_json_fields(df, json_col)
        .select(F.explode_outer("fields").alias("field_name", "value"))
        .filter("field_name IS NOT NULL")
        .groupBy("field_name", json_type(F.col("value")).alias("kind"))
        .count()
    )
    with temporary_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            infer_field_types(counts, "field_name").drop("occurrences")
        ).frame


@job
def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the top-level fields and types of the accounts' JSON profiles."""
    return discover_fields(read_table(spark, data_dir, "accounts"), "profile_json")
