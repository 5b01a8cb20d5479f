"""Parsing and ingestion of CSV flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.parsing.lines import read_lines
from martkit.sources.tables import read_table
from martkit.storage import SharedPath, output_folder, write_and_read

# Fields are read as strings and cast afterwards, since the CSV reader's own casts are lenient.
DECLARED_FIELDS = """date string, carrier string, flight string, dest string, dep_delay string,
    arr_delay string, cancelled string, remark string"""
DELAY_COLUMNS = ("dep_delay", "arr_delay")

_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misshapen",
}
# Quoted fields may contain newlines, so the record separator includes a Unicode noncharacter.
_RECORD_SEPARATOR = "\ufdd0\n"


def _is_valid_delay(raw_delay: Column) -> Column:
    return raw_delay.isNull() | raw_delay.rlike(r"^(NA|[+-]?[0-9]{1,9})?\z")


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse the CSV records in ``line`` into typed columns, skipping headers and empty lines.

    Invalid records have null ``flight_date`` and delays, with the raw line in ``invalid_text``.
    """
    record = F.col("record")
    parsed = F.from_csv("line", f"{DECLARED_FIELDS}, misshapen string", _CSV_OPTIONS)
    well_formed = record["misshapen"].isNull() & record["date"].rlike(
        r"^(?!0000)\d{4}-\d\d-\d\d\z"
    )
    for col in DELAY_COLUMNS:
        well_formed &= _is_valid_delay(record[col])
    is_valid = F.isnotnull("flight_date")
    return (
        lines.filter(~F.col("line").rlike(r'^((date|"date")(,|\z)|\z)'))
        .withColumn("record", parsed)
        .withColumn("flight_date", F.when(well_formed, record["date"].try_cast("date")))
        .select(
            "flight_date",
            *[record[col].alias(col) for col in ("carrier", "flight", "dest")],
            *[
                F.when(is_valid, record[col].try_cast("int")).alias(col)
                for col in DELAY_COLUMNS
            ],
            F.when(~is_valid, F.col("line")).alias("invalid_text"),
        )
    )


def ingest_flights(lines: DataFrame, output_path: SharedPath) -> DataFrame:
    """Parse once, writing valid records to ``table=valid`` and others to ``table=quarantine``."""
    partition = F.expr("if(flight_date IS NULL, 'quarantine', 'valid')")
    return write_and_read(
        parse_flights(lines).withColumn("table", partition), output_path, "table"
    )


def delays_per_day(flights: DataFrame) -> DataFrame:
    """Compute flight counts and mean delays per date. The null-date row counts invalid records."""
    avg_delays = [F.avg(col).alias(f"avg_{col}") for col in DELAY_COLUMNS]
    return flights.groupBy("flight_date").agg(
        F.count("*").alias("flights"), *avg_delays
    )


@job
def daily_flight_delays(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the flight lines as CSV, quarantine invalid records and average delays by day."""
    work_dir = output_folder(spark, output_dir, "flights")
    csv_uri = (work_dir / "csv").uri
    lines = read_table(spark, data_dir, "flight_lines").select("line")
    lines.write.text(csv_uri, lineSep=_RECORD_SEPARATOR)
    flights = ingest_flights(
        read_lines(spark, csv_uri, _RECORD_SEPARATOR), work_dir / "records"
    )
    if destination is not None:
        flights = flights.filter(F.col("dest") == destination)
    return delays_per_day(flights)
