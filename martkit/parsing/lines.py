"""Word counts and number extraction for lines of plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import space_separated
from martkit.jobs import job
from martkit.operators.ranking import rank_rows
from martkit.sources.tables import read_table
from martkit.storage import output_folder

# Matches a space-delimited integer token short enough to fit in 64 bits.
_NUMBER_PATTERN = r"(?<![^ ])[+-]?[0-9]{1,18}(?![^ ])"
_WORD_PATTERN = r"[^ \t\r\n]+"


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text files into a DataFrame with a single ``line`` column."""
    return spark.read.text(path, lineSep=separator).selectExpr("value AS line")


def words(lines: DataFrame) -> DataFrame:
    """Split batch or streaming ``lines`` on single spaces into one ``word`` row per token."""
    return lines.withColumn("word", F.explode(space_separated("line"))).drop("line")


def count_words(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count("*").alias("occurrences"))


@job
def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the chat lines, without normalization."""
    return count_words(read_table(spark, data_dir, "chat_lines"))


@job
def sort_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every integer from the chat lines, with its row number in ascending order."""
    matches = F.explode(F.regexp_extract_all("line", F.lit(_NUMBER_PATTERN), 0)).alias(
        "digits"
    )
    numbers = read_table(spark, data_dir, "chat_lines").select(matches)
    ranked = rank_rows(numbers.selectExpr("bigint(digits) AS number"), "number")
    return ranked.select("place", "number")


def _total_words() -> Column:
    return F.coalesce(F.sum(F.regexp_count("line", F.lit(_WORD_PATTERN))), F.lit(0))


@job
def text_roundtrip_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chat lines to shared storage, read them back and compare the word counts."""
    lines = (
        read_table(spark, data_dir, "chat_lines")
        .select("line")
        .filter("line IS NOT NULL")
    )
    output_path = output_folder(spark, output_dir, "lines")
    # The reader strips a byte order mark at the start of a file, so prepend a newline to keep it.
    lines.select(F.regexp_replace("line", "^\ufeff", "\n$0")).write.text(
        output_path.uri
    )
    line_count, source_word_count = lines.agg(F.count("*"), _total_words()).first()
    return (
        read_lines(spark, output_path.uri)
        .select(
            F.lit(line_count).cast("bigint").alias("lines_written"),
            F.lit(source_word_count).cast("bigint").alias("source_words"),
            _total_words().alias("stored_words"),
        )
        .withColumn("agree", F.col("source_words") == F.col("stored_words"))
    )
