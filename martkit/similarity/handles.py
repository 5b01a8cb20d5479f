"""Fuzzy matching of user handles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.operators.joins import bucket_pairs
from martkit.sources.tables import read_table
from martkit.storage import materialize


def find_one_edit_pairs(names_df: DataFrame) -> DataFrame:
    """Return all pairs of distinct ``name`` values at edit distance 1, with their other columns.

    Each name gets a blocking key for every (prefix, suffix) split that omits at most one character.
    Two names are one edit apart if and only if they share such a split, so there are no false
    positive candidates and block size is bounded by the size of the alphabet.
    """
    keyed_df = names_df.selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    ).select(
        *names_df.columns,
        F.expr(
            "xxhash64(left(name, cut div 2), substr(name, (cut + 1) div 2 + 1)) AS form"
        ),
    )
    pairs_df = bucket_pairs(keyed_df, "form", "name")
    # Check the distance to rule out hash collisions. Deduplicate because a doubled letter produces
    # the same pair more than once.
    return pairs_df.filter(F.levenshtein("name_a", "name_b", 1) == 1).distinct()


@job
def similar_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lowercased handles at edit distance 1 and flag Soundex matches."""
    handles_df = (
        read_table(spark, data_dir, "accounts")
        .filter("handle != ''")
        .groupBy(F.lower("handle").alias("name"))
        .agg(F.count("*").alias("accounts"))
    )
    is_alphabetic = F.concat("name_a", "name_b").rlike(r"^[a-z]+\z")
    return find_one_edit_pairs(materialize(handles_df).frame).select(
        F.col("name_a").alias("handle_a"),
        F.col("name_b").alias("handle_b"),
        "accounts_a",
        "accounts_b",
        F.when(is_alphabetic, F.soundex("name_a") == F.soundex("name_b")).alias(
            "same_sound"
        ),
    )
