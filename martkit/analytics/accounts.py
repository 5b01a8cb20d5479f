"""Reports on account names, interests and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.operators.bags import stack
from martkit.sources.tables import read_table

MAX_PREVIEW_TAGS = 3


def title_case(text: Column) -> Column:
    """Title-case space-delimited words; ``initcap`` also capitalises after hyphens and digits."""

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(text, " "), capitalise), " ")


def distinct_tags(tags_col: str) -> Column:
    """Return an array's sorted, distinct, non-null elements. A null array is treated as empty."""
    null_tag_array = F.array(F.lit(None).cast("string"))
    return F.sort_array(
        F.array_except(F.coalesce(tags_col, null_tag_array), null_tag_array)
    )


@job
def account_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise name whitespace and derive display and search variants of each name and handle."""
    normalised_name = F.nullif(
        F.trim(F.regexp_replace("full_name", r"[ \t]+", " ")), F.lit("")
    )
    name = F.col("clean_name")
    return (
        read_table(spark, data_dir, "accounts")
        .withColumn("clean_name", normalised_name)
        .select(
            "account_id",
            name,
            F.upper(name).alias("upper_name"),
            title_case(name).alias("title_name"),
            F.translate(F.lower(name), "éö", "eo").alias("search_name"),
            F.substring_index(name, " ", -1).alias("last_word"),
            F.length(name).alias("name_length"),
            F.instr(name, " ").alias("first_space"),
            F.reverse("handle").alias("handle_reversed"),
            F.rpad("handle", 12, ".").alias("handle_fixed"),
            F.col("handle").rlike(r"[0-9]\z").alias("ends_in_digit"),
            F.format_number("account_id", 0).alias("id_text"),
        )
    )


@job
def shared_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each follow edge, return the shared tags and those only the followed account has."""
    tags = read_table(spark, data_dir, "accounts").select(
        "account_id", distinct_tags("interests")
    )
    edges = (
        read_table(spark, data_dir, "followers").select("src_id", "dst_id").distinct()
    )
    return (
        edges.join(tags.toDF("src_id", "own"), "src_id")
        .join(tags.toDF("dst_id", "theirs"), "dst_id")
        .withColumn("common", F.array_intersect("own", "theirs"))
        .select(
            "src_id",
            "dst_id",
            "common",
            F.array_except("theirs", "own").alias("suggested"),
            (F.size("own") + F.size("theirs") - F.size("common")).alias("union_size"),
            (F.size("common") > 0).alias("overlap"),
            F.array_join(F.slice("common", 1, MAX_PREVIEW_TAGS), ", ").alias("preview"),
        )
    )


@job
def account_activity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ids of each account's followed accounts, rated movies and chat lines.

    Each array must fit in a single row. Duplicates are pre-aggregated into counts, so the final
    aggregation only collects each account's distinct values.
    """
    follows = read_table(spark, data_dir, "followers").selectExpr(
        "src_id AS account_id", "dst_id"
    )
    ratings = (
        read_table(spark, data_dir, "movie_ratings")
        .groupBy("account_id", "movie_id")
        .count()
    )
    chat_lines = read_table(spark, data_dir, "chat_lines").select(
        "account_id", "line_id"
    )
    movie_entry = F.when(F.isnotnull("movie_id"), F.struct("movie_id", "count"))
    repeated_movie_ids = F.transform(
        F.sort_array(F.collect_list(movie_entry)),
        lambda movie: F.array_repeat(movie["movie_id"], movie["count"].cast("int")),
    )
    return (
        stack(
            [follows.distinct(), ratings, chat_lines.filter("account_id IS NOT NULL")]
        )
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list("dst_id")).alias("followed_ids"),
            F.flatten(repeated_movie_ids).alias("rated_movies"),
            F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        )
    )
