"""Equivalents of the ranking window functions, built on `ranking` to avoid single-task sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import ratio_or_zero
from martkit.operators.joins import skew_aware_lookup_join
from martkit.operators.ranking import rank_rows
from martkit.storage import materialize


def rank_distribution(
    df: DataFrame, value_col: str, by: Sequence[str], tiles: int
) -> DataFrame:
    """Return each row's group and value with its ``percent_rank``, ``cume_dist`` and ``ntile``."""
    num_smaller = F.col("copies_before")
    group_size = F.col("copies_total")
    # The first k tiles hold k * (group_size div tiles) rows, plus at most one remainder row each.
    ntile_terms = (
        f"int(place > {k} * (copies_total div {tiles}) + least({k}, copies_total % {tiles}))"
        for k in range(tiles)
    )
    return rank_rows(df, value_col, by).select(
        *by,
        value_col,
        ratio_or_zero(num_smaller, group_size - 1).alias("percent_rank"),
        ((num_smaller + F.col("copies")) / group_size).alias("cume_dist"),
        F.expr(" + ".join(ntile_terms)).alias("ntile"),
    )


def lag_lead_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each row's group, ``place``, value, lag (``before``) and lead (``after``)."""
    return rank_rows(df, value_col, by).selectExpr(
        *by,
        "place",
        value_col,
        f"if(copy = 0, previous_value, {value_col}) AS before",
        f"if(copy = copies - 1, next_value, {value_col}) AS after",
    )


def top_n_with_ties(
    df: DataFrame, value_col: str, by: Sequence[str], n: int, tiebreak_col: str
) -> DataFrame:
    """Select the rows with the top ``n`` distinct values in each group, including all ties.

    Returns the group, ``value_col``, ``tiebreak_col``, ``row_number``, ``rank`` and ``dense_rank``.
    """
    keys = [*by, value_col]
    desc_window = Window.partitionBy(*by).orderBy(F.desc(value_col))
    # Spark also applies the rank limit before the shuffle, so the window's input is small.
    top_values = materialize(
        df.groupBy(keys)
        .agg(F.count("*").alias("_ties"))
        .withColumn("dense_rank", F.dense_rank().over(desc_window))
        .filter(F.col("dense_rank") <= n)
        .withColumn("_greater", F.sum("_ties").over(desc_window) - F.col("_ties"))
    )
    top_rows = skew_aware_lookup_join(df, top_values.frame, keys, "_ties")
    return rank_rows(
        top_rows, tiebreak_col, [*keys, "dense_rank", "_greater"]
    ).selectExpr(
        *keys,
        tiebreak_col,
        "_greater + place AS row_number",
        "_greater + 1 AS rank",
        "dense_rank",
    )
