"""Frequent itemset, association rule and sequential pattern mining over movie ratings.

Infrequent movies can't be part of a frequent pattern, so they are filtered out before grouping by
account. This bounds the array size for even the most active account without changing any count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.reporting import create_empty_df
from martkit.session import task_count
from martkit.sources.tables import read_table
from martkit.storage import MaterializedTable, output_folder, materialize


@dataclass(frozen=True)
class _Support:
    """The total number of ``accounts`` and the minimum support count (``needed``) for a pattern."""

    accounts: int
    needed: int

    def share_of(self, transactions: MaterializedTable) -> float:
        """Return a ``minSupport`` fraction that Spark rounds up to exactly the ``needed`` count."""
        return (self.needed - 0.5) / transactions.rows


def _filter_frequent_movies(
    pairs: DataFrame, share: float
) -> tuple[DataFrame, _Support]:
    """Filter distinct (account, movie) ``pairs`` to movies with support of at least ``share``."""
    pairs = materialize(pairs).frame
    num_accounts = pairs.select("account_id").distinct().count()
    support = _Support(
        num_accounts, max(1, math.ceil(Fraction(str(share)) * num_accounts))
    )
    frequent_movies = materialize(
        pairs.groupBy("movie_id").count().filter(F.col("count") >= support.needed)
    )
    return pairs.join(frequent_movies.frame, "movie_id", "left_semi"), support


class Baskets:
    """Market basket analysis of each account's rated movies, with minimum support ``share``."""

    def __init__(self, ratings: DataFrame, share: float) -> None:
        pairs = ratings.select("account_id", "movie_id").distinct()
        filtered_pairs, self._support = _filter_frequent_movies(pairs, share)
        items = F.sort_array(F.collect_list("movie_id")).alias("items")
        self._baskets = materialize(filtered_pairs.groupBy("account_id").agg(items))

    def frequent_sets(self) -> DataFrame:
        """Return each frequent itemset as ascending ``movies``, with its count of ``baskets``."""
        spark = self._baskets.frame.sparkSession
        if not self._baskets.rows:
            return create_empty_df(spark, "movies array<bigint>, baskets bigint")
        min_support = self._support.share_of(self._baskets)
        model = FPGrowth(minSupport=min_support, numPartitions=task_count(spark)).fit(
            self._baskets.frame
        )
        itemsets = model.freqItemsets.selectExpr(
            "sort_array(items) AS movies", "freq AS baskets"
        )
        return materialize(itemsets).frame

    def rules(self, confidence: float) -> DataFrame:
        """Return single-consequent association rules that meet the minimum ``confidence``."""
        itemsets = self.frequent_sets()
        item_counts = itemsets.filter("size(movies) = 1").selectExpr(
            "movies[0]", "baskets"
        )
        rules = (
            itemsets.withColumn("consequent", F.explode("movies"))
            .withColumn("antecedent", F.expr("array_remove(movies, consequent)"))
            .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
            .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
            .withColumn("confidence", F.col("baskets") / F.col("with_antecedent"))
            .filter(F.col("confidence") >= confidence)
        )
        lift = F.col("confidence") * self._support.accounts / F.col("with_consequent")
        return rules.select(
            "antecedent", "consequent", "baskets", "confidence", lift.alias("lift")
        )

    def suggestions(self, rules: DataFrame) -> DataFrame:
        """Return each account's unrated consequents of matching rules, omitting accounts with none.

        To limit the join size, baskets are deduplicated and joined on the first antecedent item.
        """
        baskets = self._baskets.frame
        basket_suggestions = (
            baskets.select("items")
            .distinct()
            .withColumn("movie", F.explode("items"))
            .join(rules.withColumn("movie", F.col("antecedent")[0]), "movie")
            .filter("size(array_except(antecedent, items)) = 0")
            .filter("NOT array_contains(items, consequent)")
            .groupBy("items")
            .agg(F.sort_array(F.collect_set("consequent")).alias("suggested"))
        )
        return baskets.join(materialize(basket_suggestions).frame, "items").drop(
            "items"
        )


@job
def frequent_movie_sets(
    spark: SparkSession, data_dir: str, share: float = 0.2
) -> DataFrame:
    """Return all movie itemsets rated by at least ``share`` of the accounts that have ratings."""
    return Baskets(read_table(spark, data_dir, "movie_ratings"), share).frequent_sets()


@job
def movie_association_rules(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.2,
    confidence: float = 0.6,
    output_dir: str | None = None,
) -> DataFrame:
    """Return movie association rules and write the resulting per-account suggestions to Parquet."""
    baskets = Baskets(read_table(spark, data_dir, "movie_ratings"), share)
    rules = materialize(baskets.rules(confidence)).frame
    baskets.suggestions(rules).write.parquet(
        output_folder(spark, output_dir, "suggestions").uri
    )
    return rules


def frequent_sequences(ratings: DataFrame, share: float, longest: int) -> DataFrame:
    """Return each frequent ``pattern`` of first ratings, with its support count in ``sequences``."""
    first_ratings = (
        ratings.filter("rated_ts IS NOT NULL")
        .groupBy("account_id", "movie_id")
        .agg(F.to_date(F.min("rated_ts")).alias("day"))
    )
    filtered_pairs, support = _filter_frequent_movies(first_ratings, share)
    daily_itemsets = filtered_pairs.groupBy("account_id", "day").agg(
        F.collect_list("movie_id").alias("movies")
    )
    sorted_itemsets = F.sort_array(F.collect_list(F.struct("day", "movies")))["movies"]
    sequences = materialize(
        daily_itemsets.groupBy("account_id").agg(sorted_itemsets.alias("sequence"))
    )
    if not sequences.rows:
        return create_empty_df(
            ratings.sparkSession, "pattern array<array<bigint>>, sequences bigint"
        )
    prefix_span = PrefixSpan(
        minSupport=support.share_of(sequences), maxPatternLength=longest
    )
    return prefix_span.findFrequentSequentialPatterns(sequences.frame).selectExpr(
        "transform(sequence, movies -> sort_array(movies)) AS pattern",
        "freq AS sequences",
    )


@job
def frequent_movie_sequences(
    spark: SparkSession, data_dir: str, share: float = 0.1, longest: int = 5
) -> DataFrame:
    """Mine first-rating sequences of up to ``longest`` movies, with minimum support ``share``.

    A pattern is a list of itemsets: movies first rated on the same day are unordered.
    """
    return frequent_sequences(
        read_table(spark, data_dir, "movie_ratings"), share, longest
    )
