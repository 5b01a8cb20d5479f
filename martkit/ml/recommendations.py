"""Rating prediction and recommendation jobs based on ALS."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite
from martkit.jobs import job
from martkit.ml.factorization import Factors, factorize
from martkit.operators.bags import union_with_label
from martkit.reporting import log_metrics
from martkit.similarity.matches import find_top_matches
from martkit.sources.tables import read_table
from martkit.storage import output_folder, materialize


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ``rating`` for each (account, movie) pair, ignoring non-finite values."""
    ratings = read_table(spark, data_dir, "movie_ratings").filter(is_finite("rating"))
    means_df = ratings.groupBy("account_id", "movie_id").agg(
        F.avg("rating").alias("rating")
    )
    return materialize(means_df).frame


@job
def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    rank: int = 10,
    rounds: int = 5,
    penalty: float = 0.01,
) -> DataFrame:
    """Predict a rating for each rated pair with ALS, holding out 20% of the pairs by id.

    Cold-start pairs, whose account or movie appears only in the holdout set, are dropped.
    """
    is_held_out = F.expr("(account_id % 5 + movie_id % 5) % 5 = 0")
    ratings = mean_ratings(spark, data_dir).withColumn("held_out", is_held_out)
    factors = factorize(ratings.filter("NOT held_out"), rank, rounds, penalty)
    dot_product = " + ".join(f"tastes[{i}] * traits[{i}]" for i in range(rank))
    predictions_df = (
        ratings.join(factors.accounts.toDF("account_id", "tastes"), "account_id")
        .join(factors.movies.toDF("movie_id", "traits"), "movie_id")
        .selectExpr(
            "account_id",
            "movie_id",
            "held_out",
            "rating",
            f"{dot_product} AS prediction",
        )
    )
    rmse = F.expr("sqrt(avg(if(held_out, pow(prediction - rating, 2), NULL)))")
    predictions_table = materialize(predictions_df)
    log_metrics("rating predictions", **predictions_table.measure(held_out_rmse=rmse))
    return predictions_table.frame


@job
def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    rank: int = 10,
    rounds: int = 5,
    penalty: float = 0.01,
    implicit: bool = False,
) -> DataFrame:
    """Return the top ``places`` movies for each account and accounts for each movie.

    With ``implicit``, a rating is treated as the confidence that the account likes the movie.
    """
    factors = factorize(mean_ratings(spark, data_dir), rank, rounds, penalty, implicit)

    def recommend_top_k(
        query_factors: DataFrame, candidate_factors: DataFrame
    ) -> DataFrame:
        matches = find_top_matches(query_factors, candidate_factors, places).join(
            query_factors, "id"
        )
        return matches.selectExpr(
            "id AS subject_id",
            "place",
            "match_id AS suggested_id",
            "score",
            "vector AS factors",
        )

    recommendations_by_side = {
        "account": recommend_top_k(factors.accounts, factors.movies),
        "movie": recommend_top_k(factors.movies, factors.accounts),
    }
    return union_with_label(recommendations_by_side, "side")


def recommend(
    model_dir: str, account_ids: DataFrame, movie_ids: DataFrame, places: int = 10
) -> DataFrame:
    """Recommend for the ids in two single-column DataFrames, using the `Factors` in ``model_dir``.

    Returns ``side``, ``subject_id``, ``suggested_ids`` and their ``scores``, highest score first.
    Requested ids are deduplicated, and null or unknown ids produce no rows.
    """
    factors = Factors.load(account_ids.sparkSession, model_dir)

    def recommend_for_ids(
        query_factors: DataFrame, ids: DataFrame, candidate_factors: DataFrame
    ) -> DataFrame:
        requested_factors = query_factors.join(ids.toDF("id").distinct(), "id", "semi")
        ranked_matches = F.sort_array(
            F.collect_list(F.struct("place", "match_id", "score"))
        ).alias("best")
        recommendations = (
            find_top_matches(requested_factors, candidate_factors, places)
            .groupBy("id")
            .agg(ranked_matches)
        )
        return recommendations.select("id", "best.match_id", "best.score")

    recommendations_by_side = {
        "account": recommend_for_ids(factors.accounts, account_ids, factors.movies),
        "movie": recommend_for_ids(factors.movies, movie_ids, factors.accounts),
    }
    return union_with_label(recommendations_by_side, "side").toDF(
        "side", "subject_id", "suggested_ids", "scores"
    )


@job
def recommendations_on_request(
    spark: SparkSession,
    data_dir: str,
    rated_since: date = date(2021, 9, 1),
    places: int = 10,
    rank: int = 10,
    rounds: int = 5,
    penalty: float = 0.01,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model, then serve recommendations for visitors and recently rated movies.

    Returns every account and movie in the model with its factors. Recommendations are null for
    ids that were not requested.
    """
    model_path = output_folder(spark, model_dir, "recommender").uri
    factorize(mean_ratings(spark, data_dir), rank, rounds, penalty).save(model_path)
    visitor_ids = read_table(spark, data_dir, "page_views").select("account_id")
    recent_ratings = read_table(spark, data_dir, "movie_ratings").filter(
        F.col("rated_ts") >= rated_since
    )
    recommendations = recommend(
        model_path, visitor_ids, recent_ratings.select("movie_id"), places
    )
    factors = Factors.load(spark, model_path)
    factors_df = union_with_label(
        {"account": factors.accounts, "movie": factors.movies}, "side"
    )
    join_keys = ["side", "subject_id"]
    return (
        factors_df.toDF(*join_keys, "factors")
        .join(recommendations, join_keys, "left")
        .selectExpr(
            *join_keys,
            "factors",
            "scores IS NOT NULL AS requested",
            "suggested_ids",
            "scores",
        )
    )
