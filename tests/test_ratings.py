"""Tests for matrix factorization and frequent pattern mining on the movie ratings."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest

from martkit.ml import patterns, recommendations
from tests.compare import assert_rows_equal, to_pandas, rows_of
from tests.tables import at, read_rows, write_tables


def compute_mean_ratings(data_dir):
    ratings = pd.DataFrame(read_rows(data_dir, "movie_ratings"))
    ratings = ratings[np.isfinite(ratings.rating)]
    return ratings.groupby(["account_id", "movie_id"], as_index=False).rating.mean()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_rating_predictions_are_independent_of_task_size(
    spark, odd_dir, request, reported
):
    pairs = compute_mean_ratings(odd_dir)
    pairs.insert(2, "held_out", (pairs.account_id % 5 + pairs.movie_id % 5) % 5 == 0)
    train = pairs[~pairs.held_out]
    has_known_ids = pairs.account_id.isin(train.account_id) & pairs.movie_id.isin(
        train.movie_id
    )

    actual_df = recommendations.rating_predictions(spark, odd_dir)
    assert_rows_equal(
        actual_df.drop("prediction"), pairs[has_known_ids].itertuples(index=False)
    )
    actual = to_pandas(actual_df)
    errors = actual.prediction - actual.rating
    assert root_mean_square(errors[~actual.held_out]) <= 0.7 * train.rating.std()
    held_out_rmse = reported()["rating predictions"][0]["held_out_rmse"]
    assert held_out_rmse == pytest.approx(root_mean_square(errors[actual.held_out]))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        recommendations.rating_predictions(spark, odd_dir), rows_of(actual_df), 1e-6
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_recommendations_are_top_k_by_dot_product(spark, odd_dir, implicit):
    recs = to_pandas(
        recommendations.movie_recommendations(spark, odd_dir, implicit=implicit)
    )
    factors = recs.groupby(["side", "subject_id"]).factors.first()
    pairs = compute_mean_ratings(odd_dir)
    for side, other_side in (("account", "movie"), ("movie", "account")):
        assert set(factors[side].index) == set(pairs[f"{side}_id"])
        candidates = pd.DataFrame(
            np.stack(factors[other_side]), factors[other_side].index
        )
        for subject_id, rows in (
            recs[recs.side == side].sort_values("place").groupby("subject_id")
        ):
            scores = candidates @ factors[side, subject_id]
            assert rows.suggested_id.is_unique
            assert np.allclose(rows.score, scores.nlargest(10))
            assert np.allclose(rows.score, scores[rows.suggested_id])


def test_requests_are_served_from_saved_factors(spark, sample_dir, folder):
    actual_df = recommendations.recommendations_on_request(
        spark, sample_dir, places=3, rounds=1, model_dir=folder.uri
    )
    actual = to_pandas(actual_df).set_index(["side", "subject_id"]).sort_index()
    accounts = actual.loc["account"]
    movies = actual.loc["movie"]
    visitor_ids = {row["account_id"] for row in read_rows(sample_dir, "page_views")}
    assert set(accounts.index[accounts.requested]) == visitor_ids.intersection(
        accounts.index
    )
    assert actual[~actual.requested].scores.isna().all() and not movies.requested.all()

    movie_id = int(movies.index[0])
    ids_df = spark.createDataFrame(
        [(movie_id,), (movie_id,), (None,), (-5,)], "wanted long"
    )
    scores = accounts.factors.map(movies.factors[movie_id].dot).nlargest(2)
    recs_df = recommendations.recommend(folder.uri, ids_df.limit(0), ids_df, places=2)
    assert_rows_equal(
        recs_df, [("movie", movie_id, scores.index.tolist(), scores.tolist())]
    )


def test_predictions_stay_finite_with_outlier_rating(spark, sample_dir, tmp_path):
    ratings = [*read_rows(sample_dir, "movie_ratings"), (42, 1, 1e12, None)]
    data_dir = write_tables(tmp_path, movie_ratings=ratings)
    actual = to_pandas(recommendations.rating_predictions(spark, data_dir))
    assert np.isfinite(actual.prediction).all()


@pytest.fixture
def ratings():
    """Ratings with duplicates and null timestamps, on few enough movies to list all patterns."""
    rng = random.Random(1)
    timestamps = [None, *(at("2021-01-01") + timedelta(hours=13 * i) for i in range(6))]
    base_ratings = [
        (account, min(rng.randrange(8), rng.randrange(8)), None, rng.choice(timestamps))
        for account in range(38)
        for _ in range(7)
    ]
    return [*base_ratings, (38, 100, 1.0, None), (39, 2**40, 1.0, timestamps[1])]


def generate_subsets(items, max_size):
    return [
        subset
        for n in range(1, max_size + 1)
        for subset in combinations(sorted(items), n)
    ]


def test_frequent_itemsets_association_rules_and_suggestions(
    spark, tmp_path, folder, ratings
):
    baskets = defaultdict(set)
    for account, movie, *_ in ratings:
        baskets[account].add(movie)
    counts = Counter(
        itemset
        for basket in baskets.values()
        for itemset in generate_subsets(basket, 8)
    )
    frequent_itemsets = {
        itemset: n for itemset, n in counts.items() if 5 * n >= len(baskets)
    }
    rules, suggestions = [], defaultdict(set)
    for itemset, n in frequent_itemsets.items():
        for movie in itemset:
            antecedent = tuple(item for item in itemset if item != movie)
            if antecedent and (confidence := n / counts[antecedent]) >= 0.6:
                lift = confidence * len(baskets) / counts[movie,]
                rules.append((antecedent, movie, n, confidence, lift))
                for account, basket in baskets.items():
                    if basket.issuperset(antecedent) and movie not in basket:
                        suggestions[account].add(movie)

    data_dir = write_tables(tmp_path, movie_ratings=ratings)
    assert_rows_equal(
        patterns.frequent_movie_sets(spark, data_dir), frequent_itemsets.items()
    )
    assert_rows_equal(
        patterns.movie_association_rules(spark, data_dir, output_dir=folder.uri), rules
    )
    assert_rows_equal(
        spark.read.parquet(folder.uri), [(a, sorted(s)) for a, s in suggestions.items()]
    )


def test_frequent_sequences(spark, tmp_path, ratings):
    first_rating_dates = defaultdict(dict)
    for account, movie, _, rated_at in sorted(
        (r for r in ratings if r[3]), key=lambda r: r[3]
    ):
        first_rating_dates[account].setdefault(movie, rated_at.date())
    counts = Counter(
        tuple(
            tuple(movie for _, movie in group)
            for _, group in groupby(subset, lambda x: x[0])
        )
        for movie_dates in first_rating_dates.values()
        for subset in generate_subsets(
            [(day, movie) for movie, day in movie_dates.items()], 5
        )
    )
    expected = [
        (pattern, n)
        for pattern, n in counts.items()
        if 10 * n >= len(first_rating_dates)
    ]
    actual_df = patterns.frequent_movie_sequences(
        spark, write_tables(tmp_path, movie_ratings=ratings)
    )
    assert_rows_equal(actual_df, expected)
