"""Tests comparing significance tests and evaluation metrics with their definitions."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.functions.distributions import (
    chi_square_p_value,
    ks_p_value,
    student_t_p_value,
)
from martkit.ml import metrics
from martkit.ml.trip_features import (
    TIPPING_FEATURES,
    CategoryIndex,
    chi_square_selection,
)
from martkit.ml.vector_features import normality_test
from tests.compare import assert_rows_equal, rows_of
from tests.tables import is_number, read_points, read_rows


def test_chi_square_selection(spark, odd_dir):
    trips = [
        row
        for row in read_rows(odd_dir, "yellow_trips")
        if is_number(row["tip_amount"])
    ]
    tipped = np.array([trip["tip_amount"] > 0 for trip in trips])
    expected = []
    for feature in TIPPING_FEATURES:
        categories = np.array(
            [str(trip[feature]).replace("-0.0", "0.0") for trip in trips]
        )
        observed = pd.crosstab(categories, tipped).to_numpy()
        expected_counts = (
            np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        )
        statistic = ((observed - expected_counts) ** 2 / expected_counts).sum()
        expected.append(
            (feature, statistic, len(observed) - 1, feature == "payment_type")
        )
    assert_rows_equal(chi_square_selection(spark, odd_dir).drop("p_value"), expected)


def test_category_index_detects_irreversible_encoding(spark):
    df = spark.createDataFrame([("b",), ("b",), ("",), (None,)], "flag string")
    index = CategoryIndex(df, ["flag"])
    encoded_df = index.encode(df)
    assert_rows_equal(
        encoded_df.selectExpr("flag", "flag_index", "flag_one_hot.ones"),
        [("b", 0, [0]), ("b", 0, [0]), ("", 1, []), (None, None, None)],
    )
    with pytest.raises(ValueError):
        index.check_reversible(
            encoded_df.withColumn("flag_index", 1 - F.col("flag_index"))
        )


def test_chi_square_p_value_matches_closed_form(spark):
    p_values_df = spark.range(3).select(
        "id", chi_square_p_value(F.lit(3.0), F.col("id"))
    )
    assert_rows_equal(
        p_values_df, enumerate([1.0, math.erfc(math.sqrt(1.5)), math.exp(-1.5)])
    )


def test_student_t_p_value_at_extreme_degrees_of_freedom(spark):
    cases = [
        (1.0, 1 - 2 * math.atan(0.01) / math.pi),
        (1e13, 2 * NormalDist().cdf(-0.01)),
    ]
    df = spark.createDataFrame(cases, "freedom double, p double")
    assert_rows_equal(
        df.select("freedom", student_t_p_value(F.lit(0.01), df.freedom)), cases
    )


def ks_distance_from_uniform(samples):
    """Return the Kolmogorov-Smirnov distance of each row from the uniform distribution."""
    n = samples.shape[-1]
    deviations = np.sort(samples) - np.arange(n) / n
    return np.maximum(deviations, 1 / n - deviations).max(axis=-1)


def test_normality_statistic(spark, odd_dir, as_if_large):
    _, features = read_points(odd_dir)
    ks_stats = ks_distance_from_uniform(np.vectorize(NormalDist().cdf)(features.T))
    expected = [
        (feature, len(features), ks_stat) for feature, ks_stat in enumerate(ks_stats, 1)
    ]
    assert_rows_equal(normality_test(spark, odd_dir).drop("p_value"), expected)


def test_ks_p_values_match_simulation(spark):
    cases = []
    for n in (1, 2, 3, 10, 200):
        ks_stats = ks_distance_from_uniform(
            np.random.default_rng(n).uniform(size=(20_000, n))
        )
        cases += [
            (n, float(np.quantile(ks_stats, 1 - p)), p) for p in (0.01, 0.3, 0.7, 0.99)
        ]
    df = spark.createDataFrame(cases, "n long, gap double, p double")
    for p, actual in rows_of(df.select("p", ks_p_value(df.gap, df.n))):
        assert actual == pytest.approx(p, abs=0.02)


def test_binary_metrics_with_tied_scores(spark):
    rows = [(True, 3.0), (True, 2.0), (False, 2.0), (False, 1.0)]
    df = spark.createDataFrame(rows, "label boolean, score double")
    df = df.withColumn("predicted", F.col("score") >= 2)
    assert_rows_equal(
        metrics.binary_metrics(df), [(4, 7 / 8, 11 / 12, 3 / 4, 5 / 6, 11 / 15)]
    )
    assert_rows_equal(
        metrics.binary_metrics(df.where("label")), [(2, None, None, 1.0, 1.0, 1.0)]
    )


def test_class_metrics_with_class_absent_from_ground_truth(spark):
    rows = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "c")]
    assert_rows_equal(
        metrics.class_metrics(
            spark.createDataFrame(rows, "truth string, prediction string")
        ),
        [
            ("a", 3, 2, 2, 1.0, 2 / 3, 0.8, 0.0),
            ("b", 2, 2, 1, 0.5, 0.5, 0.5, 1 / 3),
            ("c", 0, 1, 0, 0.0, 0.0, 0.0, 0.2),
        ],
    )


def test_regression_errors(spark):
    rows = [("a", 1.0, 2.0), ("a", 5.0, 2.0), ("b", 0.1, 0.1), ("b", 0.1, 0.1)]
    predictions_df = spark.createDataFrame(
        rows, "key string, truth double, prediction double"
    )
    assert_rows_equal(
        metrics.regression_errors(predictions_df, ["key"]),
        [("a", 2, 5.0, math.sqrt(5), 2.0, -0.25), ("b", 2, 0.0, 0.0, 0.0, None)],
    )


def test_ranking_metrics_include_users_without_relevant_items(spark):
    rows = [(1, False, 1), (1, True, 2), (1, True, None), (2, None, 1)]
    relevance_df = spark.createDataFrame(rows, "user int, relevant boolean, place int")
    discounted_gain = 1 / math.log2(3)
    assert_rows_equal(
        metrics.ranking_metrics(relevance_df, [1, 3]),
        [
            (1, 2, 0.0, 0.0, 1 / 8),
            (3, 2, 1 / 6, discounted_gain / (1 + discounted_gain) / 2, 1 / 8),
        ],
    )


def test_multilabel_metrics_with_empty_label_sets(spark):
    rows = [(["a", "b"], ["a"]), ([], [])]
    labels_df = spark.createDataFrame(
        rows, "predicted array<string>, truth array<string>"
    )
    expected = (2, 1 / 4, 1 / 2, 1 / 4, 1 / 3, 1 / 2, 1.0, 2 / 3, 1 / 2, 1 / 2)
    assert_rows_equal(metrics.multilabel_metrics(labels_df), [expected])
