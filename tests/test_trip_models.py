"""Test fare and duration models against reference solutions and held-out trips."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from martkit.ml import regression
from martkit.ml.isotonic import fare_isotonic_fit
from martkit.ml.survival import fit_weibull
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import read_rows


def priced(data_dir):
    trips = pd.DataFrame(read_rows(data_dir, "yellow_trips"))
    return trips.query("0 < trip_distance <= 100 and 0 < fare_amount <= 200")


def load_trips_with_duration(data_dir):
    trips = priced(data_dir)
    duration = trips.tpep_dropoff_datetime - trips.tpep_pickup_datetime
    return trips.assign(minutes=duration.dt.total_seconds() / 60).query(
        "0 < minutes <= 180"
    )


def r_squared(y_true, y_pred):
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)


def test_tuned_fare_model(spark, larger_dir, reported):
    result = to_pandas(regression.fare_regression_tuned(spark, larger_dir))
    assert len(result) == len(load_trips_with_duration(larger_dir))
    assert (result.held_out == (result.pickup_ts.dt.day >= 28)).all()
    held_out = result[result.held_out]
    assert r_squared(held_out.fare_amount, held_out.predicted_fare) >= 0.8
    assert len(reported()["linear setting"]) == 12


@pytest.mark.parametrize("intercept", [True, False])
def test_elastic_net_from_moments_matches_spark_ml(spark, intercept):
    rng = np.random.default_rng(1)
    x = rng.gamma(2, size=(200, 2)) * [1, 8]
    y = 3 + x @ [2.5, 0.3] + rng.normal(size=200)
    df = spark.createDataFrame(
        zip(x.tolist(), y.tolist()), "x array<double>, label double"
    )
    estimator = LinearRegression(
        regParam=0.3, elasticNetParam=0.5, fitIntercept=intercept
    )
    model = estimator.setTol(1e-12).fit(df.withColumn("features", array_to_vector("x")))
    augmented = np.column_stack([np.ones(200), x, y])
    coefficients = regression.ElasticNet(0.3, 0.5, intercept).fit(
        augmented.T @ augmented / 200
    )
    assert coefficients == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-4
    )


def test_glm_coefficients_and_standard_errors(spark, odd_dir):
    trips = load_trips_with_duration(odd_dir)
    terms = {
        "intercept": np.ones(len(trips)),
        "trip_distance": trips.trip_distance,
        "minutes": trips.minutes,
        "card": trips.payment_type == 1,
        "cash": trips.payment_type == 2,
    }
    x = np.column_stack(list(terms.values()))
    y = trips.fare_amount.to_numpy()
    gaussian_coef = np.linalg.lstsq(x, y)[0]
    gamma_coef = np.linalg.lstsq(x, np.log(y))[0]
    for _ in range(100):
        ratio = y / np.exp(x @ gamma_coef)
        gamma_coef += np.linalg.solve(x.T @ (x * ratio[:, None]), x.T @ (ratio - 1))
    fits = {
        "gaussian": (gaussian_coef, y - x @ gaussian_coef),
        "gamma": (gamma_coef, ratio - 1),
    }
    expected = []
    for family, (coefficients, residuals) in fits.items():
        variances = (
            np.linalg.inv(x.T @ x).diagonal() * (residuals @ residuals) / (len(y) - 5)
        )
        expected += zip([family] * 5, terms, coefficients, np.sqrt(variances))
    assert_rows_equal(regression.fare_glm(spark, odd_dir), expected, tolerance=1e-6)


def test_duration_tree_regressors(spark, larger_dir, reported):
    result = to_pandas(regression.duration_tree_regressors(spark, larger_dir))
    assert len(result) == len(load_trips_with_duration(larger_dir))
    held_out = result[result.pickup_ts.dt.day >= 22]
    reported_rmse = reported()["held-out root mean squared error"][0]
    for model in ("by_tree", "by_forest", "by_boosting"):
        assert r_squared(held_out.minutes, held_out[model]) >= 0.5
        squared_errors = (held_out.minutes - held_out[model]) ** 2
        assert reported_rmse[model] == pytest.approx(math.sqrt(squared_errors.mean()))


def test_partitioned_isotonic_fit_matches_minimax_formula(spark, odd_dir, as_if_large):
    fares = (
        priced(odd_dir)
        .groupby("trip_distance")
        .fare_amount.agg(["count", "sum", "mean"])
    )
    counts, sums = (np.r_[0, fares[column].cumsum()] for column in ("count", "sum"))

    def compute_fitted_value(end):
        means = (sums[end:] - sums[:end, None]) / (counts[end:] - counts[:end, None])
        return means.min(axis=1).max()

    fitted_values = map(compute_fitted_value, range(1, len(fares) + 1))
    expected = zip(fares.index, fares["count"], fares["mean"], fitted_values)
    assert_rows_equal(fare_isotonic_fit(spark, odd_dir), expected)


def test_weibull_fit_recovers_parameters_from_censored_durations(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=5000)
    durations = np.exp(2 + 0.7 * x) * rng.exponential(size=5000) ** 0.4
    censored_df = spark.createDataFrame(
        pd.DataFrame({"x": x, "true": durations})
    ).selectExpr(
        "array(x) AS features", "least(`true`, 10) AS duration", "`true` <= 10 AS ended"
    )
    model = fit_weibull(censored_df, size=1)
    assert [model.intercept, *model.slopes, model.scale] == pytest.approx(
        [2, 0.7, 0.4], abs=0.03
    )
    below_quantile = [
        duration < model.quantile([xi], 0.3) for duration, xi in zip(durations, x)
    ]
    assert np.mean(below_quantile) == pytest.approx(0.3, abs=0.02)
