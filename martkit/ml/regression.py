"""Regression models for trip fares and durations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from itertools import chain, product

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import draws
from martkit.jobs import job
from martkit.ml.datasets import trips_with_duration
from martkit.ml.fitting import SEED, TREE_DEPTH, fit_all, training_copy
from martkit.reporting import create_empty_df, log_metrics, create_local_df
from martkit.session import run_concurrently
from martkit.sources.fleets import CARD, CASH
from martkit.sources.tables import stored_row_id
from martkit.storage import materialize

FARE_FORMULA = "fare_amount ~ trip_distance + minutes + payment"
FARE_LINKS = {"gaussian": "identity", "gamma": "log"}

_MAX_ITERATIONS = 10_000
_COEFFICIENTS_SCHEMA = (
    "family string, term string, coefficient double, std_error double"
)


@dataclass(frozen=True)
class ElasticNet:
    """Linear regression with L1 and L2 penalties on standardized features, as in ``pyspark.ml``.

    It is fitted from ``moments``, the second-moment matrix of the columns [1, features, target].
    """

    strength: float
    l1_share: float
    intercept: bool

    def fit(self, moments: np.ndarray) -> np.ndarray:
        """Fit by coordinate descent and return the intercept followed by the feature weights."""
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        *feature_stds, target_std = np.sqrt(np.maximum(covariance.diagonal(), 0))
        gram = covariance if self.intercept else moments[1:, 1:]
        l1 = self.strength * self.l1_share
        l2 = self.strength * (1 - self.l1_share) / (target_std or 1)
        weights = np.zeros(len(feature_stds))
        for _ in range(_MAX_ITERATIONS):
            prev_weights = weights.copy()
            for i in np.flatnonzero(feature_stds):
                residual_corr = (
                    gram[i, -1] - gram[i, :-1] @ weights + gram[i, i] * weights[i]
                )
                soft_thresholded = math.copysign(
                    max(abs(residual_corr) - l1 * feature_stds[i], 0), residual_corr
                )
                weights[i] = soft_thresholded / (gram[i, i] + l2 * feature_stds[i] ** 2)
            if np.allclose(weights, prev_weights, rtol=1e-12, atol=0):
                break
        return np.array(
            [means[-1] - means[:-1] @ weights if self.intercept else 0.0, *weights]
        )


def root_mean_squared_error(coefficients: np.ndarray, moments: np.ndarray) -> float:
    residual_weights = np.append(coefficients, -1.0)
    return math.sqrt(max(residual_weights @ moments @ residual_weights, 0))


def tune_linear_model(
    df: DataFrame,
    columns: Sequence[str],
    is_validation: Column,
    param_grid: Sequence[ElasticNet],
) -> np.ndarray:
    """Select the hyperparameters with the lowest validation RMSE, then refit on all rows.

    The last of ``columns`` is the target. Fits and errors depend only on sums of products, so
    a grid of any size takes a single pass over ``df``.
    """
    terms = ["1D", *columns]
    sums_sql = ", ".join(f"sum({a} * {b})" for a, b in product(terms, repeat=2))
    split_sums = df.groupBy(is_validation).agg(F.expr(f"array({sums_sql})")).collect()
    gram_by_split = {
        split: np.reshape(values, (len(terms), -1)) for split, values in split_sums
    }
    if not gram_by_split:
        return np.zeros(len(columns))
    full_moments = sum(gram_by_split.values())
    train_moments, validation_moments, full_moments = (
        gram / gram[0, 0]
        for gram in (
            gram_by_split.get(False, full_moments),
            gram_by_split.get(True, full_moments),
            full_moments,
        )
    )
    rmse_by_params = {
        params: root_mean_squared_error(params.fit(train_moments), validation_moments)
        for params in param_grid
    }
    for params, rmse in rmse_by_params.items():
        log_metrics("linear setting", **asdict(params), validation_rmse=rmse)
    best_params = min(rmse_by_params, key=rmse_by_params.get)
    coefficients = best_params.fit(full_moments)
    log_metrics("linear model", **asdict(best_params), coefficients=coefficients)
    return coefficients


@job
def fare_regression_tuned(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = (0.1, 0.01),
    l1_shares: Sequence[float] = (0.0, 0.5, 1.0),
    validation_share: float = 0.2,
) -> DataFrame:
    """Predict fares from distance and duration, holding out pickups from day 28 of each month on."""
    columns = ["trip_distance", "minutes", "fare_amount"]
    trips = trips_with_duration(spark, data_dir).select(
        "pickup_ts",
        *columns,
        (F.dayofmonth("pickup_ts") >= 28).alias("held_out"),
        stored_row_id().alias("row_id"),
    )
    param_grid = [
        ElasticNet(*values) for values in product(strengths, l1_shares, (True, False))
    ]
    is_validation = draws.uniform(SEED, "validation", "row_id") < validation_share
    base_fare, per_mile, per_minute = tune_linear_model(
        trips.filter("NOT held_out"), columns, is_validation, param_grid
    ).tolist()
    predicted_fare = (
        base_fare + per_mile * F.col("trip_distance") + per_minute * F.col("minutes")
    )
    return trips.drop("row_id").withColumn("predicted_fare", predicted_fare)


def fit_glms(df: DataFrame, formula: str, links: Mapping[str, str]) -> DataFrame:
    """Fit an R ``formula`` for each GLM family and link; return coefficients and standard errors.

    String columns are one-hot encoded into terms named by value, dropping the alphabetically last.
    Vector columns produce one term per element.
    """
    if df.isEmpty():
        return create_empty_df(df.sparkSession, _COEFFICIENTS_SCHEMA)
    formula_model = RFormula(formula=formula, stringIndexerOrderType="alphabetAsc").fit(
        df
    )
    training_df = formula_model.transform(df).select("features", "label")
    attr_groups = training_df.schema["features"].metadata["ml_attr"]["attrs"].values()
    terms = [
        name
        for _, name in sorted(
            (attr["idx"], attr["name"]) for group in attr_groups for attr in group
        )
    ]
    for column, dtype in df.dtypes:
        if dtype in ("string", "vector"):
            terms = [term.removeprefix(f"{column}_") for term in terms]

    def fit_family(family: str, training_df: DataFrame) -> list[tuple]:
        model = GeneralizedLinearRegression(
            family=family, link=links[family], maxIter=100, tol=1e-8
        ).fit(training_df)
        # Spark does not provide standard errors when terms are collinear.
        std_errors = [None] * (len(terms) + 1)
        with suppress(UnsupportedOperationException):
            std_errors = model.summary.coefficientStandardErrors
        estimates = zip(
            [*terms, "intercept"], [*model.coefficients, model.intercept], std_errors
        )
        return [(family, *estimate) for estimate in estimates]

    with training_copy(training_df) as cached_df:
        results = run_concurrently(
            df.sparkSession, lambda family: fit_family(family, cached_df), links
        )
    return create_local_df(
        df.sparkSession, chain.from_iterable(results), _COEFFICIENTS_SCHEMA
    )


@job
def fare_glm(
    spark: SparkSession,
    data_dir: str,
    formula: str = FARE_FORMULA,
    links: Mapping[str, str] = FARE_LINKS,
) -> DataFrame:
    """Fit generalized linear models of fares; ``payment`` expands to card and cash indicators."""
    payment_type = F.col("payment_type")
    indicators = {
        "card": payment_type.eqNullSafe(CARD),
        "cash": payment_type.eqNullSafe(CASH),
    }
    trips = trips_with_duration(spark, data_dir).withColumns(indicators)
    trips = VectorAssembler(inputCols=list(indicators), outputCol="payment").transform(
        trips
    )
    return fit_glms(trips, formula, links)


@job
def duration_tree_regressors(
    spark: SparkSession,
    data_dir: str,
    forest_trees: int = 20,
    boosting_rounds: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict trip minutes with a decision tree, a random forest and gradient-boosted trees.

    Pickups on or after the 22nd of each month are held out. A least-squares fit depends only on
    the count and mean duration of trips with identical features, so the models train on those
    weighted means, which greatly reduces the row count for large tables.
    """
    trips = trips_with_duration(spark, data_dir).selectExpr(
        "pickup_ts",
        "trip_distance",
        "minutes",
        "day(pickup_ts) >= 22 AS held_out",
        "hour(pickup_ts) AS hour",
        "dayofweek(pickup_ts) AS weekday",
    )
    feature_cols = ["trip_distance", "hour", "weekday"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    means_df = (
        trips.filter("NOT held_out")
        .groupBy(feature_cols)
        .agg(F.avg("minutes").alias("label"), F.count("*").alias("trips"))
    )
    common_params = {"weightCol": "trips", "maxDepth": TREE_DEPTH, "seed": SEED}
    estimators = {
        "by_tree": DecisionTreeRegressor(**common_params),
        # By default each split samples a third of the features, which would usually omit distance.
        "by_forest": RandomForestRegressor(
            numTrees=forest_trees, featureSubsetStrategy="all", **common_params
        ),
        "by_boosting": GBTRegressor(maxIter=boosting_rounds, **common_params),
    }
    if trips.isEmpty():
        return trips.drop("hour", "weekday").withColumns(
            dict.fromkeys(estimators, F.lit(0.0))
        )
    models = fit_all(
        estimators, assembler.transform(means_df).drop(*feature_cols), model_dir
    )
    trips = assembler.transform(trips).drop("hour", "weekday")
    for name, model in models.items():
        trips = model.setPredictionCol(name).transform(trips)
    rmse_exprs = {
        name: F.sqrt(
            F.avg(F.when(F.col("held_out"), (F.col(name) - F.col("minutes")) ** 2))
        )
        for name in models
    }
    predictions_table = materialize(trips.drop("features"))
    log_metrics(
        "held-out root mean squared error", **predictions_table.measure(**rmse_exprs)
    )
    return predictions_table.frame
