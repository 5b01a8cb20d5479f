"""Classification jobs for the labelled points. Ids ending in 7, 8 or 9 form the holdout set."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.vectors import dot
from martkit.jobs import job
from martkit.ml.datasets import as_label, class_sizes, last_digit_at_least
from martkit.ml.fitting import SEED, TREE_DEPTH, fit_all
from martkit.ml.kernels import logistic_derivatives
from martkit.operators.bags import union_with_label
from martkit.operators.blocks import cached_batches
from martkit.operators.ranking import running_totals
from martkit.reporting import create_empty_df, log_metrics, create_local_df
from martkit.sources.points import DIMENSIONS, read_valid_points
from martkit.storage import materialize

ELASTIC_NET = {"regParam": 0.3, "elasticNetParam": 0.8}
HIDDEN_LAYERS = (5, 4)

_TRAINING_FILTER = "NOT held_out AND binary_label IN (0, 1)"
_POINT_SCHEMA = "model string, point_id bigint, held_out boolean"


def _split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points with a ``held_out`` flag, a ``values`` array and a ``features`` ML vector."""
    return read_valid_points(spark, data_dir).withColumns(
        {
            "held_out": last_digit_at_least("point_id", 7),
            "values": F.col("features"),
            "features": array_to_vector("features"),
        }
    )


def _binary_training_set(points: DataFrame) -> DataFrame:
    labelled_df = points.filter(_TRAINING_FILTER)
    return labelled_df.select("features", as_label(F.col("binary_label"), 2))


def _margin(model: Model) -> Column:
    return dot("values", model.coefficients.toArray()) + model.intercept


def find_best_threshold(
    df: DataFrame, score_col: str, label_col: str
) -> tuple[float, float]:
    """Try every score as an inclusive threshold for label 1; return the best by F1, and its F1."""
    counts = df.groupBy(score_col).agg(
        F.count("*").alias("rows"), F.sum(label_col).alias("positives")
    )
    true_pos = "positives_total - positives_before"
    predicted_pos = "rows_total - rows_before"
    f1 = F.expr(f"2 * ({true_pos}) / ({predicted_pos} + positives_total) AS f1")
    scored_df = running_totals(counts, score_col, ["rows", "positives"]).select(
        score_col, f1
    )
    return tuple(scored_df.orderBy(F.desc("f1"), score_col).first())


def _evaluate_holdout(
    predictions: Mapping[str, DataFrame], label_col: str
) -> tuple[DataFrame, dict]:
    """Union and materialize the predictions; return them with each model's holdout accuracy."""
    columns = ["point_id", "held_out", label_col, "int(prediction) AS prediction"]
    union_df = union_with_label(
        {k: v.selectExpr(*columns) for k, v in predictions.items()}, "model"
    )
    is_correct = F.when(
        F.col("held_out"), F.col("prediction") == F.col(label_col)
    ).cast("double")
    accuracies = {
        name: F.avg(F.when(F.col("model") == name, is_correct)) for name in predictions
    }
    materialized = materialize(union_df)
    return materialized.frame, materialized.measure(**accuracies)


@job
def linear_classifiers(
    spark: SparkSession, data_dir: str, rounds: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Predict each point's margin and class with logistic regression and a linear SVM."""
    points = _split_points(spark, data_dir)
    if points.isEmpty():
        return create_empty_df(
            spark, f"{_POINT_SCHEMA}, binary_label int, margin double, prediction int"
        )
    estimators = {
        "logistic": LogisticRegression(maxIter=rounds, **ELASTIC_NET),
        "svm": LinearSVC(maxIter=rounds, regParam=0.1),
    }
    models = fit_all(estimators, _binary_training_set(points), model_dir)
    for name, model in models.items():
        log_metrics(
            name, coefficients=model.coefficients.toArray(), intercept=model.intercept
        )
    margins = points.withColumns(
        {name: _margin(model) for name, model in models.items()}
    )
    margin, f1 = find_best_threshold(
        margins.filter(_TRAINING_FILTER), "logistic", "binary_label"
    )
    log_metrics(
        "logistic threshold", threshold=0.5 + 0.5 * np.tanh(margin / 2), training_f1=f1
    )
    id_cols = ["point_id", "held_out", "binary_label"]
    return margins.unpivot(id_cols, list(models), "model", "margin").selectExpr(
        "model", *id_cols, "margin", "int(margin > 0) AS prediction"
    )


@job
def tree_classifiers(
    spark: SparkSession, data_dir: str, trees: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Each point's class by a decision tree, a random forest and boosted trees."""
    points = _split_points(spark, data_dir)
    if points.isEmpty():
        return create_empty_df(
            spark, f"{_POINT_SCHEMA}, binary_label int, prediction int"
        )
    estimators = {
        "tree": DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=SEED),
        "forest": RandomForestClassifier(
            numTrees=trees, maxDepth=TREE_DEPTH, seed=SEED
        ),
        "boosted": GBTClassifier(maxIter=trees, maxDepth=TREE_DEPTH, seed=SEED),
    }
    models = fit_all(estimators, _binary_training_set(points), model_dir)
    predictions = {name: model.transform(points) for name, model in models.items()}
    classified_df, accuracy = _evaluate_holdout(predictions, "binary_label")
    error_rates = {
        name: None if value is None else 1 - value for name, value in accuracy.items()
    }
    log_metrics("held-out error", **error_rates)
    return classified_df


@job
def multiclass_classifiers(
    spark: SparkSession, data_dir: str, rounds: int = 100, model_dir: str | None = None
) -> DataFrame:
    """Classify each point with multinomial and one-vs-rest logistic regression, and a small MLP."""
    points = _split_points(spark, data_dir)
    if points.isEmpty():
        return create_empty_df(
            spark, f"{_POINT_SCHEMA}, class_label int, prediction int"
        )
    labelled_df = points.filter("NOT held_out AND class_label IS NOT NULL")
    classes = list(class_sizes(labelled_df, "class_label"))
    label = F.col("class_label")
    ovr_labels = {f"is_class_{i}": label == value for i, value in enumerate(classes)}
    train_df = labelled_df.select(
        "features",
        as_label(F.array_position(F.lit(classes), label) - 1, len(classes)),
        *[as_label(is_class, 2, name) for name, is_class in ovr_labels.items()],
    )
    layers = [DIMENSIONS, *HIDDEN_LAYERS, len(classes)]
    estimators = {
        "perceptron": MultilayerPerceptronClassifier(
            layers=layers, maxIter=rounds, seed=SEED
        ),
        "multinomial": LogisticRegression(
            family="multinomial", maxIter=rounds, **ELASTIC_NET
        ),
        **{
            name: LogisticRegression(labelCol=name, maxIter=rounds)
            for name in ovr_labels
        },
    }
    models = fit_all(estimators, train_df, model_dir)
    # Take the argmax with a native expression, since the built-in OneVsRest scores row by row.
    margins = F.array(*[_margin(models[name]) for name in ovr_labels])
    best_class_index = F.array_position(margins, F.array_max(margins)) - 1
    indexed_dfs = {
        "multinomial": models["multinomial"].transform(points),
        "one_vs_rest": points.withColumn("prediction", best_class_index),
        "perceptron": models["perceptron"].transform(points),
    }
    decoded = F.lit(classes)[F.col("prediction").cast("int")]
    predictions = {
        name: df.withColumn("prediction", decoded) for name, df in indexed_dfs.items()
    }
    classified_df, accuracy = _evaluate_holdout(predictions, "class_label")
    log_metrics("held-out accuracy", **accuracy)
    return classified_df


@job
def logistic_gradient_descent(
    spark: SparkSession, data_dir: str, rounds: int = 10
) -> DataFrame:
    """Fit weights from zero with ``rounds`` unit gradient steps on the summed logistic loss."""
    labelled_df = read_valid_points(spark, data_dir).filter("binary_label IN (0, 1)")
    weights = np.zeros(DIMENSIONS)
    with cached_batches(labelled_df.select("features", "binary_label")) as batches:
        for _ in range(rounds):
            gradient, _ = logistic_derivatives(batches, weights)
            weights = weights - gradient
    return create_local_df(spark, enumerate(weights, 1), "feature int, weight double")
