"""Vector clustering and cluster evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.ml.fitting import SEED, fit_all
from martkit.ml.kernels import cluster_sums
from martkit.ml.metrics import silhouettes
from martkit.operators.bags import union_with_label
from martkit.operators.blocks import cached_batches
from martkit.reporting import create_empty_df, log_metrics, create_local_df
from martkit.sources.points import DIMENSIONS, read_valid_points


@dataclass(frozen=True)
class Clustering:
    centres: np.ndarray
    sizes: np.ndarray
    rounds: int


def fit_kmeans(
    points: DataFrame, centres: np.ndarray, stop_distance: float
) -> Clustering:
    """Run Lloyd's algorithm until the centres' total squared shift is at most ``stop_distance``.

    Empty clusters keep their previous centre.
    """
    with cached_batches(points.select("features")) as batches:
        for iteration in count(1):
            sizes, sums = cluster_sums(batches, centres)
            updated = np.divide(
                sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
            )
            if not np.sum((updated - centres) ** 2) > stop_distance:
                return Clustering(updated, sizes, iteration)
            centres = updated


@job
def kmeans_until_stable(
    spark: SparkSession, data_dir: str, clusters: int = 8, stop_distance: float = 0.001
) -> DataFrame:
    """Run k-means to convergence, initialized from the points with the smallest ids."""
    points = read_valid_points(spark, data_dir)
    seeds = points.select("point_id", "features").orderBy("point_id").take(clusters)
    rows = []
    if seeds:
        result = fit_kmeans(
            points, np.array([seed.features for seed in seeds]), stop_distance
        )
        rows = [
            (i, result.sizes[i], result.centres[i], result.rounds)
            for i in range(len(seeds))
        ]
    return create_local_df(
        spark, rows, "cluster int, points bigint, centre array<double>, rounds int"
    )


@job
def point_clusterings(
    spark: SparkSession, data_dir: str, clusters: int = 2, model_dir: str | None = None
) -> DataFrame:
    """Assign each point to a cluster with k-means, bisecting k-means and a Gaussian mixture."""
    points = read_valid_points(spark, data_dir).withColumn(
        "features", array_to_vector("features")
    )
    if points.isEmpty():
        return create_empty_df(
            spark, "model string, point_id bigint, cluster int, confidence double"
        )
    algorithms = {
        "kmeans": KMeans,
        "bisecting": BisectingKMeans,
        "mixture": GaussianMixture,
    }
    estimators = {
        name: algorithm(k=clusters, seed=SEED) for name, algorithm in algorithms.items()
    }
    models = fit_all(estimators, points.select("features"), model_dir)
    mixture = models.pop("mixture")
    predictions = {}
    for name, model in models.items():
        log_metrics(
            name, centres=model.clusterCenters(), cost=model.summary.trainingCost
        )
        predictions[name] = model.transform(points).withColumn("confidence", F.lit(1.0))
    log_metrics(
        "mixture",
        weights=mixture.weights,
        means=[gaussian.mean.toArray() for gaussian in mixture.gaussians],
        covariances=[gaussian.cov.toArray() for gaussian in mixture.gaussians],
        log_likelihood=mixture.summary.logLikelihood,
    )
    confidence = F.array_max(vector_to_array("probability"))
    predictions["mixture"] = mixture.transform(points).withColumn(
        "confidence", confidence
    )
    columns = ["point_id", "prediction AS cluster", "confidence"]
    return union_with_label(
        {k: df.selectExpr(*columns) for k, df in predictions.items()}, "model"
    )


@job
def silhouette_scores(
    spark: SparkSession, data_dir: str, column: str = "class_label"
) -> DataFrame:
    """Compute per-cluster and overall silhouette scores for the assignments in ``column``."""
    points = read_valid_points(spark, data_dir).filter(F.isnotnull(column))
    return silhouettes(
        points.select(F.col(column).alias("cluster"), "features"), DIMENSIONS
    )
