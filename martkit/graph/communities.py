"""Power iteration clustering (Lin and Cohen, 2010).

Each iteration sets a vertex's value to the weighted mean of its neighbours' values. Values converge
much faster within a community than across communities, so k-means on them separates communities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite
from martkit.graph.edges import read_follower_edges, propagate, vertices
from martkit.jobs import job
from martkit.ml.clustering import fit_kmeans
from martkit.storage import materialize

# K-means stops once centroids move by less than about 1% of the values' standard deviation.
_CONVERGENCE_TOLERANCE = 1e-4


def run_power_iteration(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each vertex's ``id`` and final ``value``, starting from its weighted degree.

    ``edges`` must have a positive ``weight``. Direction is ignored and duplicate edges are summed.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    degrees = materialize(
        symmetric_edges.groupBy("dst").agg(F.sum("weight").alias("degree"))
    ).frame
    grouped_edges = symmetric_edges.join(degrees, "dst").groupBy("src", "dst")
    normalised_edges = materialize(
        grouped_edges.agg(F.expr("sum(weight / degree) AS share"))
    )
    dst_id = F.col("dst").alias("id")
    mean = F.expr("sum(value * share) AS value")
    initial_state = degrees.toDF("id", "value")
    return propagate(
        normalised_edges,
        initial_state,
        lambda msgs: msgs.groupBy(dst_id).agg(mean),
        steps=iterations,
    )


def cluster_values(df: DataFrame, clusters: int) -> DataFrame:
    """Replace ``value`` with its k-means ``cluster``, numbered in ascending centroid order."""
    mean, stddev = df.agg(F.avg("value"), F.stddev_pop("value")).first()
    if not stddev:
        return df.select("id", F.lit(0).alias("cluster"))
    z_score = (F.col("value") - mean) / stddev
    features_df = df.select(F.array(z_score).alias("features"))
    model = fit_kmeans(
        features_df, np.linspace(-1, 1, clusters)[:, None], _CONVERGENCE_TOLERANCE
    )
    centroids = np.sort(model.centres.ravel())
    boundaries = ((centroids[:-1] + centroids[1:]) / 2).tolist()
    cluster = sum(
        ((z_score > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return df.select("id", cluster.alias("cluster"))


@job
def graph_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 2, iterations: int = 20
) -> DataFrame:
    """Assign each ``account_id`` in the follower graph a ``cluster`` by power iteration clustering.

    The affinity of two accounts is the total weight of their edges in both directions, with null
    weights treated as 1. An account with no affinity to any other account gets a null cluster.
    """
    edges = read_follower_edges(spark, data_dir).withColumn(
        "weight", F.expr("coalesce(weight, 1D)")
    )
    valid_edges = edges.filter(
        is_finite("weight") & F.expr("weight > 0 AND src != dst")
    )
    assignments = cluster_values(run_power_iteration(valid_edges, iterations), clusters)
    return vertices(edges).join(assignments, "id", "left").toDF("account_id", "cluster")
