"""Exact model evaluation metrics, computed as aggregations over all rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import ratio_or_zero
from martkit.operators.blocks import to_numpy
from martkit.operators.ranking import running_totals
from martkit.session import rows_per_task
from martkit.storage import materialize


def binary_metrics(df: DataFrame) -> DataFrame:
    """Compute binary classification metrics from ``score`` and boolean ``label`` and ``predicted``.

    Every distinct score is a threshold, with no binning; ROC and PR AUC use the trapezoidal rule.
    """
    score_counts = df.groupBy((-F.col("score")).alias("descending")).agg(
        F.expr("count_if(label) AS pos"),
        F.expr("count_if(NOT label) AS neg"),
        F.expr("count_if(label AND predicted) AS true_pos"),
        F.expr("count_if(NOT label AND NOT predicted) AS true_neg"),
    )
    precision = "(pos_before + pos) / (pos_before + pos + neg_before + neg)"
    prev_precision = (
        f"coalesce(try_divide(pos_before, pos_before + neg_before), {precision})"
    )
    totals = running_totals(score_counts, "descending", ["pos", "neg"]).agg(
        F.expr("sum(neg * (pos_before + pos / 2)) AS roc"),
        F.expr(f"sum(pos * ({precision} + {prev_precision}) / 2) AS pr"),
        *[F.sum(name).alias(name) for name in ("pos", "neg", "true_pos", "true_neg")],
    )
    pos, neg, true_pos, true_neg = map(F.col, ("pos", "neg", "true_pos", "true_neg"))
    n = pos + neg
    has_both_classes = (pos > 0) & (neg > 0)
    predicted_pos = true_pos + neg - true_neg
    class_counts = [(pos, true_pos, predicted_pos), (neg, true_neg, n - predicted_pos)]
    precision_sum = sum(
        support * ratio_or_zero(correct, predicted)
        for support, correct, predicted in class_counts
    )
    f1_sum = sum(
        support * ratio_or_zero(2 * correct, support + predicted)
        for support, correct, predicted in class_counts
    )
    return totals.select(
        F.coalesce(n, F.lit(0)).alias("n"),
        F.when(has_both_classes, F.col("roc") / pos / neg).alias("auc_roc"),
        F.when(has_both_classes, F.col("pr") / pos).alias("auc_pr"),
        ((true_pos + true_neg) / n).alias("accuracy"),
        (precision_sum / n).alias("weighted_precision"),
        (f1_sum / n).alias("weighted_f1"),
    )


def class_metrics(df: DataFrame) -> DataFrame:
    """Compute classification metrics for each ``label`` found in ``truth`` or ``prediction``.

    A metric is 0 when its denominator is 0.
    """
    confusion_matrix = df.groupBy("truth", "prediction").agg(F.count("*").alias("n"))
    unpivoted_df = confusion_matrix.selectExpr(
        """stack(2, truth, n, 0L, if(truth = prediction, n, 0L), prediction, 0L, n, 0L)
           AS (label, actual, predicted, correct)"""
    )
    count_cols = ("actual", "predicted", "correct")
    actual, predicted, correct = map(F.col, count_cols)
    # The unpartitioned window is safe because there is only one row per class.
    negatives = F.sum(actual).over(Window.partitionBy()) - actual
    return (
        unpivoted_df.groupBy("label")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumns(
            {
                "precision": ratio_or_zero(correct, predicted),
                "recall": ratio_or_zero(correct, actual),
                "f1": ratio_or_zero(2 * correct, actual + predicted),
                "false_positive_rate": ratio_or_zero(predicted - correct, negatives),
            }
        )
    )


def regression_errors(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared of ``prediction`` against ``truth`` for each group."""
    error = F.col("prediction") - F.col("truth")
    mse = F.avg(error * error)
    has_variance = F.min("truth") < F.max("truth")
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(has_variance, 1 - F.try_divide(mse, F.var_pop("truth"))).alias("r2"),
    )


def ranking_metrics(relevance_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute mean precision and NDCG at each cutoff ``k``, and mean average precision.

    ``relevance_df`` has one row per ``user`` and item, with a ``relevant`` flag and the item's
    1-based rank in ``place``, which is null for unranked items.
    """
    hit_rank = F.when(F.col("relevant"), F.col("place"))
    user_hits = relevance_df.groupBy("user").agg(
        F.count_if("relevant").alias("relevant"),
        F.sort_array(F.collect_list(hit_rank)).alias("hit_places"),
    )

    def compute_dcg(ranks: Column) -> Column:
        return F.aggregate(
            ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )

    precisions = F.transform("hit_places", lambda rank, i: (i + 1) / rank)
    average_precision = ratio_or_zero(
        F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x), "relevant"
    )
    hits = F.filter("hit_places", lambda rank: rank <= F.col("k"))
    ideal_ranks = F.sequence(F.lit(1), F.greatest(F.least("k", "relevant"), F.lit(1)))

    def average_over_users(metric: Column) -> Column:
        return F.sum(F.col("count") * metric) / F.sum("count")

    # Most users share values in these two columns, so evaluate each distinct combination once.
    return (
        user_hits.groupBy("relevant", "hit_places")
        .count()
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .groupBy("k")
        .agg(
            F.sum("count").alias("users"),
            average_over_users(F.size(hits) / F.col("k")).alias("precision_at_k"),
            average_over_users(compute_dcg(hits) / compute_dcg(ideal_ranks)).alias(
                "ndcg_at_k"
            ),
            average_over_users(average_precision).alias("mean_average_precision"),
        )
    )


def multilabel_metrics(df: DataFrame) -> DataFrame:
    """Compute multilabel metrics from ``predicted`` and ``truth`` arrays (no nulls or duplicates)."""
    num_labels = df.select(F.explode("truth")).distinct().count()
    sizes_df = df.selectExpr(
        "size(array_intersect(predicted, truth)) AS h",
        "size(predicted) AS p",
        "size(truth) AS t",
    )
    hits = F.col("h")
    predicted = F.col("p")
    actual = F.col("t")
    n = F.count("*")
    ratio_terms = {
        "precision": (hits, predicted),
        "recall": (hits, actual),
        "accuracy": (hits, predicted + actual - hits),
        "f1": (2 * hits, predicted + actual),
    }
    sample_averages = [
        ratio_or_zero(F.sum(ratio_or_zero(*terms)), n).alias(f"mean_{name}")
        for name, terms in ratio_terms.items()
    ]
    micro_averages = [
        ratio_or_zero(*map(F.sum, ratio_terms[name])).alias(f"micro_{name}")
        for name in ("precision", "recall", "f1")
    ]
    mismatches = predicted + actual - 2 * hits
    return sizes_df.agg(
        n.alias("n"),
        *sample_averages,
        *micro_averages,
        ratio_or_zero(F.count_if(mismatches == 0), n).alias("subset_accuracy"),
        ratio_or_zero(F.avg(mismatches), F.lit(num_labels)).alias("hamming_loss"),
    )


def silhouettes(points: DataFrame, dim: int) -> DataFrame:
    """Compute the mean silhouette score of ``features`` per ``cluster`` and overall (null cluster).

    Uses squared Euclidean distance. A point's mean squared distance to a cluster equals its squared
    distance to the centroid plus the cluster variance, which avoids pairwise comparisons. Cluster
    statistics are sent to tasks in size-limited batches, with one pass per batch.
    """
    spark = points.sparkSession
    coordinates = [F.col("features")[i] for i in range(dim)]
    cluster_stats = materialize(
        points.groupBy("cluster").agg(
            F.count("*").alias("members"),
            F.array(*map(_exact_mean, coordinates)).alias("mean"),
            sum(map(F.var_pop, coordinates)).alias("variance"),
        )
    )
    num_passes = math.ceil(cluster_stats.rows * dim / rows_per_task(spark))
    distances_df = points.selectExpr(
        "cluster", "features", "double('nan') AS a", "double('inf') AS b"
    )
    for pass_index in range(num_passes):
        in_batch = F.pmod(F.hash("cluster"), F.lit(num_passes)) == pass_index
        distances_df = _update_cluster_distances(
            distances_df, cluster_stats.frame.filter(in_batch).collect()
        )
        if pass_index < num_passes - 1:
            distances_df = materialize(distances_df).frame
    a, b = F.col("a"), F.col("b")
    score = F.when(F.isnan(a), 0.0).otherwise(ratio_or_zero(b - a, F.greatest(a, b)))
    totals = distances_df.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum(score).alias("total")
    )
    mean_score = F.when(F.lit(cluster_stats.rows > 1), F.sum("total") / F.sum("n"))
    return totals.rollup("cluster").agg(
        F.sum("n").alias("points"), mean_score.alias("silhouette")
    )


def _exact_mean(value: Column) -> Column:
    """Return the mean clamped to [min, max], avoiding rounding error when all values are equal."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def _update_cluster_distances(
    points: DataFrame, cluster_stats: Sequence[tuple]
) -> DataFrame:
    """Update each point's intra-cluster distance ``a`` and nearest-other-cluster distance ``b``."""

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, features, intra_distance, nearest_distance = map(
                to_numpy, batch.columns
            )
            for label, cluster_size, centroid, variance in cluster_stats:
                distance = np.square(features - centroid).sum(axis=1) + variance
                in_cluster = labels == label
                nearest_distance = np.where(
                    in_cluster, nearest_distance, np.minimum(nearest_distance, distance)
                )
                if cluster_size > 1:
                    intra_distance = np.where(
                        in_cluster,
                        distance * cluster_size / (cluster_size - 1),
                        intra_distance,
                    )
            yield pa.record_batch(
                [*batch.columns[:2], intra_distance, nearest_distance],
                batch.schema.names,
            )

    return points.mapInArrow(update_partition, points.schema)
