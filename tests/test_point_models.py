"""Tests for classification, clustering and decomposition of the labeled points."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from martkit.ml import classifiers, clustering, decomposition
from martkit.ml.tree_rules import decision_tree_rules
from tests.compare import assert_rows_equal, to_pandas, rows_of
from tests.tables import read_points, read_rows, write_tables


@pytest.mark.parametrize(
    ("job", "label", "models", "lead", "subject"),
    [
        (classifiers.linear_classifiers, "binary_label", 2, 0.1, "logistic threshold"),
        (classifiers.tree_classifiers, "binary_label", 3, 0.15, "held-out error"),
        (
            classifiers.multiclass_classifiers,
            "class_label",
            3,
            0.1,
            "held-out accuracy",
        ),
    ],
)
def test_classifiers_beat_baseline(
    spark, larger_dir, reported, job, label, models, lead, subject
):
    points, _ = read_points(larger_dir)
    by_model = to_pandas(job(spark, larger_dir)).groupby("model")
    assert len(by_model) == models and reported()[subject]
    for _, predictions in by_model:
        assert sorted(predictions.point_id) == points.point_id.tolist()
        assert (predictions.held_out == (predictions.point_id % 10 >= 7)).all()
        held_out = predictions[predictions.held_out].dropna()
        baseline_accuracy = held_out[label].value_counts(normalize=True).max()
        assert (
            held_out.prediction == held_out[label]
        ).mean() >= baseline_accuracy + lead


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    relabeled = [
        {**row, "binary_label": 1} if row["point_id"] % 10 >= 7 else row
        for row in read_rows(odd_dir, "labeled_points")
    ]
    before_df, after_df = (
        classifiers.linear_classifiers(spark, data_dir).drop("binary_label")
        for data_dir in (odd_dir, write_tables(tmp_path, labeled_points=relabeled))
    )
    assert_rows_equal(after_df, rows_of(before_df), tolerance=1e-6)


def test_gradient_descent(spark, odd_dir):
    points, features = read_points(odd_dir)
    has_valid_label = points.binary_label.isin([0, 1])
    x = features[has_valid_label]
    y = 2 * points.binary_label[has_valid_label].to_numpy() - 1
    weights = np.zeros(10)
    for _ in range(10):
        weights -= ((np.tanh(y * (x @ weights) / 2) - 1) / 2 * y) @ x
    actual_df = classifiers.logistic_gradient_descent(spark, odd_dir)
    assert_rows_equal(actual_df, enumerate(weights, 1), tolerance=1e-6)


def test_kmeans_until_stable(spark, odd_dir):
    _, features = read_points(odd_dir)
    centroids, iterations, shift = features[:8].copy(), 0, np.inf
    while shift > 0.001:
        nearest = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
        prev_centroids, iterations = centroids.copy(), iterations + 1
        for i in set(nearest):
            centroids[i] = features[nearest == i].mean(axis=0)
        shift = np.square(centroids - prev_centroids).sum()
    expected = [
        (i, (nearest == i).sum(), centroids[i].tolist(), iterations) for i in range(8)
    ]
    assert_rows_equal(clustering.kmeans_until_stable(spark, odd_dir), expected)


def test_kmeans_bisecting_and_gaussian_mixture(spark, odd_dir, folder, reported):
    _, features = read_points(odd_dir)
    assignments_df = clustering.point_clusterings(spark, odd_dir, model_dir=folder.uri)
    assignments = to_pandas(assignments_df).sort_values("point_id")
    saved_model = KMeansModel.load((folder / "kmeans").uri)
    assert np.allclose(saved_model.clusterCenters(), reported()["kmeans"][0]["centres"])
    assert assignments.confidence.between(0.5, 1).all()
    assert (assignments.groupby("model").cluster.nunique() == 2).all()
    for model in ("kmeans", "bisecting"):
        cluster_ids = assignments[assignments.model == model].cluster.to_numpy()
        means = np.array([features[cluster_ids == i].mean(axis=0) for i in (0, 1)])
        nearest = np.square(features[:, None] - means).sum(axis=2).argmin(axis=1)
        assert (nearest == cluster_ids).mean() > 0.98
        assert (
            np.square(features - means[cluster_ids]).mean()
            < 0.9 * features.var(axis=0).mean()
        )
    log_volume = np.linalg.slogdet(
        2 * np.pi * np.e * np.cov(features.T, ddof=0)
    ).logabsdet
    assert reported()["mixture"][0]["log_likelihood"] > -len(features) * log_volume / 2


def test_silhouette_scores(spark, odd_dir, as_if_large):
    points, features = read_points(odd_dir)
    features = features[points.class_label.notna()]
    labels = points.class_label.dropna().to_numpy()
    scores = np.zeros(len(labels))
    for i, distances in enumerate(np.square(features[:, None] - features).sum(axis=2)):
        same_class = labels == labels[i]
        if same_class.sum() > 1:
            a = distances[same_class].sum() / (same_class.sum() - 1)
            b = min(
                distances[labels == other].mean() for other in set(labels[~same_class])
            )
            scores[i] = (b - a) / max(a, b)
    expected = [
        (int(c), (labels == c).sum(), scores[labels == c].mean()) for c in set(labels)
    ]
    overall = (None, len(labels), scores.mean())
    assert_rows_equal(
        clustering.silhouette_scores(spark, odd_dir), [*expected, overall]
    )


def normalize_signs(vectors):
    return np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )


def test_principal_components(spark, odd_dir):
    points, features = read_points(odd_dir)
    axes = normalize_signs(np.linalg.svd(features - features.mean(axis=0)).Vh[:3])
    expected = zip(points.point_id, *(axes @ features.T))
    assert_rows_equal(decomposition.principal_components(spark, odd_dir), expected)


def test_truncated_svd(spark, odd_dir, folder):
    points, features = read_points(odd_dir)
    _, singular_values, right_vectors = np.linalg.svd(features)
    singular_values = singular_values[:5]
    right_vectors = normalize_signs(right_vectors[:5])
    actual_df = decomposition.truncated_svd(spark, odd_dir, output_dir=folder.uri)
    assert_rows_equal(
        actual_df, zip(range(1, 6), singular_values, right_vectors.tolist())
    )
    left_vectors = (features @ right_vectors.T / singular_values).tolist()
    assert_rows_equal(
        spark.read.parquet(folder.uri), zip(points.point_id, left_vectors)
    )


def test_svd_keeps_all_components_with_extreme_outlier(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(300, 10))
    features[0, 3] = 1e8
    rows = [
        {"point_id": i, "features": vector}
        for i, vector in enumerate(features.tolist())
    ]
    svd_df = decomposition.truncated_svd(
        spark, write_tables(tmp_path, labeled_points=rows)
    )
    assert_rows_equal(
        svd_df.select("singular_value"), zip(np.linalg.svdvals(features)[:5]), 1e-7
    )


def test_best_threshold_maximizes_f1_over_all_scores(spark):
    df = spark.range(20_000).selectExpr(
        "id / 7 score", "int(hash(id) % 9000 < id - 9000) y"
    )
    labels = to_pandas(df.orderBy("score")).y.to_numpy()
    f1 = (
        2 * labels[::-1].cumsum()[::-1] / (np.arange(len(labels), 0, -1) + labels.sum())
    )
    assert classifiers.find_best_threshold(df, "score", "y") == (
        f1.argmax() / 7,
        f1.max(),
    )


def test_tree_rules_reproduce_node_counts(spark, larger_dir, reported):
    points, features = read_points(larger_dir)
    labels = points.binary_label.to_numpy()
    nodes = (
        to_pandas(decision_tree_rules(spark, larger_dir))
        .set_index("node_id")
        .sort_index()
    )
    masks = {1: np.isin(labels, [0, 1])}
    for node_id, node in nodes.iterrows():
        positive_rate = labels[masks[node_id]].mean()
        assert (node.points, node.positives) == (
            masks[node_id].sum(),
            labels[masks[node_id]].sum(),
        )
        assert node.impurity == pytest.approx(2 * positive_rate * (1 - positive_rate))
        if node.gain > 0:
            left = features[:, int(node.feature)] <= node.threshold
            masks |= {
                2 * node_id: masks[node_id] & left,
                2 * node_id + 1: masks[node_id] & ~left,
            }
    assert list(nodes.index) == sorted(masks)
    assert nodes.groupby("feature").importance.first().sum() == pytest.approx(1)
    leaves = nodes[nodes.feature.isna()]
    correct = np.where(
        leaves.prediction, leaves.positives, leaves.points - leaves.positives
    ).sum()
    baseline_correct = max(nodes.positives[1], nodes.points[1] - nodes.positives[1])
    assert (correct - baseline_correct) / nodes.points[1] >= 0.3
    assert reported()["decision tree"][0]["rules"][0].startswith("if feature")


def test_svd_truncates_at_matrix_rank(spark, tmp_path):
    rows = [{"point_id": i, "features": [0.1 * i] * 5 + [0.3] * 5} for i in range(20)]
    data_dir = write_tables(tmp_path, labeled_points=rows)
    assert decomposition.truncated_svd(spark, data_dir).count() == 2
