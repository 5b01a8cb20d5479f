"""Tests comparing similarity searches with brute-force pairwise results."""

import random
from collections import Counter
from contextlib import suppress
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from martkit import storage
from martkit.similarity.handles import similar_handles
from martkit.similarity.matches import find_top_matches
from martkit.similarity.matrices import (
    estimated_cosines,
    movie_similarities,
    movie_similarity_estimates,
)
from martkit.similarity.points import near_point_pairs
from martkit.storage import materialize
from tests.compare import assert_rows_equal, to_pandas, rows_of
from tests.tables import read_points, read_rows, write_tables


def assert_high_recall_pairs(actual_df, true_distances):
    """Assert no false positives or duplicates, all exact matches, and >= 90% recall on the rest."""
    rows = rows_of(actual_df)
    distances = {(a, b): distance for a, b, distance in rows}
    assert len(distances) == len(rows)
    assert distances == pytest.approx(
        {pair: true_distances[pair] for pair in distances}
    )
    missed = [
        distance for pair, distance in true_distances.items() if pair not in distances
    ]
    nonzero_count = sum(distance > 0 for distance in true_distances.values())
    assert nonzero_count > 50 and all(missed) and len(missed) <= 0.1 * nonzero_count


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(row[j] + 1, prev[j + 1] + 1, prev[j] + (source_char != target_char))
            )
    return row[-1]


def test_similar_handles_have_edit_distance_one(spark, odd_dir, as_if_large):
    accounts = read_rows(odd_dir, "accounts")
    counts = Counter(row["handle"].lower() for row in accounts if row["handle"])
    pairs = [
        (a, b) for a, b in combinations(sorted(counts), 2) if edit_distance(a, b) == 1
    ]
    rows = rows_of(similar_handles(spark, odd_dir))
    assert sorted(row[:4] for row in rows) == [
        (a, b, counts[a], counts[b]) for a, b in pairs
    ]
    phonetic_matches = {row[:2]: row[4] for row in rows}
    assert phonetic_matches["ashcraft", "ashcroft"] is True
    assert phonetic_matches["a", "b"] is False
    assert phonetic_matches["a", "a😀"] is None


def test_near_point_pairs(spark, odd_dir, tmp_path, as_if_large):
    cluster = np.random.default_rng(1).normal(scale=0.06, size=(120, 10))
    added = [
        {"point_id": -i, "features": list(vector)}
        for i, vector in enumerate(cluster, 1)
    ]
    data_dir = write_tables(
        tmp_path, labeled_points=read_rows(odd_dir, "labeled_points") + added
    )
    points, features = read_points(data_dir)
    distances = np.linalg.norm(features[:, None] - features, axis=2)
    near_pairs = zip(*np.nonzero(np.triu(distances < 0.2, 1)))
    expected = {
        (points.point_id[a], points.point_id[b]): distances[a, b] for a, b in near_pairs
    }
    assert_high_recall_pairs(near_point_pairs(spark, data_dir), expected)


@pytest.fixture
def disk_use(spark, monkeypatch):
    """Record the total bytes in new shuffle and scratch files after each table is written."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    roots = [
        *block_manager.localDirsString(),
        spark.conf.get(storage.CHECKPOINT_SETTING),
    ]

    def list_files():
        return {
            path / name
            for root in roots
            for path, _, names in Path(root).walk()
            for name in names
        }

    existing_files = list_files()
    original_write = storage.write_and_read
    bytes_used = []

    def write_and_measure(*args):
        result = original_write(*args)
        bytes_used.append(0)
        for file in list_files() - existing_files:
            with suppress(FileNotFoundError):
                bytes_used[-1] += file.stat().st_size
        return result

    monkeypatch.setattr(storage, "write_and_read", write_and_measure)
    return bytes_used


def test_movie_cosine_similarities(spark, odd_dir, as_if_large, reported):
    ratings = pd.DataFrame(read_rows(odd_dir, "movie_ratings")).query(
        "0 < rating < inf"
    )
    matrix = ratings.pivot_table("rating", "account_id", "movie_id", fill_value=0)
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    cosines = (normalized.T @ normalized).stack(future_stack=True)
    actual_df = movie_similarities(spark, odd_dir)
    assert_rows_equal(
        actual_df.drop("estimate"),
        [(a, b, c) for (a, b), c in cosines.items() if a < b and c],
    )
    pairs = to_pandas(actual_df)
    reported_mae = reported()["cosine estimate"][0]["mean_absolute_error"]
    assert reported_mae == pytest.approx((pairs.estimate - pairs.cosine).abs().mean())
    assert (pairs.estimate - pairs.cosine)[pairs.cosine >= 0.1].abs().mean() <= 0.06
    nonzero_estimates = rows_of(actual_df.drop("cosine").where("estimate != 0"))
    assert_rows_equal(movie_similarity_estimates(spark, odd_dir), nonzero_estimates)


def test_cosine_estimates_on_tall_matrix(spark):
    entries_df = spark.range(40_000).selectExpr(
        "id div 20 AS row", "id % 20 AS col", "1D AS value"
    )
    estimates = to_pandas(
        estimated_cosines(entries_df.where("hash(row, col) > 0"), 0.1)
    ).estimate
    assert len(estimates) == 190
    assert estimates.mean() == pytest.approx(0.5, abs=0.04)
    assert 0.02 < estimates.std() < 0.1


@pytest.mark.parametrize("unit_length", [False, True])
def test_top_matches_are_exact_and_prune_most_cells(
    spark, as_if_large, reported, unit_length
):
    left, right = (np.random.default_rng(n).normal(size=(n, 3)) for n in (120, 700))
    if unit_length:
        right /= np.linalg.norm(right, axis=1, keepdims=True)
    tables = (
        materialize(
            spark.createDataFrame(
                enumerate(side.tolist()), "id long, vector array<double>"
            )
        )
        for side in (left, right)
    )
    expected = [
        (query_id, match_id, scores[match_id], rank)
        for query_id, scores in enumerate(left @ right.T)
        for rank, match_id in enumerate(np.argsort(-scores)[:4], 1)
    ]
    assert_rows_equal(find_top_matches(*(table.frame for table in tables), 4), expected)
    (search_stats,) = reported()["best matches"]
    assert search_stats["visits"] < 0.3 * len(left) * search_stats["cells"]


def test_dense_points_use_smaller_grid_cells_with_high_recall(
    spark, tmp_path, reported
):
    features = np.random.default_rng(0).normal(scale=0.12, size=(1500, 10))
    rows = [
        {"point_id": i, "features": vector}
        for i, vector in enumerate(features.tolist())
    ]
    distances = np.linalg.norm(features[:, None] - features, axis=2)
    expected = {
        (a, b): distances[a, b]
        for a, b in np.argwhere(distances < 0.2).tolist()
        if a < b
    }
    assert_high_recall_pairs(
        near_point_pairs(spark, write_tables(tmp_path, labeled_points=rows)), expected
    )
    (search_stats,) = reported()["close vectors"]
    assert search_stats["cube_radii"] < 3 and search_stats[
        "candidates_per_grid"
    ] <= len(rows)
