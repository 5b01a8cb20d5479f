"""Graph connectivity: connected components, shortest paths and transitive closure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import is_finite
from martkit.graph.edges import read_follower_edges, vertices, with_handles
from martkit.jobs import job
from martkit.operators.bags import stack
from martkit.operators.joins import KeySalter, salted_join
from martkit.session import rows_per_task
from martkit.sources.tables import read_table
from martkit.storage import MaterializedTable, materialize

_FRONTIERS_PER_MERGE = 8


def label_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with ``component_id``, the smallest id in its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration labels every
    vertex with the minimum-hash member of its neighbourhood, then merges vertices by label.
    The graph shrinks geometrically, so even a long path needs only O(log n) iterations.
    Once the contracted graph fits in a single task, its components are computed locally.
    """
    levels = [_group_neighbours(edges, seed=0)]
    contracted = _contract_edges(edges, levels[-1].frame)
    while contracted.rows > rows_per_task(edges.sparkSession):
        previous_edges = contracted
        levels.append(_group_neighbours(previous_edges.frame, seed=len(levels)))
        contracted = _contract_edges(previous_edges.frame, levels[-1].frame)
        previous_edges.release()
    root_labels = contracted.frame.groupBy(F.lit(True)).applyInArrow(
        _label_remaining_components, "id bigint, label bigint"
    )
    levels.append(materialize(root_labels))
    contracted.release()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels
        joined = salted_join(
            level, parent_labels.frame.toDF("label", "later_label"), "label", "left"
        )
        labels = materialize(
            joined.selectExpr("id", "coalesce(later_label, label) AS label")
        )
        parent_labels.release()
        level.release()
    component_ids = materialize(
        labels.frame.groupBy("label").agg(F.min("id").alias("component_id"))
    )
    return salted_join(labels, component_ids.frame, "label").drop("label")


def _group_neighbours(edges: DataFrame, seed: int) -> MaterializedTable:
    neighbourhoods = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (id, member)"
    )
    label = F.min_by("member", F.xxhash64(F.lit(seed), "member"))
    return materialize(neighbourhoods.groupBy("id").agg(label.alias("label")))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> MaterializedTable:
    labelled_edges = edges.join(labels.toDF("src", "a"), "src").join(
        labels.toDF("dst", "b"), "dst"
    )
    cross_edges = labelled_edges.filter("a != b").selectExpr(
        "least(a, b) AS src", "greatest(a, b) AS dst"
    )
    return materialize(cross_edges.distinct())


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex ids of an in-memory graph and the smallest id in each vertex's component."""
    ids, endpoints = np.unique([sources, targets], return_inverse=True)
    parents = np.arange(len(ids))
    while np.ptp(roots := parents[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return ids, ids[parents]


def _label_remaining_components(edges: pa.Table) -> pa.Table:
    ids, labels = local_connected_components(
        edges["src"].to_numpy(), edges["dst"].to_numpy()
    )
    return pa.table({"id": ids, "label": labels})


@job
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account in the follower graph with the smallest id in its connected component."""
    return with_handles(
        spark, data_dir, label_components(read_follower_edges(spark, data_dir))
    )


def shortest_path_distances(edges: DataFrame, source: int) -> DataFrame:
    """Return each vertex ``id`` with its shortest ``distance`` from ``source``, null if unreachable.

    A null ``weight`` defaults to 1; edges with a negative or non-finite weight are ignored. Each
    iteration relaxes only the frontier's outgoing edges and materializes only improved distances.
    """
    valid_edges = (
        edges.withColumn("length", F.coalesce("weight", F.lit(1.0)))
        .filter(is_finite("length") & (F.col("length") >= 0))
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
    edge_table = materialize(valid_edges)
    vertex_ids = materialize(vertices(edges)).frame
    salter = KeySalter.measure(edge_table, "src")
    frontier = materialize(
        vertex_ids.filter(F.col("id") == source).selectExpr("id", "0D AS distance")
    )
    frontiers = [frontier.frame]
    while frontier.rows:
        salted_frontier = salter.replicate(
            frontier.frame.withColumnRenamed("id", "src")
        )
        outgoing_edges = salter.scatter(edge_table.frame).join(
            salted_frontier, salter.join_keys
        )
        candidates = _min_distances(
            outgoing_edges.selectExpr("dst AS id", "distance + length AS distance")
        )
        known_distances = stack(frontiers).toDF("known_id", "known")
        frontier = materialize(
            candidates.join(
                known_distances, F.expr("id = known_id AND known <= distance"), "anti"
            )
        )
        frontiers.append(frontier.frame)
        if len(frontiers) > _FRONTIERS_PER_MERGE:
            frontiers = [materialize(_min_distances(stack(frontiers))).frame]
    return vertex_ids.join(_min_distances(stack(frontiers)), "id", "left")


def _min_distances(distances: DataFrame) -> DataFrame:
    return distances.groupBy("id").agg(F.min("distance").alias("distance"))


@job
def shortest_paths(spark: SparkSession, data_dir: str, source: int = 42) -> DataFrame:
    """Compute weighted shortest-path distances from one account over the follower graph."""
    return shortest_path_distances(read_follower_edges(spark, data_dir), source).toDF(
        "account_id", "distance"
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return every (``src``, ``dst``) pair connected by a directed path of one or more edges.

    Any shortest path not yet found starts with one of the longest found so far, so each
    iteration extends only those paths, doubling the maximum path length covered.
    """
    paths = materialize(edges.selectExpr("src", "dst", "1L AS links").distinct())
    max_hops = 1
    while not paths.frame.filter(F.col("links") == max_hops).isEmpty():
        previous_paths = paths
        prefixes = previous_paths.frame.filter(F.col("links") == max_hops).selectExpr(
            "src", "dst AS via"
        )
        joined = prefixes.join(
            previous_paths.frame.withColumnRenamed("src", "via"), "via"
        )
        candidates = previous_paths.frame.union(
            joined.select("src", "dst", F.col("links") + max_hops)
        )
        shortest = candidates.groupBy("src", "dst").agg(F.min("links").alias("links"))
        paths = materialize(shortest)
        previous_paths.release()
        max_hops *= 2
    return paths.frame.drop("links")


@job
def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestor-descendant account pairs in the invitation graph, including cycles."""
    invited_accounts = read_table(spark, data_dir, "accounts").filter(
        "invited_by IS NOT NULL"
    )
    edges = invited_accounts.selectExpr("invited_by AS src", "account_id AS dst")
    return reachable_pairs(edges).toDF("ancestor_id", "descendant_id")
