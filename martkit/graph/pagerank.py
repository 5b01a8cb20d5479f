"""PageRank. Scores are not normalised, and dangling vertices do not redistribute their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.graph.edges import (
    read_follower_edges,
    propagate,
    vertices,
    with_handles,
    with_self_loops,
)
from martkit.jobs import job
from martkit.sources.tables import read_table
from martkit.storage import materialize

RESET_PROBABILITY = 0.15
DAMPING = 0.85


def _transition_probabilities(edges: DataFrame, count_repeats: bool) -> DataFrame:
    """Return each distinct edge with its transition probability as ``share``."""
    multiplicity = F.count("*") if count_repeats else F.lit(1)
    distinct_edges = edges.groupBy("src", "dst").agg(multiplicity.alias("copies"))
    out_degrees = materialize(
        distinct_edges.groupBy("src").agg(F.sum("copies").alias("degree"))
    )
    return distinct_edges.join(out_degrees.frame, "src").selectExpr(
        "src", "dst", "copies / degree AS share"
    )


def _new_score() -> Column:
    return (RESET_PROBABILITY + DAMPING * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )


def pagerank_fixed_iterations(edges: DataFrame, rounds: int) -> DataFrame:
    """Run ``rounds`` iterations on distinct edges, dropping vertices that receive no contributions."""
    transitions = materialize(_transition_probabilities(edges, count_repeats=False))
    initial_scores = transitions.frame.selectExpr("src AS id", "1D AS score").distinct()
    dst_id = F.col("dst").alias("id")
    score = _new_score()
    return propagate(
        transitions,
        initial_scores,
        lambda msgs: msgs.groupBy(dst_id).agg(score),
        steps=rounds,
    )


def pagerank_until_converged(
    edges: DataFrame, vertex_ids: DataFrame, tolerance: float
) -> DataFrame:
    """Score all ``vertex_ids``, iterating until every score changes by less than ``tolerance``.

    Duplicate edges count towards the transition probabilities.
    """
    transitions = materialize(
        with_self_loops(
            _transition_probabilities(edges, count_repeats=True), vertex_ids, "share"
        )
    )
    initial_scores = transitions.frame.filter("own").selectExpr(
        "src AS id", "1D AS score"
    )
    dst_id = F.col("dst").alias("id")
    agg_exprs = [_new_score(), F.expr("max(if(own, score, NULL)) AS score_before")]
    not_converged = F.abs(F.col("score") - F.col("score_before")) >= tolerance
    converged_scores = propagate(
        transitions,
        initial_scores,
        lambda msgs: msgs.groupBy(dst_id).agg(*agg_exprs),
        unsettled=not_converged,
    )
    return converged_scores.select("id", "score")


@job
def pagerank_fixed_rounds(
    spark: SparkSession, data_dir: str, rounds: int = 10
) -> DataFrame:
    """Rank accounts with a fixed number of PageRank iterations over distinct follower edges."""
    return pagerank_fixed_iterations(read_follower_edges(spark, data_dir), rounds).toDF(
        "account_id", "score"
    )


@job
def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Return the converged PageRank and handle of every known account in the follower graph."""
    edges = read_follower_edges(spark, data_dir)
    return with_handles(
        spark, data_dir, pagerank_until_converged(edges, vertices(edges), tolerance)
    )


@job
def subgraph_top_accounts(
    spark: SparkSession, data_dir: str, places: int = 5, tolerance: float = 0.001
) -> DataFrame:
    """Return the top accounts by PageRank in the subgraph of those with a handle and a full name."""
    named_accounts = (
        read_table(spark, data_dir, "accounts")
        .filter("handle != '' AND full_name != ''")
        .selectExpr("account_id AS id", "handle", "full_name")
    )
    edges = read_follower_edges(spark, data_dir)
    vertex_ids = vertices(edges).join(named_accounts, "id", "left_semi")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            named_accounts.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return (
        pagerank_until_converged(edges, vertex_ids, tolerance)
        .orderBy(F.desc("score"), "id")
        .limit(places)
        .join(named_accounts, "id")
        .selectExpr("id AS account_id", "handle", "full_name", "score")
    )
