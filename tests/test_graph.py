"""Check graph jobs against linear algebra solutions and graphs with known results."""

from itertools import combinations, pairwise

import numpy as np

from martkit.graph.communities import graph_clusters
from martkit.graph.pagerank import pagerank_converged, subgraph_top_accounts
from martkit.graph.paths import (
    shortest_path_distances,
    label_components,
    reachable_pairs,
)
from tests.compare import assert_rows_equal, rows_of
from tests.tables import NAN, read_rows, write_tables


def reference_pagerank(data_dir, vertex_filter):
    edges = [(row["src_id"], row["dst_id"]) for row in read_rows(data_dir, "followers")]
    ids = sorted({vertex for edge in edges for vertex in edge if vertex_filter(vertex)})
    adjacency = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        if vertex_filter(src) and vertex_filter(dst):
            adjacency[ids.index(dst), ids.index(src)] += 1
    coefficients = np.eye(len(ids)) - 0.85 * adjacency / np.maximum(
        adjacency.sum(axis=0), 1
    )
    return dict(zip(ids, np.linalg.solve(coefficients, np.full(len(ids), 0.15))))


def test_pagerank_converges_to_exact_solution(spark, odd_dir, as_if_large):
    ranks = reference_pagerank(odd_dir, lambda vertex: True)
    handles = {
        row["account_id"]: row["handle"] for row in read_rows(odd_dir, "accounts")
    }
    expected = [
        (vertex, handles[vertex], ranks[vertex]) for vertex in ranks.keys() & handles
    ]
    assert_rows_equal(pagerank_converged(spark, odd_dir), expected, tolerance=0.001)


def test_subgraph_top_accounts_match_reference_pagerank(spark, odd_dir):
    accounts = read_rows(odd_dir, "accounts")
    named_ids = {
        row["account_id"] for row in accounts if row["handle"] and row["full_name"]
    }
    ranked = sorted(
        reference_pagerank(odd_dir, named_ids.__contains__).items(),
        key=lambda pair: -pair[1],
    )
    result = subgraph_top_accounts(spark, odd_dir).select("account_id", "score")
    assert_rows_equal(result, ranked[:5], tolerance=0.01)


def test_long_chains_are_fully_traversed(spark):
    def make_chain(length):
        return spark.createDataFrame(pairwise(range(length)), "src long, dst long")

    assert_rows_equal(label_components(make_chain(200)), [(i, 0) for i in range(200)])
    assert_rows_equal(reachable_pairs(make_chain(20)), combinations(range(20), 2))
    distances = shortest_path_distances(
        make_chain(25).selectExpr("*", "double(NULL) AS weight"), 1
    )
    assert_rows_equal(distances, [(0, None), *((i, i - 1.0) for i in range(1, 25))])


def test_connected_components_contract_graph_to_fit_single_task(spark, as_if_large):
    chains = spark.range(900).selectExpr("id AS src", "id + 3 AS dst")
    assert_rows_equal(label_components(chains), [(i, i % 3) for i in range(903)])


def test_clustering_separates_two_loosely_connected_cliques(spark, tmp_path):
    cliques = [set(range(12)), set(range(20, 40))]
    clique_edges = [
        (a, b, None) for clique in cliques for a, b in combinations(clique, 2)
    ]
    edges = [*clique_edges, (0, 20, 0.1), (1, 2, 3.0), (5, 25, NAN), (99, 99, 1.0)]
    clusters = dict(
        rows_of(graph_clusters(spark, write_tables(tmp_path, followers=edges)))
    )
    assert [{v for v in clusters if clusters[v] == c} for c in (0, 1, None)] == [
        *cliques,
        {99},
    ]
