"""Per-vertex neighbourhood metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.graph.edges import read_follower_edges, with_handles
from martkit.jobs import job
from martkit.sources.tables import read_table
from martkit.storage import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Count the ``triangles`` containing each vertex ``id``, treating the graph as undirected.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by the square
    root of twice the number of edges, and leaves hubs with very few outgoing edges.
    """
    canonical_edges = materialize(
        edges.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b").distinct()
    )
    endpoints = canonical_edges.frame.select(F.explode(F.array("a", "b")).alias("id"))
    degrees = materialize(endpoints.groupBy("id").count()).frame
    oriented_edges = (
        canonical_edges.frame.filter("a != b")
        .join(degrees.toDF("a", "a_degree"), "a")
        .join(degrees.toDF("b", "b_degree"), "b")
        .selectExpr(
            "if(a_degree <= b_degree, a, b) AS id",
            "if(a_degree <= b_degree, b, a) AS up",
        )
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("id").agg(F.collect_list("up").alias("above"))
    ).frame
    triangles = (
        adjacency_lists.filter("size(above) > 1")
        .withColumn("middle", F.explode("above"))
        .join(adjacency_lists.toDF("middle", "above_middle"), "middle")
        .select(
            "id",
            "middle",
            F.explode(F.array_intersect("above", "above_middle")).alias("top"),
        )
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(id, middle, top)) AS id", "1L AS found"
    )
    all_vertices = triangle_vertices.union(degrees.selectExpr("id", "0L"))
    return all_vertices.groupBy("id").agg(F.sum("found").alias("triangles"))


@job
def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each account in the follower graph."""
    return with_handles(
        spark, data_dir, count_triangles(read_follower_edges(spark, data_dir))
    )


@job
def older_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees and the count and mean age of older followers per account in the graph."""
    ages = read_table(spark, data_dir, "accounts").select("account_id", "age")
    edges = (
        read_follower_edges(spark, data_dir)
        .join(ages.toDF("src", "src_age"), "src", "left")
        .join(ages.toDF("dst", "dst_age"), "dst", "left")
    )
    endpoints = edges.selectExpr(
        """stack(2, dst, true, if(src_age > dst_age, src_age, NULL), src, false, NULL)
           AS (id, incoming, older_age)"""
    )
    vertex_stats = endpoints.groupBy("id").agg(
        F.count_if("incoming").alias("in_degree"),
        F.count_if(~F.col("incoming")).alias("out_degree"),
        F.count("older_age").alias("older_count"),
        F.avg("older_age").alias("older_avg_age"),
    )
    return with_handles(spark, data_dir, vertex_stats, "left")
