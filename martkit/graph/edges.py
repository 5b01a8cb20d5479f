"""Follower graph helpers and iterative message passing along edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import tokens
from martkit.operators.blocks import cached
from martkit.operators.joins import KeySalter
from martkit.session import create_isolated_session, estimate_task_count
from martkit.sources.tables import read_table
from martkit.storage import MaterializedTable, materialize

# Iterations between lineage truncations: lower means more writes, higher means longer query plans.
_CHECKPOINT_INTERVAL = 10
# In each iteration, an edge goes through a join, partial aggregation, shuffle and final aggregation.
_EDGE_COST = 4


def read_follower_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "followers").toDF("src", "dst", "weight")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read edges from text files with two ids per line.

    Blank lines and ``#`` comment lines are skipped; malformed lines raise an error.
    """
    lines = spark.read.text(path).filter(~F.col("value").rlike(r"^\s*(#|$)"))
    ids = lines.select(tokens("value").alias("ids"))
    return ids.selectExpr("bigint(ids[0]) AS src", "bigint(ids[1]) AS dst")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct source and destination vertices as ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def with_handles(
    spark: SparkSession, data_dir: str, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-vertex results to accounts, with ``account_id`` and ``handle`` as leading columns."""
    handles = read_table(spark, data_dir, "accounts").select("account_id", "handle")
    joined = results.withColumnRenamed("id", "account_id").join(
        handles, "account_id", how
    )
    return joined.select("account_id", "handle", *results.drop("id").columns)


def propagate(
    edges: MaterializedTable,
    state: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    steps: int | None = None,
    unsettled: Column | None = None,
) -> DataFrame:
    """Send vertex state along the edges ``steps`` times, or until no vertex matches ``unsettled``.

    ``state`` has one row per ``id``. ``aggregate_messages`` takes the edges joined with their source
    vertex's state and returns the next state. The edges are partitioned and sorted once, so each
    iteration shuffles only partial aggregates. Skewed source keys are salted.
    """
    spark = state.sparkSession
    salter = KeySalter.measure(edges, "src")
    join_keys = salter.join_keys
    num_partitions = estimate_task_count(spark, edges.rows, _EDGE_COST)
    # Disable AQE: the partitioning is fixed, so replanning after every stage only adds overhead.
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    salted_edges = salter.scatter(edges.read_in(create_isolated_session(spark, conf)))
    prev_checkpoint, completed_steps = None, 0
    with cached(
        salted_edges.repartition(num_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )
    ) as out_edges:
        while steps is None or completed_steps < steps:
            steps_to_run = (
                _CHECKPOINT_INTERVAL
                if steps is None
                else min(_CHECKPOINT_INTERVAL, steps - completed_steps)
            )
            for _ in range(steps_to_run):
                src_state = salter.replicate(state.withColumnRenamed("id", "src"))
                state = aggregate_messages(
                    out_edges.join(src_state.hint("merge"), join_keys)
                )
            completed_steps += steps_to_run
            checkpoint = materialize(state)
            if prev_checkpoint is not None:
                prev_checkpoint.release()
            prev_checkpoint, state = checkpoint, checkpoint.read_in(spark)
            if unsettled is not None and state.filter(unsettled).isEmpty():
                break
    return state


def with_self_loops(
    edges: DataFrame, vertex_ids: DataFrame, weight_col: str
) -> DataFrame:
    """Add a self-loop to every vertex, flagged by ``own`` and with ``weight_col`` set to 0.

    Self-loops keep vertices without incoming edges in the state and give each vertex access to
    its previous state.
    """
    self_loops = vertex_ids.selectExpr(
        "id AS src", "id AS dst", f"0D AS {weight_col}", "true AS own"
    )
    return edges.withColumn("own", F.lit(False)).unionByName(self_loops)
