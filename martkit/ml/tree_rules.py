"""A learned decision tree as a table of nodes and as readable rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martkit.jobs import job
from martkit.ml.datasets import as_label
from martkit.ml.fitting import SEED, TREE_DEPTH, fit_all
from martkit.reporting import create_empty_df, log_metrics, create_local_df
from martkit.sources.points import read_valid_points
from martkit.storage import output_folder

_NODES_SCHEMA = """node_id int, feature int, threshold double, points bigint, positives bigint,
    impurity double, prediction int, gain double, importance double"""
# Information gain below this threshold is floating-point noise.
_MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class Node:
    """A decision tree node for 0/1 labels. Values <= ``threshold`` go to the first (left) child."""

    points: int
    positives: int
    feature: int | None = None
    threshold: float | None = None
    children: tuple[Node, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Node:
        """Load a saved ``DecisionTreeClassificationModel`` and return its root node."""
        rows = spark.read.parquet(f"{model_dir}/data").collect()
        return cls._from_rows({row.id: row for row in rows}, 0)

    @classmethod
    def _from_rows(cls, rows: Mapping[int, Row], node_id: int) -> Node:
        row = rows[node_id]
        counts = round(sum(row.impurityStats)), round(sum(row.impurityStats[1:]))
        if row.leftChild < 0:
            return cls(*counts)
        children = tuple(
            cls._from_rows(rows, child) for child in (row.leftChild, row.rightChild)
        )
        (threshold,) = row.split.leftCategoriesOrThreshold
        return cls(*counts, row.split.featureIndex, threshold, children)

    @property
    def prediction(self) -> int:
        return int(2 * self.positives > self.points)

    @property
    def impurity(self) -> float:
        return 2 * self.positives * (self.points - self.positives) / self.points**2

    @property
    def gain(self) -> float | None:
        child_impurity = (
            sum(child.points * child.impurity for child in self.children) / self.points
        )
        return self.impurity - child_impurity if self.children else None

    def numbered(self, node_id: int = 1) -> Iterator[tuple[int, Node]]:
        """Yield ``(node_id, node)`` in preorder; the children of node n are 2n and 2n + 1."""
        yield node_id, self
        for child_index, child in enumerate(self.children):
            yield from child.numbered(2 * node_id + child_index)

    def rules(self) -> list[str]:
        """Format the tree as lines of nested if/else rules."""
        if not self.children:
            return [
                f"predict {self.prediction} ({self.positives} of {self.points} are 1)"
            ]
        left, right = (
            [f"  {line}" for line in child.rules()] for child in self.children
        )
        return [
            f"if feature {self.feature} <= {self.threshold:.6g}:",
            *left,
            "else:",
            *right,
        ]


def node_table(spark: SparkSession, root: Node) -> DataFrame:
    """Return one row per node. ``importance`` is its feature's share of sample-weighted gain."""
    feature_gains: Counter = Counter()
    for _, node in root.numbered():
        if node.children:
            feature_gains[node.feature] += node.points * node.gain
    importance = {
        feature: gain / feature_gains.total() for feature, gain in feature_gains.items()
    }
    rows = [
        (node_id, node.feature, node.threshold, node.points, node.positives)
        + (node.impurity, node.prediction, node.gain, importance.get(node.feature))
        for node_id, node in root.numbered()
    ]
    return create_local_df(spark, rows, _NODES_SCHEMA)


@job
def decision_tree_rules(
    spark: SparkSession,
    data_dir: str,
    depth: int = TREE_DEPTH,
    model_dir: str | None = None,
) -> DataFrame:
    """The nodes of a decision tree over all labelled points, with each feature's importance."""
    labelled = read_valid_points(spark, data_dir).filter("binary_label IN (0, 1)")
    if labelled.isEmpty():
        return create_empty_df(spark, _NODES_SCHEMA)
    features = array_to_vector("features").alias("features")
    tree = DecisionTreeClassifier(maxDepth=depth, minInfoGain=_MIN_INFO_GAIN, seed=SEED)
    folder = output_folder(spark, model_dir, "tree").uri
    fit_all(
        {"tree": tree},
        labelled.select(features, as_label(F.col("binary_label"), 2)),
        folder,
    )
    root = Node.load(spark, f"{folder}/tree")
    log_metrics("decision tree", rules=root.rules())
    return node_table(spark, root)
