"""Export fitted MLlib models to the table format used to score stored models."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.models.trees import NODE_SCHEMA
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.storage import join_path
from signalsieve.sources.tables import create_small_dataframe

MODEL_KINDS = {
    DecisionTreeClassificationModel: "tree",
    RandomForestClassificationModel: "forest",
    GBTClassificationModel: "boosted",
}


@dataclass(frozen=True)
class TreeNode:
    """A node of a fitted tree. ``value`` is the output it would have as a leaf."""

    kind: str
    tree_no: int
    tree_weight: float
    node_no: int
    feature_no: int
    threshold: float
    value: float
    train_rows: int

    @property
    def depth(self) -> int:
        """The number of splits above this node."""
        return self.node_no.bit_length() - 1

    @property
    def is_leaf(self) -> bool:
        """Whether this node is a leaf."""
        return self.feature_no == 0

    @property
    def positive_rows(self) -> int:
        """The number of positive training rows at this node. Applies to single-tree models."""
        return round(self.value * self.train_rows)


def extract_nodes(spark: SparkSession, model: Model) -> list[TreeNode]:
    """Extract a tree model's nodes by saving it and reading back the Parquet data.

    Nodes are numbered as in a binary heap: the root is 1, and node n has children 2n and 2n+1.
    """
    kind = MODEL_KINDS[type(model)]
    model_path = scratch_folder(spark, "model")
    model.save(model_path)
    node_data = spark.read.parquet(join_path(model_path, "data"))
    if kind == "tree":
        node_data, weights = node_data.withColumn("treeID", F.lit(0)), [1.0]
    else:
        node_data, weights = node_data.select("treeID", "nodeData.*"), model.treeWeights
    rows_by_id = {(row.treeID, row.id): row for row in node_data.collect()}

    nodes = []
    stack = [(tree_id, 0, 1) for tree_id in range(len(weights))]
    while stack:
        tree_id, saved_id, node_no = stack.pop()
        row = rows_by_id[tree_id, saved_id]
        split = (0, 0.0)
        if row.leftChild >= 0:
            split = (row.split.featureIndex + 1, row.split.leftCategoriesOrThreshold[0])
            stack += [
                (tree_id, row.leftChild, 2 * node_no),
                (tree_id, row.rightChild, 2 * node_no + 1),
            ]
        counts = row.impurityStats
        value = row.prediction if kind == "boosted" else counts[1] / max(sum(counts), 1)
        nodes.append(
            TreeNode(
                kind,
                tree_id + 1,
                weights[tree_id],
                node_no,
                *split,
                value,
                row.rawCount
            )
        )
    return sorted(nodes, key=lambda node: (node.tree_no, node.node_no))


def create_node_table(
    spark: SparkSession, model_name: str, nodes: Iterable[TreeNode]
) -> DataFrame:
    """Create a stored model's node table, with one row per node."""
    rows = (
        (
            model_name,
            node.kind,
            node.tree_no,
            node.tree_weight,
            node.node_no,
            node.feature_no,
            node.threshold,
            node.value if node.is_leaf else 0.0,
        )
        for node in nodes
    )
    return create_small_dataframe(spark, rows, NODE_SCHEMA)
