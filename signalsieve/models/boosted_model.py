"""Convert fitted regression trees to an MLlib model via MLlib's persistence format."""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.storage import join_path
from signalsieve.sources.tables import create_small_dataframe

TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class TreeNode:
    """A node's training row count, target sum, sum of squared targets and optional split."""

    rows: int
    total: float
    squares: float
    feature: int = -1
    threshold: float | None = None
    gain: float = -1.0

    @property
    def mean(self) -> float:
        """The mean target value, used as the node's prediction."""
        return self.total / self.rows


def _serialize_nodes(tree: Mapping[int, TreeNode]) -> Iterator[dict]:
    """Yield nodes in MLlib's format, mapping heap ids (1, 2n, 2n+1) to 0-based pre-order ids."""
    preorder_ids = {
        node_id: index for index, node_id in enumerate(sorted(tree, key=bin))
    }
    for node_id, node in tree.items():
        yield {
            "id": preorder_ids[node_id],
            "prediction": node.mean,
            "impurity": max(0.0, node.squares / node.rows - node.mean**2),
            "impurityStats": [float(node.rows), node.total, node.squares],
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": preorder_ids.get(2 * node_id, -1),
            "rightChild": preorder_ids.get(2 * node_id + 1, -1),
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": (
                    [] if node.threshold is None else [node.threshold]
                ),
                "numCategories": -1,
            },
        }


def build_boosted_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Mapping[int, TreeNode]],
    weights: Sequence[float],
    num_features: int,
) -> GBTClassificationModel:
    """Build an MLlib model from the weighted trees and the params of ``estimator``."""
    model_dir = scratch_folder(spark, "boosted")
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, uid: str, params: dict, **sizes: int) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        model = {"class": f"org.apache.spark.ml.{class_name}", "uid": uid, **sizes}
        return json.dumps(
            {**model, **provenance, "paramMap": params, "defaultParamMap": {}}
        )

    def write_rows(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            join_path(model_dir, name), file_format
        )

    tree_rows = []
    node_rows = []
    tree_params = {"maxDepth": param_map["maxDepth"]}
    for index, (tree, weight) in enumerate(zip(trees, weights)):
        tree_metadata = build_metadata(
            "regression.DecisionTreeRegressionModel",
            f"{estimator.uid}_{index}",
            tree_params,
        )
        tree_rows.append((index, tree_metadata, weight))
        node_rows += [(index, node) for node in _serialize_nodes(tree)]
    sizes = {"numFeatures": num_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator.uid, param_map, **sizes
    )
    write_rows("metadata", [(model_metadata,)], "value string", "text")
    write_rows("treesMetadata", tree_rows, TREE_METADATA_SCHEMA)
    write_rows("data", node_rows, NODE_DATA_SCHEMA)
    return GBTClassificationModel.load(model_dir)
