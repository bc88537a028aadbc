"""Score rows with stored decision trees, random forests and gradient-boosted trees.

Models are stored in a table with one row per node. The root is node 1; node n routes a row to 2n
if its feature ``feature_no`` is at most ``threshold``, and to 2n+1 otherwise. ``feature_no`` 0
marks a leaf. Input rows must have finite feature values.

Tables of up to MAX_FETCHED_NODES nodes are sent to the tasks as flat arrays and traversed per Arrow
batch, without a shuffle. Larger tables stay distributed and are traversed with one join per level.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.arrays import to_matrix, register_pickle_by_value
from signalsieve.functions.numbers import sigmoid
from signalsieve.operators.joins import (
    SHARD,
    replicate_across_shards,
    assign_shard,
    get_shuffle_partitions,
)
from signalsieve.schema import FEATURES, ID, LABEL

NODE_SCHEMA = (
    "model string, kind string, tree_no bigint, tree_weight double, "
    "node_no bigint, feature_no int, threshold double, leaf_value double"
)
NODE_KEY = ("model", "tree_no", "node_no")
MAX_FETCHED_NODES = 500_000

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Tree:
    """A tree stored as arrays in node order. A leaf is its own left child and never routes right."""

    tree_no: int
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    term: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Tree":
        """Build a tree from its node table rows, which must be sorted by ``node_no``."""
        node_numbers = np.asarray(nodes["node_no"])
        feature_numbers = np.asarray(nodes["feature_no"])
        is_leaf = feature_numbers == 0
        weight = (
            nodes["tree_weight"][0].as_py()
            if nodes["kind"][0].as_py() == "boosted"
            else 1.0
        )
        return cls(
            tree_no=nodes["tree_no"][0].as_py(),
            node_no=node_numbers,
            feature=np.maximum(feature_numbers - 1, 0).astype(np.intp),
            threshold=np.where(is_leaf, np.inf, np.asarray(nodes["threshold"])),
            left=np.searchsorted(
                node_numbers, np.where(is_leaf, node_numbers, 2 * node_numbers)
            ),
            term=weight * np.asarray(nodes["leaf_value"]),
        )

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``features``."""
        flat_features = features.ravel(order="F")
        row_index = np.arange(len(features))
        column_offset = self.feature * len(features)
        node = np.zeros(len(features), dtype=np.intp)
        for _ in range(int(self.node_no[-1]).bit_length() - 1):
            goes_right = flat_features.take(
                column_offset.take(node) + row_index
            ) > self.threshold.take(node)
            node = self.left.take(node) + goes_right
        return node

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, multiplied by the tree weight for boosted trees."""
        return self.term.take(self.leaves(features))


@dataclass(frozen=True)
class Ensemble:
    """The trees of one model."""

    kind: str
    trees: list[Tree]

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for a boosted model, or their mean otherwise."""
        total = sum(tree.terms(features) for tree in self.trees)
        return total if self.kind == "boosted" else total / len(self.trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the outputs, shifted so that a margin above 0 predicts the positive class."""
        return self.outputs(features) - (0.0 if self.kind == "boosted" else 0.5)


def fetch_if_small(nodes: DataFrame) -> dict[str, Ensemble] | None:
    """Collect the models by name, or return None if the table exceeds MAX_FETCHED_NODES rows."""
    collected = nodes.limit(MAX_FETCHED_NODES + 1).toArrow()
    if len(collected) > MAX_FETCHED_NODES:
        return None
    collected = collected.sort_by([(name, "ascending") for name in NODE_KEY])
    roots = np.flatnonzero(np.asarray(collected["node_no"]) == 1)
    models: dict[str, Ensemble] = {}
    for start, end in zip(roots, [*roots[1:], len(collected)]):
        name, kind = collected["model"][start].as_py(), collected["kind"][start].as_py()
        models.setdefault(name, Ensemble(kind, [])).trees.append(
            Tree.from_nodes(collected[start:end])
        )
    return models


def _find_leaves_by_join(
    rows: DataFrame, nodes: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Join each input row to the leaf it reaches in each tree.

    Every row passes through the root, so the node keys are skewed. Salting the join key with the
    shard spreads the load.
    """
    num_shards = get_shuffle_partitions(rows)
    replicated_nodes = replicate_across_shards(nodes, num_shards).hint("merge")
    passthrough_cols = [*dict.fromkeys([ID, *keep]), SHARD]
    current_level = assign_shard(rows, ID, num_shards).select(
        *passthrough_cols, F.array(*FEATURES).alias("values")
    )
    current_level = current_level.join(
        replicated_nodes.filter(F.col("node_no") == 1), SHARD
    )

    goes_right = F.get("values", F.col("feature_no") - 1) > F.col("threshold")
    next_node_no = F.when(F.col("feature_no") == 0, F.col("node_no")).otherwise(
        2 * F.col("node_no") + goes_right.cast("int")
    )
    for _ in range(nodes.agg(F.max("node_no")).first()[0].bit_length() - 1):
        next_level = current_level.select(
            *passthrough_cols,
            "values",
            "model",
            "tree_no",
            next_node_no.alias("node_no"),
        )
        current_level = next_level.join(replicated_nodes, [SHARD, *NODE_KEY])
    return current_level


def _compute_model_outputs(
    rows: DataFrame, nodes: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the model's ``kind`` and ``output`` for each row and model."""
    models = fetch_if_small(nodes)
    if models is None:
        weighted_sum = F.sum(F.col("tree_weight") * F.col("leaf_value"))
        output = F.when(F.col("kind") == "boosted", weighted_sum).otherwise(
            F.avg("leaf_value")
        )
        keys = [*dict.fromkeys([ID, *keep]), "model", "kind"]
        return (
            _find_leaves_by_join(rows, nodes, keep)
            .groupBy(*keys)
            .agg(output.alias("output"))
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch, FEATURES)
            for name, model in models.items():
                yield pa.record_batch(
                    {
                        **{column: batch[column] for column in keep},
                        "model": pa.repeat(name, len(batch)),
                        "kind": pa.repeat(model.kind, len(batch)),
                        "output": model.outputs(features),
                    }
                )

    passthrough_ddl = rows.select(*keep).schema.toNullable().toDDL()
    return rows.select(*keep, *FEATURES).mapInArrow(
        score_partition, f"{passthrough_ddl}, model string, kind string, output double"
    )


def score(rows: DataFrame, nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute ``margin``, ``probability`` and ``prediction`` for each row and model."""
    is_boosted = F.col("kind") == "boosted"
    output = F.col("output")
    scores = _compute_model_outputs(rows, nodes, keep).select(
        *keep,
        "model",
        F.when(is_boosted, output).otherwise(output - 0.5).alias("margin"),
        F.when(is_boosted, sigmoid(2 * output)).otherwise(output).alias("probability"),
    )
    return scores.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def leaf_counts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``positive_rows`` for each leaf reached by the labelled rows."""
    models = fetch_if_small(nodes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [(name, tree) for name, model in models.items() for tree in model.trees]
        counts_per_tree = [
            np.zeros(2 * len(tree.node_no), dtype=np.int64) for _, tree in trees
        ]
        for batch in batches:
            features = to_matrix(batch, FEATURES)
            is_positive = np.asarray(batch[LABEL]) == 1
            for (_, tree), counts in zip(trees, counts_per_tree):
                counts += np.bincount(
                    2 * tree.leaves(features) + is_positive, minlength=len(counts)
                )
        for (name, tree), counts in zip(trees, counts_per_tree):
            negatives, positives = counts.reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "model": pa.repeat(name, len(tree.node_no)),
                    "tree_no": np.full_like(tree.node_no, tree.tree_no),
                    "node_no": tree.node_no,
                    "row_count": negatives + positives,
                    "positive_rows": positives,
                }
            ).filter(negatives + positives > 0)

    if models is None:
        partial_counts = _find_leaves_by_join(rows, nodes, [LABEL]).withColumns(
            {"row_count": F.lit(1), "positive_rows": F.col(LABEL).cast("int")}
        )
    else:
        partial_counts = rows.select(LABEL, *FEATURES).mapInArrow(
            count_partition,
            "model string, tree_no bigint, node_no bigint, row_count bigint, positive_rows bigint",
        )
    return partial_counts.groupBy(*NODE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("positive_rows").alias("positive_rows"),
    )


def leaf_profile(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each leaf's stored value and its observed positive rate in ``rows``."""
    leaves = nodes.filter(F.col("feature_no") == 0).select(*NODE_KEY, "leaf_value")
    return (
        leaves.join(leaf_counts(rows, nodes), list(NODE_KEY), "left")
        .fillna(0, ["row_count", "positive_rows"])
        .withColumn("positive_share", F.try_divide("positive_rows", "row_count"))
    )
