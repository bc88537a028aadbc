"""Tree model experiments. Each takes valid training rows, plus test rows if it evaluates."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.arrays import to_matrix
from signalsieve.models import training, trees
from signalsieve.models.catalog import BOOSTED, FOREST, LIGHT_FOREST, TREE, ModelSpec
from signalsieve.models.export import TreeNode, create_node_table, extract_nodes
from signalsieve.operators.curves import mean_log_loss, pr_area, roc_area, row_count
from signalsieve.operators.wide_curves import compute_wide_curves
from signalsieve.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources.tables import overwrite, create_small_dataframe


def _fit_tree_nodes(spec: ModelSpec, train: DataFrame) -> list[TreeNode]:
    with training.training_set(train) as train_set:
        return extract_nodes(train.sparkSession, train_set.fit(spec))


def extract_tree_rules(train: DataFrame) -> DataFrame:
    """Fit the decision tree and return each node's split rule and training row counts."""
    return create_small_dataframe(
        train.sparkSession,
        (
            (
                node.node_no,
                node.depth,
                None if node.is_leaf else FEATURES[node.feature_no - 1],
                None if node.is_leaf else node.threshold,
                node.train_rows,
                node.positive_rows,
            )
            for node in _fit_tree_nodes(TREE, train)
        ),
        "node_no int, depth int, feature string, threshold double, "
        "train_rows bigint, positive_rows bigint",
    )


def compare_depths(
    train: DataFrame, test: DataFrame, depths: Sequence[int] = (4, 5, 6, 8)
) -> DataFrame:
    """Compute train and test accuracy at each tree depth; ties for best go to the shallowest.

    Trees grow greedily from the root, so each shallower tree is a truncation of the deepest. Only
    the deepest is fitted, and test rows are counted once for its leaves.
    """
    spark = train.sparkSession
    nodes = _fit_tree_nodes(TREE.variant(TREE.name, maxDepth=max(depths)), train)
    nodes_by_no = {node.node_no: node for node in nodes}
    test_leaf_counts = trees.leaf_counts(
        test, create_node_table(spark, TREE.name, nodes)
    ).collect()
    train_rows = nodes_by_no[1].train_rows
    test_rows = sum(leaf.row_count for leaf in test_leaf_counts)

    def count_correct(leaf: TreeNode, total: int, positives: int) -> int:
        return (
            positives if 2 * leaf.positive_rows > leaf.train_rows else total - positives
        )

    def get_leaf_at_depth(depth: int, node_no: int) -> TreeNode:
        return nodes_by_no[node_no >> max(0, nodes_by_no[node_no].depth - depth)]

    results = []
    for depth in sorted(depths):
        leaves = {
            get_leaf_at_depth(depth, node.node_no) for node in nodes if node.is_leaf
        }
        train_correct = sum(
            count_correct(leaf, leaf.train_rows, leaf.positive_rows) for leaf in leaves
        )
        test_correct = sum(
            count_correct(
                get_leaf_at_depth(depth, row.node_no), row.row_count, row.positive_rows
            )
            for row in test_leaf_counts
        )
        accuracies = train_correct / train_rows, (
            test_correct / test_rows if test_rows else None
        )
        results.append((depth, train_rows, test_rows, len(leaves), *accuracies))

    best = max(results, key=lambda result: result[-1] or 0)
    return create_small_dataframe(
        spark,
        ((*result, result is best) for result in results),
        "max_depth int, train_rows bigint, test_rows bigint, leaf_count int, "
        "train_accuracy double, test_accuracy double, is_best boolean",
    )


def compare_areas_by_output(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare the decision tree's test ROC and PR AUC when ranking by probability vs raw output."""
    with training.training_set(train) as train_set:
        predictions = training.predict(train_set.fit(TREE), test).select(
            LABEL, "probability", "raw"
        )
    return (
        compute_wide_curves(predictions, "ranked_by")
        .groupBy("ranked_by")
        .agg(
            row_count().alias("test_rows"),
            roc_area().alias("roc_auc"),
            pr_area().alias("pr_auc"),
        )
    )


def compute_forest_importances(train: DataFrame) -> DataFrame:
    """Return each feature's impurity-based importance in the light forest, and its rank."""
    with training.training_set(train) as train_set:
        importances = train_set.fit(LIGHT_FOREST).featureImportances.toArray()
    ranked = sorted(zip(FEATURES, importances), key=lambda pair: -pair[1])
    return create_small_dataframe(
        train.sparkSession,
        (
            (*pair, rank, train_set.census.rows)
            for rank, pair in enumerate(ranked, start=1)
        ),
        "feature string, importance double, place int, train_rows bigint",
    )


def store_forest(train: DataFrame, model_path: str) -> None:
    """Train the random forest and save it in a new folder."""
    with training.training_set(train) as train_set:
        train_set.fit(FOREST).save(model_path)


def score_with_stored_forest(
    rows: DataFrame, model_path: str, table_path: str
) -> DataFrame:
    """Load a saved forest, write its predictions for ``rows``, and read them back from storage."""
    model = RandomForestClassificationModel.load(model_path)
    return overwrite(training.predict(model, rows).drop("raw"), table_path)


def evaluate_boosting_rounds(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute train loss, test loss and test ROC AUC after each boosting round of a single fit."""
    nodes = create_node_table(
        train.sparkSession, BOOSTED.name, _fit_tree_nodes(BOOSTED, train)
    )
    model = trees.fetch_if_small(nodes)[BOOSTED.name]

    def log_odds_by_round(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        features = to_matrix(batch, FEATURES)
        margins = itertools.accumulate(tree.terms(features) for tree in model.trees)
        return {
            str(tree.tree_no): 2 * margin for tree, margin in zip(model.trees, margins)
        }

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sign = 1 - 2 * np.asarray(batch[LABEL])
            losses = [
                {
                    "round_no": round_no,
                    "size": len(batch),
                    "loss": np.logaddexp(0, sign * log_odds).sum(),
                }
                for round_no, log_odds in log_odds_by_round(batch).items()
            ]
            yield pa.RecordBatch.from_pylist(losses)

    train_metrics = (
        train.select(*MEASUREMENT_COLUMNS)
        .mapInArrow(sum_batch_losses, "round_no string, size bigint, loss double")
        .groupBy("round_no")
        .agg(
            F.sum("size").alias("train_rows"),
            F.expr("sum(loss) / sum(size) AS train_log_loss"),
        )
    )
    test_metrics = (
        compute_wide_curves(
            test.select(*MEASUREMENT_COLUMNS), "round_no", log_odds_by_round
        )
        .groupBy("round_no")
        .agg(
            row_count().alias("test_rows"),
            mean_log_loss().alias("test_log_loss"),
            roc_area().alias("roc_auc"),
        )
    )
    return train_metrics.join(test_metrics, "round_no", "left").selectExpr(
        "int(round_no) AS round_no",
        "train_rows",
        "coalesce(test_rows, 0) AS test_rows",
        "train_log_loss",
        "test_log_loss",
        "roc_auc",
    )
