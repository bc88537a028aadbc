"""Validate trained tree models against their training data and the held-out test set."""

import numpy as np
import pytest
from pytest import approx

from signalsieve.models import training
from signalsieve.models.catalog import BOOSTED, FOREST, TREE
from signalsieve.operators import splitting
from signalsieve.operators.cleaning import filter_valid
from signalsieve.queries import train
from signalsieve.schema import FEATURES, ID, LABEL
from signalsieve.sources.tables import read_table
from tests import support


@pytest.fixture(scope="module")
def mllib_predictions(spark, small_dir):
    """Return a function that fits a model directly and returns MLlib's train/test predictions."""
    splits = splitting.split_train_test(
        filter_valid(read_table(spark, small_dir, "collisions"))
    )

    def fit_and_predict(spec):
        with training.training_set(splits[0]) as train_set:
            model = train_set.fit(spec)
        return [training.predict(model, df).toPandas().sort_values(ID) for df in splits]

    return fit_and_predict


def weighted_gini_impurity(row_count, positives):
    return 2 * positives * (row_count - positives) / row_count


def compute_best_split_gain(pdf) -> float:
    total, positives = len(pdf), pdf[LABEL].sum()
    min_impurity = np.inf
    for feature in FEATURES:
        left = (
            pdf.groupby(feature)[LABEL].agg(["size", "sum"]).cumsum().to_numpy()[:-1].T
        )
        impurities = weighted_gini_impurity(*left) + weighted_gini_impurity(
            total - left[0], positives - left[1]
        )
        min_impurity = impurities.min(initial=min_impurity)
    return weighted_gini_impurity(total, positives) - min_impurity


def test_tree_node_counts_match_split_rules(spark, data_dir):
    train_pdf, _ = support.read_train_test_split(data_dir)
    nodes = {
        node.node_no: node
        for node in train.decision_tree_nodes(spark, data_dir).collect()
    }

    def split_gain(node_no: int) -> float:
        parent, *children = (nodes[n] for n in (node_no, 2 * node_no, 2 * node_no + 1))
        return weighted_gini_impurity(*parent[-2:]) - sum(
            weighted_gini_impurity(*child[-2:]) for child in children
        )

    rows_by_node = {1: train_pdf}
    for node_no, node in sorted(nodes.items()):
        pdf = rows_by_node.pop(node_no)
        assert node.depth == node_no.bit_length() - 1 <= 6
        assert (node.train_rows, node.positive_rows) == (len(pdf), pdf[LABEL].sum())
        if node.feature:
            left_mask = pdf[node.feature] <= node.threshold
            rows_by_node.update(
                {2 * node_no: pdf[left_mask], 2 * node_no + 1: pdf[~left_mask]}
            )
            assert split_gain(node_no) > 0
    assert not rows_by_node
    assert split_gain(1) >= 0.9 * compute_best_split_gain(train_pdf)


def test_truncated_deep_tree_matches_shallow_tree(spark, small_dir, mllib_predictions):
    actual = train.tree_depth_search(spark, small_dir).toPandas().set_index("max_depth")

    assert list(actual.index) == [4, 5, 6, 8]
    assert actual.train_accuracy.is_monotonic_increasing
    assert (actual.leaf_count <= 2**actual.index).all()
    assert list(actual.index[actual.is_best]) == [actual.test_accuracy.idxmax()]
    for split, pdf in zip(
        ("train", "test"), mllib_predictions(TREE.variant("t", maxDepth=5))
    ):
        assert actual.at[5, f"{split}_rows"] == len(pdf)
        assert actual.at[5, f"{split}_accuracy"] == approx(
            (pdf.prediction == pdf[LABEL]).mean()
        )


def test_raw_output_understates_tree_roc_auc(spark, small_dir, mllib_predictions):
    _, test_pdf = mllib_predictions(TREE)
    actual = {
        row.ranked_by: row
        for row in train.tree_areas_by_output(spark, small_dir).collect()
    }

    for output, row in actual.items():
        expected = support.metrics(
            test_pdf[LABEL], test_pdf.prediction, test_pdf[output]
        )
        assert row[1:] == approx(
            (len(test_pdf), expected["roc_auc"], expected["pr_auc"])
        )
    assert actual["raw"].roc_auc < actual["probability"].roc_auc - 0.05


def test_reloaded_forest_scores_match_original_model(
    spark, small_dir, mllib_predictions
):
    _, expected = mllib_predictions(FOREST)
    actual = train.forest_test_scores(spark, small_dir).toPandas().sort_values(ID)

    assert list(actual[ID]) == sorted(support.read_train_test_split(small_dir)[1][ID])
    assert list(actual.probability) == list(expected.probability)
    assert list(actual.prediction) == list(actual.probability > 0.5)
    assert support.roc_area(actual[LABEL], actual.probability) > 0.8


def test_importances_sum_to_one_and_rank_a_predictive_feature_first(spark, small_dir):
    pdf, _ = support.read_train_test_split(small_dir)
    actual = (
        train.forest_feature_importance(spark, small_dir)
        .toPandas()
        .sort_values("place")
    )
    top_features = sorted(
        FEATURES, key=lambda name: support.roc_area(pdf[LABEL], pdf[name])
    )[-3:]

    assert sorted(actual.feature) == sorted(FEATURES) and list(actual.place) == list(
        range(1, 19)
    )
    assert (
        actual.importance.is_monotonic_decreasing
        and actual.importance.sum() == approx(1)
    )
    assert actual.feature.iloc[0] in top_features


def test_final_boosting_round_matches_full_model(spark, small_dir, mllib_predictions):
    actual = (
        train.boosting_rounds(spark, small_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )

    assert list(actual.index) == list(range(1, 21))
    assert (
        actual.train_log_loss[1] > actual.train_log_loss[10] > actual.train_log_loss[20]
    )
    for split, pdf in zip(("train", "test"), mllib_predictions(BOOSTED)):
        true_class_prob = np.where(
            pdf[LABEL] == 1, pdf.probability, 1 - pdf.probability
        )
        assert actual.at[20, f"{split}_rows"] == len(pdf)
        assert actual.at[20, f"{split}_log_loss"] == approx(
            -np.log(true_class_prob).mean()
        )
    assert actual.roc_auc[20] == approx(support.roc_area(pdf[LABEL], pdf.probability))
    assert actual.roc_auc[20] > 0.8


def test_published_models_keep_their_quality(spark, small_dir, mllib_predictions):
    _, test_pdf = mllib_predictions(TREE)
    expected = support.metrics(
        test_pdf[LABEL], test_pdf.prediction, test_pdf.probability
    )
    tree, logistic = sorted(
        train.published_model_evaluation(spark, small_dir).collect()
    )

    assert tree[1:] == approx(
        (len(test_pdf), expected["accuracy"], expected["roc_auc"])
    )
    assert logistic.roc_auc > 0.8
