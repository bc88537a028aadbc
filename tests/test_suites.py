"""Tests for training suites: model settings, metrics, run logging and training cost."""

import threading

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pytest import approx

from signalsieve.models import training
from signalsieve.models.catalog import FOREST, LOGISTIC, REG_PARAM, SUITES, TREE
from signalsieve.operators import splitting
from signalsieve.operators.cleaning import filter_valid
from signalsieve.queries import train
from signalsieve.schema import ID, LABEL, LOG_METRICS
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.storage import MissingInputError
from signalsieve.sources.tables import read_table
from tests import support

STUMP = TREE.variant("stump", maxDepth=1)
SMALL_FOREST = FOREST.variant("copse", numTrees=3, maxDepth=3)
FAILING_MODEL = LOGISTIC.variant("broken", weightCol="no_such_column")


@pytest.fixture
def sides(spark, tiny_dir):
    return splitting.split_train_test(
        filter_valid(read_table(spark, tiny_dir, "collisions"))
    )


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "log"))


def get_logged_models(run_log: RunLog) -> list[str]:
    return sorted(entry.model for entry in run_log.read().collect())


def test_suites_define_expected_models_and_hyperparameters(spark):
    expected = {
        "all": {
            "LogisticRegression": {
                "maxIter": 30,
                "regParam": 0.01,
                "elasticNetParam": 0,
            },
            "DecisionTree": {"maxDepth": 6, "impurity": "gini"},
            "RandomForest": {"numTrees": 30, "maxDepth": 8},
            "GBTClassifier": {"maxIter": 20, "maxDepth": 5},
        },
        "logistic-and-tree": {
            "LogisticRegression_FULL": {
                "maxIter": 40,
                "regParam": 0.01,
                "elasticNetParam": 0,
            },
            "DecisionTree_FULL": {"maxDepth": 6, "impurity": "gini"},
        },
        "light-ensembles": {
            "RandomForest_FULL_light": {
                "numTrees": 20,
                "maxDepth": 6,
                "featureSubsetStrategy": "sqrt",
            },
            "GBTClassifier_FULL_light": {"maxIter": 10, "maxDepth": 4},
        },
    }

    for suite, models in expected.items():
        assert [spec.name for spec in SUITES[suite]] == list(models)
        for spec, params in zip(SUITES[suite], models.values()):
            assert {
                name: spec.estimator().getOrDefault(name) for name in params
            } == params


def test_sample_runs_use_first_200_000_rows(spark, large_dir, monkeypatch):
    monkeypatch.setitem(SUITES, "all", [STUMP])
    sample_ids = support.read(large_dir, "collisions")[ID].nsmallest(200_000)
    valid_pdf = support.read_valid_rows(large_dir)
    test_mask = valid_pdf.held_out[valid_pdf[ID].isin(sample_ids)]

    suite_run = train.train_suite_sample(spark, large_dir).first()
    baseline_run = train.baseline_logistic_sample(spark, large_dir).first()

    assert (suite_run.train_rows, suite_run.test_rows) == (
        sum(~test_mask),
        sum(test_mask),
    )
    assert (
        baseline_run.train_rows + baseline_run.test_rows
        == len(test_mask)
        < len(valid_pdf)
    )


@pytest.mark.parametrize(
    ("query", "suite", "mode"),
    [
        (train.train_suite_sample, "all", "sample"),
        (train.train_suite_full, "all", "full"),
        (train.train_full_logistic_and_tree, "logistic-and-tree", "full"),
        (train.train_full_light_ensembles, "light-ensembles", "full"),
    ],
)
def test_every_model_in_suite_reaches_expected_metrics(
    spark, small_dir, query, suite, mode
):
    train_pdf, test_pdf = support.read_train_test_split(small_dir)
    margins = support.ReferenceLogisticRegression(train_pdf, REG_PARAM).margins(
        test_pdf
    )
    expected = support.metrics(test_pdf[LABEL], margins > 0, margins)

    for spec, row in zip(SUITES[suite], query(spark, small_dir).collect(), strict=True):
        assert row[:4] == (spec.name, mode, len(train_pdf), len(test_pdf))
        assert row.weighted_recall == approx(row.accuracy)
        assert row.roc_auc > 0.81 - 3 / len(test_pdf) ** 0.5
        if spec.family is LOGISTIC.family:
            assert row[4:] == approx(
                tuple(expected[name] for name in LOG_METRICS), abs=0.002
            )


@pytest.mark.parametrize("rank_by", ["probability", "raw"])
def test_metrics_match_mllib_evaluators(sides, rank_by):
    with training.training_set(sides[0]) as train_set:
        predictions = training.predict(train_set.fit(TREE), sides[1])
    multiclass_evaluator = MulticlassClassificationEvaluator(probabilityCol="unused")
    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=rank_by, numBins=0
    )
    evaluators = {
        "accuracy": (multiclass_evaluator, "accuracy"),
        "f1_weighted": (multiclass_evaluator, "f1"),
        "weighted_precision": (multiclass_evaluator, "weightedPrecision"),
        "weighted_recall": (multiclass_evaluator, "weightedRecall"),
        "roc_auc": (binary_evaluator, "areaUnderROC"),
        "pr_auc": (binary_evaluator, "areaUnderPR"),
    }

    actual = training.measure(predictions, rank_by)

    for name, (evaluator, metric) in evaluators.items():
        assert actual[name] == approx(
            evaluator.setMetricName(metric).evaluate(predictions), 1e-12
        )


def test_models_depend_on_data_and_seed_but_not_partitioning(sides):
    def fit_and_describe(df, seed: int) -> list[str]:
        with training.training_set(df) as train_set:
            return train_set.fit(SMALL_FOREST, seed).toDebugString.splitlines()[1:]

    original = fit_and_describe(sides[0], seed=1)
    assert fit_and_describe(sides[0].repartition(7, "f3"), seed=1) == original
    assert fit_and_describe(sides[0], seed=2) != original


def test_cost_profile_times_each_model_on_nested_samples(spark, tiny_dir):
    train_pdf, _ = support.read_train_test_split(tiny_dir)
    buckets = support.hash_ids(train_pdf[ID], 8) % 100

    actual = train.training_cost_profile(spark, tiny_dir).collect()

    assert len({(row.model, row.data_percent) for row in actual}) == len(actual) == 12
    for row in actual:
        assert row.train_rows == sum(buckets < row.data_percent)
        assert min(row.fit_seconds, row.eval_seconds, row.core_seconds_per_million) > 0


def test_shared_run_log_builds_training_set_once(spark, awkward_dir, monkeypatch):
    calls = []
    original_training_set = training.training_set

    def training_set_spy(*args):
        calls.append(args)
        return original_training_set(*args)

    monkeypatch.setattr(training, "training_set", training_set_spy)
    monkeypatch.setitem(SUITES, "logistic-and-tree", [STUMP])
    monkeypatch.setitem(SUITES, "light-ensembles", [SMALL_FOREST])

    new_entries = (
        train.shared_run_log(spark, awkward_dir).filter("entry_id IS NULL").collect()
    )

    assert sorted(entry.model for entry in new_entries) == ["copse", "stump"]
    assert len(calls) == 1
