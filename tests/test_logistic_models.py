"""Tests that logistic regression converges to the same optimum as a single-node reference."""

import hashlib

import numpy as np
import pytest
from pytest import approx

from signalsieve.functions import newton
from signalsieve.models import per_batch
from signalsieve.models.training import MissingClassError
from signalsieve.operators.cleaning import filter_valid
from signalsieve.plans import logistic_studies
from signalsieve.queries import streams, train
from signalsieve.schema import FEATURES, ID, LABEL
from signalsieve.sources.tables import read_table
from tests import support
from tests.support import ReferenceLogisticRegression

L2_PENALTY = 0.01


def test_coefficients_match_reference_on_original_feature_scale(spark, data_dir):
    train_df, _ = support.read_train_test_split(data_dir)
    reference = ReferenceLogisticRegression(train_df, L2_PENALTY)
    actual = train.logistic_coefficients(spark, data_dir).toPandas()

    assert list(actual.term) == ["intercept", *FEATURES]
    assert set(actual.train_rows) == {len(train_df)}
    assert actual.coefficient[0] == approx(reference.intercept, abs=1e-3)
    assert np.isnan(actual.feature_std[0])
    assert list(actual.feature_std[1:]) == approx(list(reference.stds))
    standardized = list(actual.coefficient[1:] * reference.stds)
    assert standardized == approx(list(reference.weights * reference.stds), abs=1e-6)
    assert not actual.coefficient[1:][reference.stds == 0].any()


def test_coefficients_require_both_classes(spark, awkward_dir):
    signal_df = filter_valid(read_table(spark, awkward_dir, "collisions")).where(
        "label = 1"
    )
    with pytest.raises(MissingClassError, match="needs both classes"):
        logistic_studies.coefficients(signal_df)


def test_loss_decreases_from_label_entropy_to_minimum(spark, data_dir):
    train_df, _ = support.read_train_test_split(data_dir)
    actual = train.logistic_loss_history(spark, data_dir).toPandas()
    prior = train_df[LABEL].mean()

    assert list(actual.iteration) == list(range(len(actual))) and len(actual) <= 41
    assert actual.objective[0] == approx(
        -prior * np.log(prior) - (1 - prior) * np.log(1 - prior)
    )
    assert actual.objective.is_monotonic_decreasing
    assert (
        -1e-9
        < actual.objective.iloc[-1]
        - ReferenceLogisticRegression(train_df, L2_PENALTY).objective
        < 1e-4
    )


def test_cross_validation_matches_reference_fits(spark, data_dir):
    rows = support.read_valid_rows(data_dir)
    actual = train.cross_validated_penalty(spark, data_dir).toPandas()

    assert len(actual) == 9
    for trial in actual.itertuples():
        train_df = rows[rows.draw % 3 != trial.fold]
        test_df = rows[rows.draw % 3 == trial.fold]
        reference = ReferenceLogisticRegression(train_df, trial.penalty)
        assert (trial.train_rows, trial.test_rows) == (len(train_df), len(test_df))
        assert trial.log_loss == approx(reference.log_loss(test_df), abs=1e-7)
        assert trial.roc_auc == approx(reference.roc_area(test_df), abs=1e-6)
    best_penalty = actual.groupby("penalty").log_loss.mean().idxmin()
    assert list(actual.is_best) == list(actual.penalty == best_penalty)


def test_learning_curve_matches_reference_fits(spark, data_dir):
    train_df, test_df = support.read_train_test_split(data_dir)
    actual = train.learning_curve(spark, data_dir).collect()

    assert [point.train_percent for point in actual] == [4, 20, 100]
    for point in actual:
        sample_df = train_df[
            support.hash_ids(train_df[ID], 8) % 100 < point.train_percent
        ]
        reference = ReferenceLogisticRegression(sample_df, L2_PENALTY)
        assert (point.train_rows, point.test_rows) == (len(sample_df), len(test_df))
        assert point.log_loss == approx(reference.log_loss(test_df), abs=1e-6)
        assert point.roc_auc == approx(reference.roc_area(test_df), abs=1e-6)


@pytest.mark.parametrize("kept", ["label = 1", "false"])
def test_studies_return_null_metrics_without_both_classes(spark, awkward_dir, kept):
    df = filter_valid(read_table(spark, awkward_dir, "collisions")).where(kept)
    for study in (
        logistic_studies.gain_from_more_data,
        logistic_studies.cross_validate,
    ):
        actual = study(df).collect()
        assert {(row.log_loss, row.roc_auc) for row in actual} == {(None, None)}
        assert actual[-1].train_rows + actual[-1].test_rows == df.count()


@pytest.mark.parametrize(
    "task_rows", [per_batch.MAX_WHOLE_ROWS, 200], ids=["whole", "in blocks"]
)
def test_per_batch_models_match_reference_fits(spark, data_dir, task_rows, monkeypatch):
    monkeypatch.setattr(per_batch, "MAX_WHOLE_ROWS", task_rows)
    monkeypatch.setattr(per_batch, "BLOCK_ROWS", task_rows)
    full_train_df, full_test_df = support.read_train_test_split(data_dir)
    actual = train.per_batch_models(spark, data_dir).collect()

    batch_ids = support.read(data_dir, "collisions").batch_id
    assert sorted(batch.batch_id for batch in actual) == sorted(set(batch_ids))
    for batch in actual:
        train_df = full_train_df[full_train_df.batch_id == batch.batch_id]
        test_df = full_test_df[full_test_df.batch_id == batch.batch_id]
        assert (batch.train_rows, batch.test_rows) == (len(train_df), len(test_df))
        if len(train_df) < 50 or train_df[LABEL].nunique() < 2:
            assert batch.status == (
                "too_few_rows" if len(train_df) < 50 else "one_class"
            )
            assert (batch.objective, batch.test_log_loss) == (None, None)
        else:
            reference = ReferenceLogisticRegression(train_df, L2_PENALTY)
            assert batch.status == "ok"
            assert batch.objective == approx(reference.objective, abs=1e-8)
            assert batch.test_log_loss == approx(reference.log_loss(test_df), abs=1e-6)


def test_baseline_matches_reference_on_stratified_split(spark, data_dir):
    rows = support.read_valid_rows(data_dir)
    digests = rows[ID].map(lambda row_id: hashlib.md5(str(row_id).encode()).hexdigest())
    by_class = rows.loc[digests.sort_values().index].groupby(LABEL)
    is_test = by_class.cumcount() < (by_class[ID].transform("size") / 5).round()
    train_df = rows.loc[~is_test]
    test_df = rows.loc[is_test]
    margins = ReferenceLogisticRegression(train_df, 1 / len(train_df), ddof=0).margins(
        test_df
    )
    expected = support.metrics(test_df[LABEL], margins > 0, margins)

    (actual,) = train.baseline_logistic_sample(spark, data_dir).collect()
    assert actual[:4] == (
        "LogisticRegression_baseline",
        "baseline_sample",
        len(train_df),
        len(test_df),
    )
    expected.update(f1=expected["f1_binary"], pr_auc=expected["average_precision"])
    assert actual[4:] == approx(
        tuple(expected[name] for name in actual.__fields__[4:]), abs=1e-6
    )


def test_online_model_is_close_to_full_batch_fit(spark, small_dir):
    train_df, test_df = support.read_train_test_split(small_dir)
    reference = ReferenceLogisticRegression(train_df, penalty=1e-9)
    actual = streams.stream_online_logistic(spark, small_dir).toPandas()
    margins = (
        actual.coefficient[0]
        + support.values(test_df) @ actual.coefficient[1:].to_numpy()
    )

    assert set(actual.train_rows) == {len(train_df)}
    assert (
        support.roc_area(test_df[LABEL], margins) > reference.roc_area(test_df) - 0.002
    )
    assert (
        support.mean_log_loss(test_df[LABEL], margins)
        < reference.log_loss(test_df) + 0.002
    )


def test_newton_solver_converges_after_initial_overshoot():
    problem = newton.Problem.ridge([0.0], [1.0], rows=4, penalty=0.001)
    design = problem.design(np.array([[-2.0], [-1], [1], [2]]))
    labels = np.array([0.0, 1, 0, 1])
    state = newton.NewtonState(np.array([3.0, -8.0]))
    for _ in range(newton.MAX_PASSES):
        if not state.done:
            terms = newton.compute_loss_terms(design, labels, state.weights)
            state = newton.newton_step(problem, state, terms)
    assert state.done
    assert state.weights == approx(
        newton.solve(problem, design, labels).weights, abs=1e-6
    )


def test_stored_predictions_cover_every_test_row(spark, small_dir):
    train_df, test_df = support.read_train_test_split(small_dir)
    test_df = test_df.sort_values(ID)
    actual = train.held_out_predictions(spark, small_dir).toPandas().sort_values(ID)

    (_, tree_df), (_, logistic_df) = actual.groupby("model")
    for rows in (tree_df, logistic_df):
        signal_probs = np.stack(rows.probability)[:, 1]
        assert (list(rows[ID]), list(rows[LABEL])) == (
            list(test_df[ID]),
            list(test_df[LABEL]),
        )
        assert list(rows.prediction) == list(signal_probs > 0.5)
        assert support.roc_area(rows[LABEL], signal_probs) > 0.8
    margins = np.stack(logistic_df.raw_prediction)[:, 1]
    assert margins == approx(
        ReferenceLogisticRegression(train_df, L2_PENALTY).margins(test_df), abs=0.01
    )
