"""Test queries against hand-computed results on small synthetic tables."""

from datetime import datetime

import pyarrow as pa
import pytest
from pytest import approx

from signalsieve.queries import evaluate, runs
from signalsieve.schema import ID, LOG_METRICS
from tests import awkward

LABELS = [1, 1, 0, 1, 0, 0]
SCORES = {
    "a": [0.875, 0.75, 0.625, 0.375, 0.25, 0.125],
    "b": [0.25, 0.75, 0.125, 0.875, 0.75, 0.625],
}
# Fields: day, mode, model, training seconds, ROC AUC. The third entry is a rerun of the first.
RUN_LOG_ENTRIES = [
    ("01", "sample", "a", "9", "0.99"),
    ("02", "sample", "a", "4", "0.80"),
    ("01", "sample", "a", "2", "0.70"),
    ("03", "sample", "b", "5", "0.80"),
    ("04", "sample", "c", "1", "0.60"),
    ("05", "full", "a", "30", "0.85"),
    ("30", "full", "b", "-1", "85%"),
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    predictions = [
        {
            **{
                "run_id": 1,
                "model": model,
                ID: row_id,
                "scored_at": datetime(2024, 1, 1),
            },
            "label": float(label),
            "prediction": float(score > 0.5),
            "probability": [1 - score, score],
        }
        for model, scores in SCORES.items()
        for row_id, (label, score) in enumerate(zip(LABELS, scores))
    ]
    log = [
        {
            **{
                "entry_id": entry_id,
                "run_time": f"2024-02-{day}T08:00:00",
                "mode": mode,
            },
            **{
                "model": model,
                "train_seconds": seconds,
                **dict.fromkeys(LOG_METRICS, "0.5"),
            },
            "roc_auc": roc_auc,
        }
        for entry_id, (day, mode, model, seconds, roc_auc) in enumerate(
            RUN_LOG_ENTRIES, start=1
        )
    ]
    tables = dict(
        predictions=pa.Table.from_pylist(predictions), run_log=pa.Table.from_pylist(log)
    )
    input_dir = awkward.write(tmp_path_factory.mktemp("worked"), tables)
    return lambda query: sorted(map(tuple, query(spark, input_dir).collect()))


def test_best_threshold(rows_of):
    assert rows_of(evaluate.best_threshold) == [
        (1, "a", 0.375, 3, 1, 0, 6 / 7),
        (1, "b", 0.25, 3, 2, 0, 6 / 8),
    ]


def test_working_points_reject_all_three_background_rows(rows_of):
    assert rows_of(evaluate.working_points) == [
        *((1, "a", rejection, 0.75, 2, 0, 2 / 3) for rejection in (10, 100, 1000)),
        *((1, "b", rejection, 0.875, 1, 0, 1 / 3) for rejection in (10, 100, 1000)),
    ]


def test_model_pair_comparison(rows_of):
    assert rows_of(evaluate.model_pair_comparison) == [(1, "a", "b", 1, 3, 2, 0, 1 / 5)]


def test_model_blend(rows_of):
    assert rows_of(evaluate.model_blend) == [(1, 2, 6, 1.0, "a", 8 / 9)]


def test_score_recalibration(rows_of):
    assert rows_of(evaluate.score_recalibration) == [
        (1, "a", 1, 0.125, 0.25, 2, 0, 0.0),
        (1, "a", 2, 0.375, 0.625, 2, 1, 0.5),
        (1, "a", 3, 0.75, 0.875, 2, 2, 1.0),
        (1, "b", 1, 0.125, 0.125, 1, 0, 0.0),
        (1, "b", 2, 0.25, 0.75, 4, 2, 0.5),
        (1, "b", 3, 0.875, 0.875, 1, 1, 1.0),
    ]


def test_run_log_audit(rows_of):
    assert rows_of(runs.run_log_audit) == [
        (7, "roc_auc", "not_a_number"),
        (7, "run_time", "bad_time"),
        (7, "train_seconds", "out_of_range"),
    ]


def test_model_leaderboard(rows_of):
    assert rows_of(runs.model_leaderboard) == [
        ("full", "a", 1, 0.85, 0.85, 6, 0.85, 1),
        ("sample", "a", 2, 0.8, approx(0.75), 2, 0.7, 1),
        ("sample", "b", 1, 0.8, 0.8, 4, 0.8, 1),
        ("sample", "c", 1, 0.6, 0.6, 5, 0.6, 3),
    ]


def test_sample_versus_full(rows_of):
    assert rows_of(runs.sample_versus_full) == [
        ("a", 2, 1, approx(0.75), 0.85, 10.0),
        ("b", 1, 0, 0.8, None, None),
        ("c", 1, 0, 0.6, None, None),
    ]


def test_cost_quality_frontier(rows_of):
    assert [entry_id for entry_id, *_ in rows_of(runs.cost_quality_frontier)] == [
        2,
        3,
        5,
        6,
    ]
