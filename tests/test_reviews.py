"""Tests for isotonic calibration against a reference implementation, and for review job output."""

from fractions import Fraction
from itertools import groupby

import pytest

from signalsieve.operators import curves, isotonic
from signalsieve.plans import reviews
from signalsieve.sources.tables import read_table


def fit_isotonic_reference(counts: list[int], positives: list[int]) -> list[Fraction]:
    """Fit isotonic regression by repeatedly pooling the prefix with the lowest positive rate."""
    fit = []
    while (start := len(fit)) < len(counts):
        ends = range(start + 1, len(counts) + 1)
        rate, end = min(
            (Fraction(sum(positives[start:e]), sum(counts[start:e])), e) for e in ends
        )
        fit += [rate] * (end - start)
    return fit


@pytest.mark.parametrize("rows_per_range", [isotonic.ROWS_PER_RANGE, 7])
def test_isotonic_fit_matches_reference(
    spark, awkward_dir, tmp_path, monkeypatch, rows_per_range
):
    monkeypatch.setattr(isotonic, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(isotonic, "RANGES_PER_MERGE", 8)
    predictions = read_table(spark, awkward_dir, "predictions")
    scored_pdf = curves.scored_predictions(predictions).toPandas()
    expected_steps, expected_values = [], {}
    for run_key, run_pdf in scored_pdf.groupby(["run_id", "model"]):
        score_counts = run_pdf.groupby("score").label.agg(["size", "sum"]).astype(int)
        fit = dict(
            zip(
                score_counts.index,
                fit_isotonic_reference(*score_counts.to_numpy().T.tolist()),
            )
        )
        expected_values |= {
            (*run_key, score): float(value) for score, value in fit.items()
        }
        for step_number, (value, scores) in enumerate(groupby(fit, fit.get), start=1):
            step = score_counts.loc[list(scores)]
            expected_steps.append(
                (*run_key, step_number, *step.index[[0, -1]], *step.sum(), float(value))
            )

    steps = reviews.recalibrate(predictions, str(tmp_path))

    assert sorted(steps.collect()) == sorted(expected_steps)
    output_rows = spark.read.parquet(str(tmp_path / "calibrated")).collect()
    assert len(output_rows) == len(scored_pdf)
    assert all(
        row.calibrated == expected_values[row.run_id, row.model, row.score]
        for row in output_rows
    )


def test_recalibrate_returns_no_steps_for_empty_input(spark, empty_dir, tmp_path):
    assert reviews.recalibrate(
        read_table(spark, empty_dir, "predictions"), str(tmp_path)
    ).isEmpty()


def test_audit_quarantines_all_invalid_rows_unchanged(spark, awkward_dir, tmp_path):
    predictions = read_table(spark, awkward_dir, "predictions")
    collisions = read_table(spark, awkward_dir, "collisions")

    audit_pdf = reviews.audit(predictions, collisions, str(tmp_path)).toPandas()

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        predictions.exceptAll(quarantine_df.drop("reason")).count()
        == audit_pdf.sound_rows.sum()
    )
    assert quarantine_df.select("reason").distinct().count() == 5
