"""Fit multiple logistic regression models in shared passes over one table.

MLlib fits one model at a time and needs about twenty passes for each, or fifty to converge fully.
Cross-validation and learning curves need many converged models on overlapping rows, so this module
updates all of them in each of about three passes. Each row has a small integer ``cell``, such as
its fold, and each model specifies its training and test cells.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from signalsieve.functions import newton
from signalsieve.functions.arrays import to_matrix, register_pickle_by_value
from signalsieve.functions.numbers import nested_literal
from signalsieve.models.linear import LinearModel
from signalsieve.operators.curves import mean_log_loss, roc_area
from signalsieve.operators.scaling import Scaler
from signalsieve.operators.summaries import merge_few_summaries, summarize
from signalsieve.operators.wide_curves import compute_wide_curves
from signalsieve.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources.scratch import cached
from signalsieve.sources.tables import on_all_cores

CELL = "cell"
WARM_START_ROWS = 10_000
WARM_START_MIN_CLASS_ROWS = 100
WARM_START_TOLERANCE = 1e-4

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RidgeSpec:
    """The specification of an L2-regularized logistic regression model.

    The objective is the mean log loss plus ``penalty`` / 2 times the sum of squared standardized
    weights.
    """

    penalty: float
    train_cells: Sequence[int]
    test_cells: Sequence[int] = ()


@dataclass(frozen=True)
class FitTask:
    """The training cells and optimization problem for one fit."""

    cells: Sequence[int]
    problem: newton.Problem


@dataclass(frozen=True)
class FitResult:
    """The row counts and fitted model for a ``RidgeSpec``.

    ``model`` is None if the training data is missing a class.
    """

    train_rows: int
    test_rows: int
    test_cells: Sequence[int]
    model: LinearModel | None


def cache_with_cells(
    rows: DataFrame, cell: Column
) -> AbstractContextManager[DataFrame]:
    """Add the cell column and cache the rows for iterative fitting. All rows must be valid."""
    return cached(
        on_all_cores(rows).select(cell.cast("int").alias(CELL), *MEASUREMENT_COLUMNS)
    )


def _sum_over_rows(
    rows: DataFrame,
    fits: Mapping[str, FitTask],
    terms: Callable[[str, np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, np.ndarray]:
    """Sum ``terms(name, design, labels)`` over each fit's rows, collecting only the totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            features = to_matrix(batch, FEATURES)
            labels = np.asarray(batch[LABEL])
            for name, fit in fits.items():
                train_mask = np.isin(np.asarray(batch[CELL]), fit.cells)
                batch_terms = terms(
                    name, fit.problem.design(features[train_mask]), labels[train_mask]
                )
                sums[name] = sums.get(name, 0) + batch_terms
        for name, total in sums.items():
            yield pa.record_batch(
                {
                    "fit": pa.repeat(name, len(total)),
                    "slot": np.arange(len(total)),
                    "term": total,
                }
            )

    partial_sums = rows.mapInArrow(
        sum_partition, "fit string, slot bigint, term double"
    )
    totals = (
        partial_sums.groupBy("fit", "slot").agg(F.sum("term").alias("term")).toArrow()
    )
    totals = totals.sort_by("slot")
    names = np.asarray(totals["fit"])
    values = np.asarray(totals["term"])
    return {name: values[names == name] for name in fits}


def estimate_initial_weights(
    rows: DataFrame, fits: Mapping[str, FitTask]
) -> dict[str, np.ndarray]:
    """Estimate warm-start weights by averaging approximate fits on each partition's first rows.

    The warm start halves the number of passes and does not affect the final optimum.
    """

    def compute_weighted_estimate(
        name: str, design: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        if min(labels.sum(), len(labels) - labels.sum()) < WARM_START_MIN_CLASS_ROWS:
            return np.zeros(design.shape[1] + 1)
        subproblem = fits[name].problem.for_part(len(labels))
        weights = newton.solve(subproblem, design, labels, WARM_START_TOLERANCE).weights
        return len(labels) * np.append(weights, 1)

    index_in_partition = F.monotonically_increasing_id() % (1 << 33)
    sums = _sum_over_rows(
        rows.filter(index_in_partition < WARM_START_ROWS),
        fits,
        compute_weighted_estimate,
    )
    return {name: total[:-1] / max(total[-1], 1) for name, total in sums.items()}


def _compute_loss_terms(
    rows: DataFrame, fits: Mapping[str, FitTask], weights: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return _sum_over_rows(
        rows,
        {name: fits[name] for name in weights},
        lambda name, design, labels: newton.compute_loss_terms(
            design, labels, weights[name]
        ),
    )


def minimize(
    rows: DataFrame,
    fits: Mapping[str, FitTask],
    start: Mapping[str, np.ndarray],
    tolerance: float = newton.TOLERANCE,
) -> dict[str, newton.NewtonState]:
    """Run Newton's method until all fits converge, scanning ``rows`` once per iteration."""
    states = {name: newton.NewtonState(start[name]) for name in fits}
    for _ in range(newton.MAX_PASSES):
        active_weights = {
            name: state.weights for name, state in states.items() if not state.done
        }
        if not active_weights:
            return states
        for name, terms in _compute_loss_terms(rows, fits, active_weights).items():
            states[name] = newton.newton_step(
                fits[name].problem, states[name], terms, tolerance
            )
    raise newton.NotConvergedError(f"No optimum found for {', '.join(active_weights)}")


def _summarize_by_split(
    rows: DataFrame, specs: Mapping[str, RidgeSpec]
) -> dict[tuple, Row]:
    """Summarize the cells in one pass and merge the results by model name, split and column."""
    splits = [
        {"name": name, "side": split, "cells": list(cells)}
        for name, spec in specs.items()
        for split, cells in (("train", spec.train_cells), ("test", spec.test_cells))
    ]
    exploded_splits = F.inline(
        nested_literal(
            splits, "array<struct<name string, side string, cells array<int>>>"
        )
    )
    cell_summaries = summarize(rows, [CELL], MEASUREMENT_COLUMNS).select(
        "*", exploded_splits
    )
    merged = merge_few_summaries(
        cell_summaries.filter(f"array_contains(cells, {CELL})"), ["name", "side"]
    )
    return {(row.name, row.side, row.feature): row for row in merged.collect()}


def fit_ridge_models(
    rows: DataFrame, specs: Mapping[str, RidgeSpec]
) -> dict[str, FitResult]:
    """Fit the named models on rows cached by ``cache_with_cells``.

    Each model standardizes the features using statistics from its own training rows.
    """
    summaries = _summarize_by_split(rows, specs)

    def get_row_count(name: str, split: str) -> int:
        label_stats = summaries.get((name, split, LABEL))
        return label_stats.value_count if label_stats else 0

    fits = {}
    for name, spec in specs.items():
        label_stats = summaries.get((name, "train", LABEL))
        if label_stats and label_stats.min < label_stats.max:
            scaler = Scaler.from_summaries(
                summaries[name, "train", column] for column in FEATURES
            )
            problem_args = (
                scaler.centers,
                scaler.scales,
                label_stats.value_count,
                spec.penalty,
            )
            fits[name] = FitTask(spec.train_cells, newton.Problem.ridge(*problem_args))

    models = {}
    for name, state in minimize(
        rows, fits, estimate_initial_weights(rows, fits)
    ).items():
        (intercept, *weights), problem = state.weights.tolist(), fits[name].problem
        models[name] = LinearModel(intercept, problem.centers, problem.scales, weights)
    return {
        name: FitResult(
            get_row_count(name, "train"),
            get_row_count(name, "test"),
            spec.test_cells,
            models.get(name),
        )
        for name, spec in specs.items()
    }


def evaluate_on_holdout(
    rows: DataFrame, fit_results: Mapping[str, FitResult]
) -> dict[str, tuple]:
    """Compute each model's mean log loss and ROC AUC on its test cells. Missing metrics are None."""

    def compute_margins(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        features = to_matrix(batch, FEATURES)
        cells = np.asarray(batch[CELL])
        return {
            name: np.where(
                np.isin(cells, fit.test_cells), fit.model.margins(features), np.nan
            )
            for name, fit in fit_results.items()
            if fit.model
        }

    test_rows = rows.filter(
        F.col(CELL).isin({c for fit in fit_results.values() for c in fit.test_cells})
    )
    metrics = (
        compute_wide_curves(test_rows, "name", compute_margins)
        .groupBy("name")
        .agg(mean_log_loss(), roc_area())
    )
    metrics_by_name = {name: (loss, auc) for name, loss, auc in metrics.collect()}
    return {name: metrics_by_name.get(name, (None, None)) for name in fit_results}
