"""Logistic regression experiments. Each takes valid rows and returns a small DataFrame."""

import itertools
import statistics
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.hashing import is_test, sample_bucket, split_hash
from signalsieve.functions.numbers import nested_literal
from signalsieve.models import training
from signalsieve.models.catalog import FULL_LOGISTIC, REG_PARAM
from signalsieve.models.linear import TERMS
from signalsieve.models.logistic import (
    RidgeSpec,
    fit_ridge_models,
    evaluate_on_holdout,
    cache_with_cells,
)
from signalsieve.sources.tables import create_small_dataframe


def coefficients(train: DataFrame, penalty: float = REG_PARAM) -> DataFrame:
    """Return the converged model's intercept and weights for unscaled features."""
    with cache_with_cells(train, F.lit(0)) as cached:
        (fit,) = fit_ridge_models(cached, {"all": RidgeSpec(penalty, [0])}).values()
    if fit.model is None:
        raise training.MissingClassError("The logistic regression", fit.train_rows)
    terms = zip(TERMS, fit.model.coefficients, [None, *fit.model.scales])
    return create_small_dataframe(
        train.sparkSession,
        ((*term, fit.train_rows) for term in terms),
        "term string, coefficient double, feature_std double, train_rows bigint",
    )


def compute_loss_history(train: DataFrame) -> DataFrame:
    """Return the objective after each iteration, using the full training run's settings."""
    with training.training_set(train) as train_set:
        history = train_set.fit(FULL_LOGISTIC).summary.objectiveHistory
    return create_small_dataframe(
        train.sparkSession,
        ((*step, train_set.census.rows) for step in enumerate(history)),
        "iteration int, objective double, train_rows bigint",
    )


def cross_validate(
    rows: DataFrame, penalties: Sequence[float] = (0.001, 0.01, 0.1), folds: int = 3
) -> DataFrame:
    """Compute holdout loss and ROC AUC for every penalty and fold, fitting all models together.

    ``is_best`` marks the penalty with the lowest mean loss; ties go to the largest penalty.
    Metrics are null for a fold whose training rows are missing a class.
    """
    trials = {str(trial): trial for trial in itertools.product(penalties, range(folds))}
    specs = {
        name: RidgeSpec(
            penalty, [other for other in range(folds) if other != fold], [fold]
        )
        for name, (penalty, fold) in trials.items()
    }
    with cache_with_cells(rows, split_hash() % folds) as cached:
        fits = fit_ridge_models(cached, specs)
        metrics = evaluate_on_holdout(cached, fits)

    losses: dict[float, list[float]] = {}
    for name, (loss, _) in metrics.items():
        if loss is not None:
            losses.setdefault(specs[name].penalty, []).append(loss)
    best_penalty = min(
        losses,
        key=lambda penalty: (statistics.fmean(losses[penalty]), -penalty),
        default=None,
    )
    return create_small_dataframe(
        rows.sparkSession,
        (
            (
                *trials[name],
                fit.train_rows,
                fit.test_rows,
                *metrics[name],
                trials[name][0] == best_penalty,
            )
            for name, fit in fits.items()
        ),
        "penalty double, fold int, train_rows bigint, test_rows bigint, "
        "log_loss double, roc_auc double, is_best boolean",
    )


def gain_from_more_data(
    rows: DataFrame, percents: Sequence[int] = (4, 20, 100)
) -> DataFrame:
    """Compute a learning curve: test loss and ROC AUC for nested subsets of the training rows.

    Both metrics are null if the training subset or the test rows are missing a class.
    """
    percents, test_cell = sorted(percents), -1
    # A training row's cell is the number of subsets that are too small to include it.
    cell_by_bucket = [
        sum(percent <= bucket for percent in percents) for bucket in range(100)
    ]
    train_cell = F.get(nested_literal(cell_by_bucket, "array<int>"), sample_bucket())
    specs = {
        str(percent): RidgeSpec(REG_PARAM, range(index + 1), [test_cell])
        for index, percent in enumerate(percents)
    }
    with cache_with_cells(
        rows, F.when(is_test(), test_cell).otherwise(train_cell)
    ) as cached:
        fits = fit_ridge_models(cached, specs)
        metrics = evaluate_on_holdout(cached, fits)

    return create_small_dataframe(
        rows.sparkSession,
        (
            (percent, fit.train_rows, fit.test_rows, None if auc is None else loss, auc)
            for percent, fit, (loss, auc) in zip(
                percents, fits.values(), metrics.values()
            )
        ),
        "train_percent int, train_rows bigint, test_rows bigint, log_loss double, roc_auc double",
    )
