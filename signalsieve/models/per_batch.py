"""Fit one logistic regression model per production batch, for any number and size of batches.

A batch of up to MAX_WHOLE_ROWS rows is fitted in memory in a single task. Larger batches are
hash-partitioned into blocks of about BLOCK_ROWS rows, whose loss terms are computed in parallel on
each iteration. Their solver state is stored in a table, so nothing that grows with the data is
collected or broadcast.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions import newton
from signalsieve.functions.arrays import to_matrix, register_pickle_by_value
from signalsieve.functions.hashing import is_test
from signalsieve.operators.cleaning import is_valid_row, filter_valid
from signalsieve.operators.joins import join_lookup, get_shuffle_partitions
from signalsieve.operators.summaries import summarize
from signalsieve.schema import FEATURES, ID, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources.scratch import cached, materialize

BATCH = "batch_id"
MAX_WHOLE_ROWS = 500_000
BLOCK_ROWS = 25_000
MIN_TRAIN_ROWS = 50

RESULT_SCHEMA = f"{BATCH} bigint, objective double, test_loss double"
STATE_SCHEMA = (
    f"{BATCH} bigint, train_rows bigint, blocks bigint, centers array<double>, "
    "scales array<double>, weights array<double>, best array<double>, objective double, "
    "done boolean"
)

register_pickle_by_value(__name__)


def _compute_batch_sizes(rows: DataFrame) -> DataFrame:
    is_train = ~F.col("held_out")
    batch_sizes = rows.groupBy(BATCH).agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if("held_out").alias("test_rows"),
        F.count_if(is_train & (F.col(LABEL) == 1)).alias("positives"),
    )
    status = (
        F.when(F.col("train_rows") < MIN_TRAIN_ROWS, "too_few_rows")
        .when(F.col("positives").isin(F.lit(0), F.col("train_rows")), "one_class")
        .otherwise("ok")
    )
    num_rows = F.col("train_rows") + F.col("test_rows")
    num_blocks = F.when(
        num_rows > MAX_WHOLE_ROWS, F.ceil(num_rows / BLOCK_ROWS)
    ).otherwise(1)
    return batch_sizes.withColumns({"status": status, "blocks": num_blocks})


def _fit_in_memory(rows: DataFrame, penalty: float) -> DataFrame:
    def fit_batch(key, batch):
        features = to_matrix(batch, FEATURES)
        labels = np.asarray(batch[LABEL])
        test_mask = np.asarray(batch["held_out"])
        train = features[~test_mask]
        train_labels = labels[~test_mask]
        objective = test_loss = None
        if (
            len(train_labels) >= MIN_TRAIN_ROWS
            and train_labels.min() < train_labels.max()
        ):
            scales = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0, ddof=1), 0)
            problem = newton.Problem.ridge(
                train.mean(axis=0), scales, len(train), penalty
            )
            solution = newton.solve(problem, problem.design(train), train_labels)
            test_design = problem.design(features[test_mask])
            objective = solution.objective
            test_loss = newton.compute_loss_terms(
                test_design, labels[test_mask], solution.weights
            )[0]
        return pa.table(
            {
                BATCH: pa.repeat(key[0], 1),
                "objective": pa.array([objective], pa.float64()),
                "test_loss": pa.array([test_loss], pa.float64()),
            }
        )

    return rows.drop(ID).groupBy(BATCH).applyInArrow(fit_batch, RESULT_SCHEMA)


def _build_problem(state: dict, penalty: float) -> newton.Problem:
    return newton.Problem.ridge(
        state["centers"], state["scales"], state["train_rows"], penalty
    )


def _aggregate_loss_terms(
    blocked_rows: DataFrame, states: DataFrame, penalty: float
) -> DataFrame:
    """Sum the loss terms of each batch in ``states`` at its current weights, one row per slot."""

    def compute_block_terms(block, state_rows):
        batch_id, terms = 0, np.empty(0)
        for state in state_rows.to_pylist():
            design = _build_problem(state, penalty).design(to_matrix(block, FEATURES))
            terms = newton.compute_loss_terms(
                design, np.asarray(block[LABEL]), np.array(state["weights"])
            )
            batch_id = state[BATCH]
        slots = np.arange(len(terms))
        return pa.table(
            {BATCH: np.full_like(slots, batch_id), "slot": slots, "term": terms}
        )

    replicated_states = states.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        blocked_rows.groupBy(BATCH, "block")
        .cogroup(replicated_states.groupBy(BATCH, "block"))
        .applyInArrow(compute_block_terms, f"{BATCH} bigint, slot bigint, term double")
        .groupBy(BATCH, "slot")
        .agg(F.sum("term").alias("term"))
    )


def _update_states(terms: DataFrame, states: DataFrame, penalty: float) -> DataFrame:
    def apply_newton_step(term_rows, state_rows):
        (state,) = state_rows.to_pylist()
        updated = newton.newton_step(
            _build_problem(state, penalty),
            newton.NewtonState(
                np.array(state["weights"]), np.array(state["best"]), state["objective"]
            ),
            np.asarray(term_rows.sort_by("slot")["term"]),
        )
        state.update(
            weights=updated.weights,
            best=updated.best,
            objective=updated.objective,
            done=updated.done,
        )
        return pa.Table.from_pylist([state])

    return (
        terms.groupBy(BATCH)
        .cogroup(states.groupBy(BATCH))
        .applyInArrow(apply_newton_step, STATE_SCHEMA)
    )


def _initial_states(train: DataFrame, batch_sizes: DataFrame) -> DataFrame:
    def pivot_to_array(statistic: str) -> Column:
        return F.array(
            *(F.expr(f"max(if(feature = '{f}', {statistic}, NULL))") for f in FEATURES)
        )

    scalers = (
        summarize(train, [BATCH])
        .groupBy(BATCH)
        .agg(
            pivot_to_array("mean").alias("centers"),
            pivot_to_array("std").alias("scales"),
        )
    )
    zeros = F.array_repeat(F.lit(0.0), len(FEATURES) + 1)
    initial_state = {
        "weights": zeros,
        "best": zeros,
        "objective": F.lit(np.inf),
        "done": F.lit(False),
    }
    return (
        batch_sizes.select(BATCH, "train_rows", "blocks")
        .join(scalers, BATCH)
        .withColumns(initial_state)
    )


def _fit_in_blocks(
    rows: DataFrame, batch_sizes: DataFrame, penalty: float
) -> DataFrame:
    blocked_rows = (
        join_lookup(rows, batch_sizes.select(BATCH, "blocks"), [BATCH], spread_by=ID)
        .select(
            BATCH,
            F.pmod(F.xxhash64(ID), "blocks").alias("block"),
            "held_out",
            *MEASUREMENT_COLUMNS,
        )
        .repartition(get_shuffle_partitions(rows), BATCH, "block")
        .sortWithinPartitions(BATCH, "block")
    )
    with cached(blocked_rows):
        train = blocked_rows.filter(~F.col("held_out"))
        test = blocked_rows.filter("held_out")
        states = materialize(_initial_states(train, batch_sizes), "batch-fits")
        converged = []
        while not converged or not states.isEmpty():
            if len(converged) == newton.MAX_PASSES:
                raise newton.NotConvergedError(
                    f"No optimum found for {states.count()} batches"
                )
            terms = _aggregate_loss_terms(train, states, penalty)
            states = materialize(_update_states(terms, states, penalty), "batch-fits")
            converged.append(states.filter("done"))
            states = states.filter(~F.col("done"))

        models = functools.reduce(DataFrame.union, converged)
        losses = _aggregate_loss_terms(test, models, penalty).filter(F.col("slot") == 0)
        results = models.join(losses, BATCH).selectExpr(
            BATCH, "objective", "term AS test_loss"
        )
        return materialize(results, "batch-models")


def fit_per_batch(collisions: DataFrame, penalty: float) -> DataFrame:
    """Fit one model per batch and return its status, row counts, objective and test log loss.

    The objective and test log loss are null for batches that cannot be fitted.
    """
    flagged_rows = collisions.withColumn("held_out", F.when(is_valid_row(), is_test()))
    batch_sizes = materialize(_compute_batch_sizes(flagged_rows), "batch-sizes")
    rows = filter_valid(collisions).select(
        ID, BATCH, is_test().alias("held_out"), *MEASUREMENT_COLUMNS
    )

    large_batches = batch_sizes.filter(F.col("blocks") > 1)
    small_batch_rows = join_lookup(
        rows, large_batches.select(BATCH), [BATCH], spread_by=ID, how="left_anti"
    )
    results = _fit_in_memory(small_batch_rows, penalty)
    trainable_batches = large_batches.filter(F.col("status") == "ok")
    if not trainable_batches.isEmpty():
        results = results.union(_fit_in_blocks(rows, trainable_batches, penalty))

    return batch_sizes.join(results, BATCH, "left").select(
        BATCH,
        "status",
        "train_rows",
        "test_rows",
        F.try_divide("objective", "train_rows").alias("objective"),
        F.try_divide("test_loss", "test_rows").alias("test_log_loss"),
    )
