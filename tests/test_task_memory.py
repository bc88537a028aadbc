"""Tests that curve-building tasks use bounded memory regardless of partition size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from signalsieve.models import logistic
from signalsieve.operators import wide_curves
from signalsieve.queries.catalog import all_queries
from signalsieve.schema import FEATURES, ID, LABEL, MEASUREMENT_COLUMNS
from tests import awkward, support

NUM_ROWS = 100_000
TABLE_BYTES = 8 * NUM_ROWS * len(MEASUREMENT_COLUMNS)


@pytest.fixture(scope="module")
def one_partition_dir(tmp_path_factory) -> str:
    """Write synthetic collisions with distinct values to one file, read by a single task."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, NUM_ROWS).astype(float)
    features = {name: rng.normal(labels / 4) for name in FEATURES}
    collisions = pa.table({ID: np.arange(NUM_ROWS), LABEL: labels, **features})
    tables = awkward.make_tables() | {"collisions": collisions}
    return awkward.write(tmp_path_factory.mktemp("one-partition"), tables)


@pytest.fixture
def task_peaks(spark, monkeypatch):
    """Record the peak Python memory usage, in bytes, of each ``mapInArrow`` task."""
    peaks = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def traced_func(batches):
            # Trigger lazy imports before tracing so they aren't counted as task data.
            pa.array(np.unique([0]))
            tracemalloc.start()
            try:
                yield from func(batches)
                peaks.add((tracemalloc.get_traced_memory()[1],))
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, traced_func, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", traced_map_in_arrow)
    return peaks


@pytest.mark.parametrize(
    "name",
    [
        "feature_separation",
        "cross_validated_penalty",
        "stored_model_evaluation",
        "best_single_cuts",
        "split_balance",
    ],
)
def test_peak_task_memory_is_bounded(
    spark, one_partition_dir, task_peaks, configure, monkeypatch, name
):
    monkeypatch.setattr(wide_curves, "SCORES_PER_TALLY", 1 << 16)
    monkeypatch.setattr(logistic, "on_all_cores", lambda df: df)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)

    actual = all_queries()[name](spark, one_partition_dir).toArrow()

    assert max(task_peaks.value) < TABLE_BYTES / 4
    if name in support.SQL_DEFINITIONS:
        support.assert_same_rows(
            actual, support.run_sql_definition(name, one_partition_dir)
        )


def test_partial_counts_are_emitted_only_for_slices_with_scores(monkeypatch):
    monkeypatch.setattr(wide_curves, "SCORES_PER_TALLY", 10)
    table = pa.table({LABEL: np.ones(1_000), "score": np.arange(1_000.0)})
    cuts = {"score": np.arange(10.0, 1_000, 10)}

    partial_counts = wide_curves._iter_partial_counts(
        iter(table.to_batches(10)), wide_curves.own_columns, cuts
    )

    positives_by_slice = (
        pa.Table.from_batches(partial_counts)
        .to_pandas()
        .query("label == 1")
        .groupby("slice")
    )
    assert positives_by_slice.size().tolist() == [2] * 100
    assert positives_by_slice.higher.sum().tolist() == list(range(990, -1, -10))
    assert positives_by_slice.total.sum().tolist() == [1_000] * 100
