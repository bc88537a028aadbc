"""Tests comparing block-based histogram gradient boosting with MLlib's implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pytest import approx

from signalsieve.models import boosting, training
from signalsieve.models.catalog import BOOSTED, FOREST, LIGHT_BOOSTED
from signalsieve.models.export import extract_nodes
from signalsieve.operators.scaling import VECTOR_COLUMN, with_vector
from signalsieve.schema import FEATURES, ID, LABEL

SMALL_BOOSTED = BOOSTED.variant("short", maxIter=3, maxDepth=3)


def measurements(spark, size: int):
    """Generate synthetic rows that include a constant, a low-cardinality and a sparse feature."""
    rng = np.random.default_rng(size)
    values = rng.normal(size=(len(FEATURES), size))
    values[0], values[1], values[2] = (
        7,
        np.rint(values[1]),
        np.maximum(values[2] - 0.5, 0),
    )
    scores = (
        values[1] + 2 * values[2] - values[3] ** 2 + values[4] + rng.logistic(size=size)
    )
    columns = {
        ID: np.arange(size),
        LABEL: (scores > 0).astype(float),
        **dict(zip(FEATURES, values)),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("size", [3_000, 24_000])
def test_large_table_model_matches_mllib_without_calling_its_fit(
    spark, size, monkeypatch, tmp_path
):
    df = measurements(spark, size)
    with training.training_set(df) as train_set:
        expected = train_set.fit(SMALL_BOOSTED)
        monkeypatch.setattr(boosting, "MIN_ROWS", size)
        monkeypatch.setattr(
            GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
        )
        train_set.fit(SMALL_BOOSTED).save(str(tmp_path / "model"))
    actual = GBTClassificationModel.load(str(tmp_path / "model"))

    for node, expected_node in zip(
        extract_nodes(spark, actual), extract_nodes(spark, expected), strict=True
    ):
        assert vars(node) == vars(expected_node) | {
            "value": approx(expected_node.value, abs=1e-9)
        }
    assert actual.featureImportances.toArray() == approx(
        expected.featureImportances.toArray()
    )
    scores = [
        training.predict(model, df).toPandas().probability
        for model in (actual, expected)
    ]
    assert np.abs(scores[0] - scores[1]).max() < 1e-9


def test_model_is_independent_of_block_size_and_partitioning(spark, monkeypatch):
    vectors_df = with_vector(measurements(spark, 2_000))
    estimator = SMALL_BOOSTED.variant("shorter", maxIter=2, maxDepth=2).estimator()
    expected = boosting.fit(estimator, vectors_df, 2_000).toDebugString

    monkeypatch.setattr(boosting, "ROWS_PER_PIECE", 11)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(boosting, "HISTOGRAMS_PER_MERGE", 5)

    assert boosting.fit(estimator, vectors_df, 2_000).toDebugString == expected


def test_unsupported_cases_fall_back_to_mllib(spark, monkeypatch):
    df = with_vector(measurements(spark, 10))
    min_rows = boosting.MIN_ROWS
    categorical_metadata = {
        "ml_attr": {"attrs": {"nominal": [{"idx": 1, "num_vals": 9}]}}
    }

    assert all(
        boosting.is_applicable(spec, df, min_rows) for spec in (BOOSTED, LIGHT_BOOSTED)
    )
    assert not boosting.is_applicable(BOOSTED, df, min_rows - 1)
    assert not boosting.is_applicable(FOREST, df, min_rows)
    assert not boosting.is_applicable(
        BOOSTED.variant("bagged", subsamplingRate=0.5), df, min_rows
    )
    assert not boosting.is_applicable(BOOSTED.variant("deep", maxDepth=8), df, min_rows)
    assert not boosting.is_applicable(
        BOOSTED, df.withMetadata(VECTOR_COLUMN, categorical_metadata), min_rows
    )
    monkeypatch.setattr(boosting, "has_scratch_space", lambda _: False)
    assert not boosting.is_applicable(BOOSTED, df, min_rows)
