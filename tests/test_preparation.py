"""Tests for preparing the train and test tables and validating their inputs."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F
from pytest import approx

from signalsieve.functions.hashing import is_test, sample_bucket
from signalsieve.operators import scaling
from signalsieve.operators.cleaning import filter_valid
from signalsieve.plans import preparation
from signalsieve.schema import FEATURES, ID, SchemaError
from signalsieve.sources.storage import MissingInputError
from signalsieve.sources.tables import read_table
from tests import support


@pytest.fixture
def collisions(spark, tiny_dir):
    return read_table(spark, tiny_dir, "collisions")


def test_vectors_match_mllib_pipeline(spark, collisions, tiny_dir, tmp_path, caplog):
    valid_df = filter_valid(collisions)
    output_dir = tmp_path / "prepared"
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol=scaling.VECTOR_COLUMN),
    ]
    expected = (
        Pipeline(stages=stages)
        .fit(valid_df.filter(sample_bucket() < 20))
        .transform(valid_df)
    )

    prepared = preparation.prepare(collisions, str(output_dir))

    def to_matrix(df) -> np.ndarray:
        return np.array(
            [row[scaling.VECTOR_COLUMN].toArray() for row in df.orderBy(ID).collect()]
        )

    train_df, test_df = preparation.read_splits(spark, str(output_dir))
    assert to_matrix(train_df.union(test_df)) == approx(to_matrix(expected))
    assert list(prepared.side_rows.values()) == [
        len(split) for split in support.read_train_test_split(tiny_dir)
    ]
    assert prepared.left_out_rows == collisions.count() - valid_df.count() > 0
    for split in preparation.SPLITS:
        assert len(list(output_dir.glob(f"split={split}/part-*"))) == 32
    assert caplog.text.index("Label 0.0") < caplog.text.index("Label 1.0")


def test_label_counts_are_complete_at_high_cardinality(spark, tmp_path):
    feature_exprs = (f"double(id) AS {name}" for name in FEATURES)
    df = spark.range(600).selectExpr(
        f"id AS {ID}", "double(1 - id % 150) AS label", *feature_exprs
    )

    prepared = preparation.prepare(df, str(tmp_path / "prepared"), files=1)

    assert prepared.label_counts.collect() == [(label, 4) for label in range(-148, 2)]
    assert (prepared.vectors.count(), prepared.left_out_rows) == (8, 592)


def test_scaler_fitted_on_train_ignores_test_rows(
    spark, collisions, tiny_dir, tmp_path
):
    perturbed_df = collisions.withColumn(
        "f1", F.col("f1") * F.when(is_test(), 1e6).otherwise(1)
    )
    output_dir = str(tmp_path / "prepared")

    preparation.prepare(perturbed_df, output_dir, files=1, fit_on_train=True)

    train_pdf, _ = support.read_train_test_split(tiny_dir)
    expected = support.values(train_pdf).std(axis=0, ddof=1)
    assert preparation.read_scaler(spark, output_dir).scales == approx(list(expected))


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.drop("f7"), "no column f7"),
        (lambda df: df.drop("label"), "no column label"),
        (
            lambda df: df.withColumn("f19", F.lit(0.0)),
            "19 feature columns instead of 18",
        ),
    ],
)
def test_schema_mismatch_fails_before_any_write(collisions, tmp_path, change, message):
    with pytest.raises(SchemaError, match=message):
        preparation.prepare(change(collisions), str(tmp_path / "prepared"))
    with pytest.raises(SchemaError, match=message):
        scaling.feature_arrays(change(collisions))
    assert not list(tmp_path.iterdir())


def test_feature_arrays_ignore_extra_columns_and_column_order(collisions):
    reordered_df = collisions.select(
        F.lit(1.0).alias("flag"), *sorted(collisions.columns)
    )
    actual, expected = (
        scaling.feature_arrays(df).toArrow() for df in (reordered_df, collisions)
    )
    support.assert_same_rows(actual, expected, 0)


def test_read_splits_rejects_missing_or_incomplete_output(spark, collisions, tmp_path):
    output_dir = tmp_path / "prepared"
    collisions.write.parquet(str(output_dir / "split=train"))
    with pytest.raises(MissingInputError, match="test table is missing"):
        preparation.read_splits(spark, str(output_dir))

    collisions.write.parquet(str(output_dir / "split=test"))
    with pytest.raises(MissingInputError, match="didn't finish"):
        preparation.read_splits(spark, str(output_dir))
