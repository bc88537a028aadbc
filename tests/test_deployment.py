"""Tests that the deployed model scores raw lines consistently with its test set evaluation."""

import numpy as np
from pytest import approx

from signalsieve.models.catalog import LOGISTIC, TREE
from signalsieve.plans import deployment, preparation
from signalsieve.queries import train
from signalsieve.schema import LABEL
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.tables import read_table, create_small_dataframe
from tests import support


def test_saved_best_model_and_scaler_reproduce_test_auc(spark, tiny_dir, tmp_path):
    prepared_dir = str(tmp_path / "prepared")
    model_dir = str(tmp_path / "deployed")
    preparation.prepare(
        read_table(spark, tiny_dir, "collisions"), prepared_dir, files=1
    )
    run_log = RunLog(spark, str(tmp_path / "log"))
    deployment.deploy_best(
        [TREE.variant("a", maxDepth=1), LOGISTIC], prepared_dir, run_log, model_dir
    )
    _, test_df = support.read_train_test_split(tiny_dir)
    valid = [
        ",".join(["?", *map(repr, values)])
        for values in support.values(test_df).tolist()
    ]
    # Synthetic invalid lines: blank, too many fields, and a missing, NaN or non-numeric feature.
    invalid = [
        "",
        valid[0] + ",1",
        "1," + ",0" * 17,
        "1,NaN" + ",0" * 17,
        "1,x" + ",0" * 17,
    ]
    lines_df = create_small_dataframe(
        spark, enumerate(valid + invalid), "line_id bigint, line_text string"
    )

    deployed = deployment.load(spark, model_dir)
    result = deployment.classify_lines(
        lines_df, deployed, str(tmp_path / "scored"), ["line_id"]
    )

    scored_df = result.scored.orderBy("line_id").toPandas()
    assert set(scored_df.model) == {LOGISTIC.name} and run_log.read().count() == 2
    assert support.roc_area(test_df[LABEL], scored_df.probability) == approx(
        deployed.test_roc_auc
    )
    assert list(scored_df.prediction) == list(scored_df.probability > 0.5)
    reasons = ["wrong_width"] * 2 + ["bad_feature"] * 3
    assert [row[1:] for row in sorted(result.set_aside.collect())] == list(
        zip(invalid, reasons)
    )


def test_deploy_best_model_classifies_raw_lines(spark, small_dir):
    labelled_df = support.run_sql_definition("stream_csv_ingest", small_dir).to_pandas()

    actual = train.deploy_best_model(spark, small_dir).toPandas()

    columns = [
        "line_id",
        "delivery_id",
        "model",
        "test_roc_auc",
        "probability",
        "prediction",
    ]
    assert list(actual.columns) == columns and actual.line_id.is_unique
    matched_df = actual.set_index("line_id").loc[labelled_df.line_id]
    assert len(actual) > len(matched_df)
    assert support.roc_area(
        labelled_df[LABEL], matched_df.probability
    ) > 0.81 - 3 / np.sqrt(len(matched_df))
