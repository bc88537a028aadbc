"""End-to-end tests that chain CLI commands into typical workflows."""

import pandas as pd
import pytest
from pytest import approx

from signalsieve import cli
from signalsieve.models.comparison import compare_stored_models
from signalsieve.operators import splitting
from signalsieve.operators.cleaning import filter_valid
from signalsieve.plans.upserts import LatestRuns
from signalsieve.queries import evaluate
from signalsieve.schema import MEASUREMENT_COLUMNS
from signalsieve.sources.tables import read_table
from tests import support


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@name`` expands to a path under ``tmp_path``."""

    def run(command: str, status: int = 0) -> str:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return capsys.readouterr().out

    return run


def test_pipeline_from_csv_to_dashboard_and_published_models(
    spark, call, small_dir, tmp_path
):
    support.write_raw_lines_csv(small_dir, tmp_path / "incoming")

    assert "lines.csv" in call("check @incoming")
    call("load @incoming @table @sample --files 4 --sample-rows 1500")
    call("prepare @table @prepared --files 2")
    call("train @prepared @log --suite logistic-and-tree --models @models")
    call("train @prepared @log --suite light-ensembles --models @models --strict")
    call("train @sample @log --suite logistic-and-tree --sample")
    call("baseline @sample @log")
    call("export @table @log @dashboard")
    call("publish @models @published --prepared @prepared")
    for run_id in (1, 2, 1):
        call(
            f"predict @models @prepared @published/predictions.parquet --run-id {run_id}"
        )

    metrics = pd.read_csv(tmp_path / "dashboard" / "model_metrics.csv")
    assert list(metrics["mode"]) == ["full"] * 4 + ["sample"] * 2 + ["baseline_sample"]

    _, unscaled_test_df = splitting.split_train_test(
        filter_valid(spark.read.parquet(str(tmp_path / "table")))
    )
    published_tables = (
        read_table(spark, str(tmp_path / "published"), name)
        for name in ("linear_models", "tree_nodes")
    )
    actual = (
        compare_stored_models(unscaled_test_df, *published_tables)
        .toPandas()
        .set_index("model")
    )
    runs = (
        evaluate.roc_auc(spark, str(tmp_path / "published"))
        .toPandas()
        .set_index("model")
    )
    assert set(runs.positive_rows + runs.negative_rows) == {unscaled_test_df.count()}
    for entry in metrics[metrics["mode"] == "full"].itertuples():
        assert actual.accuracy[entry.model] == approx(entry.accuracy)
        assert actual.roc_auc[entry.model] == approx(entry.roc_auc)
        assert list(runs.roc_auc[entry.model]) == approx([entry.roc_auc] * 2)


def test_deployed_model_classifies_unlabelled_files(
    call, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli.workflow, "MODELS", cli.workflow.MODELS[1:2])
    (tmp_path / "new.csv").write_text("?" + ",0.5" * 18 + "\ncut")

    assert "row_count" in call(
        f"prepare {tiny_dir}/collisions.parquet @prepared --files 0"
    )
    call("deploy @prepared @log @deployed")

    assert "DecisionTree_FULL" in call("classify @new.csv @deployed @scored")
    assert list(
        pd.read_parquet(tmp_path / "scored" / "verdict=rejected").line_text
    ) == ["cut"]


def test_dashboard_includes_evaluations_and_imported_log(call, tiny_dir, tmp_path):
    (tmp_path / "old.csv").write_text("model,roc_auc,a.note\nfirst,0.5,kept\n")

    call("adopt @old.csv @log")
    call(f"evaluate {tiny_dir}/predictions.parquet @log")
    call(f"export {tiny_dir}/collisions.parquet @log @dashboard --all-columns")

    metrics = pd.read_csv(tmp_path / "dashboard" / "model_metrics.csv")
    assert metrics["a.note"][0] == "kept" and metrics.run_id[1:].notna().all()
    assert "sound_rows" in call(f"review audit {tiny_dir} @audit")


def test_query_stream_and_single_stage_commands(call, awkward_dir, tmp_path):
    assert "working_points" in call("queries")
    assert "unfinished" in call(f"check {awkward_dir} --archived")
    assert "entry_count" in call(f"stream best-runs {awkward_dir} @best")
    call(f"run {awkward_dir}/raw_lines.parquet @work --archived --stage check")
    call(f"query class_distribution {awkward_dir} --output @shares")

    assert (tmp_path / "work" / "receipts" / "check.json").exists()
    assert pd.read_parquet(tmp_path / "shares").fraction.sum() == approx(1)


def test_merge_is_idempotent(spark, call, awkward_dir, tmp_path):
    table = LatestRuns(spark, str(tmp_path / "runs"))
    call(f"merge run_log {awkward_dir} @runs")
    rejected_count = table.rejected().count()

    call(f"merge run_log {awkward_dir} @runs")

    expected = support.run_sql_definition("run_log_upsert", awkward_dir)
    support.assert_same_rows(table.read().toArrow(), expected)
    assert table.rejected().count() == rejected_count
    assert "file_name" in call(f"merge deliveries {awkward_dir} @measurements")


def test_relayout_unload_load_round_trip_is_lossless(
    spark, call, awkward_dir, tmp_path
):
    call(f"relayout {awkward_dir}/collisions.parquet @even --files 3")
    call("unload @even @files")
    call("load @files @table @sample --files 2")

    actual = spark.read.parquet(str(tmp_path / "table")).select(*MEASUREMENT_COLUMNS)
    expected = read_table(spark, awkward_dir, "collisions").select(*MEASUREMENT_COLUMNS)
    support.assert_same_rows(actual.toArrow(), expected.toArrow(), 0)


@pytest.mark.parametrize(
    "command",
    [
        "check @absent",
        "load @absent @table @sample",
        "prepare @absent @prepared",
        "train @absent @log",
        "train @absent @log --sample",
        "baseline @absent @log",
        "export @absent @log @dashboard",
        "run @absent @work",
        "publish @absent @published",
        "predict @absent @prepared @predictions --run-id 1",
        "deploy @absent @log @deployed",
        "classify @absent @deployed @scored",
        "adopt @absent @log",
        "evaluate @absent @log",
        "review blend @absent @blend",
        "merge run_log @absent @runs",
        "relayout @absent @even",
        "unload @absent @files",
        "stream csv-files @absent @job",
        "query roc_auc @absent",
    ],
)
def test_missing_input_logs_error_and_writes_no_output(call, command, tmp_path, caplog):
    call(command, status=1)

    assert f"is missing: nothing at {tmp_path}/absent" in caplog.text
    assert not list(tmp_path.iterdir())
