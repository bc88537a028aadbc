"""End-to-end workflow tests from raw lines to the dashboard, including crash recovery."""

import pytest

from signalsieve.plans import preparation, workflow
from signalsieve.queries import train
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.storage import MissingInputError
from signalsieve.sources.tables import get_table_path
from tests import support
from tests.support import SimulatedCrash, stop


def compute_expected_counts(data_dir: str) -> tuple[int, int, int]:
    valid_ids = support.run_sql_definition("stream_csv_ingest", data_dir)[
        "line_id"
    ].to_pylist()
    test_mask = support.hash_ids(valid_ids) % 100 < 20
    return len(support.read(data_dir, "raw_lines")), sum(~test_mask), sum(test_mask)


def assert_each_model_once(results, data_dir: str) -> None:
    assert sorted(row.model for row in results) == sorted(
        spec.name for spec in workflow.MODELS
    )
    assert {row[1:4] for row in results} == {compute_expected_counts(data_dir)}


def test_raw_to_dashboard_evaluates_four_models(spark, small_dir):
    results = train.raw_to_dashboard(spark, small_dir).collect()

    assert_each_model_once(results, small_dir)
    assert all(row.roc_auc > 0.81 - 3 / row.test_rows**0.5 for row in results)


def test_restart_skips_completed_stages_and_logged_models(
    spark, tiny_dir, tmp_path, monkeypatch
):
    pipeline = workflow.Workflow(
        spark, get_table_path(tiny_dir, "raw_lines"), str(tmp_path), True
    )
    run_log = RunLog(spark, str(tmp_path / "run_log"))
    original_record = RunLog.record

    def crash_on_tree_entry(log: RunLog, entry: dict) -> int:
        return (stop if entry["model"] == "DecisionTree_FULL" else original_record)(
            log, entry
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RunLog, "record", crash_on_tree_entry)
        pipeline.run()
    with pytest.raises(workflow.UnfinishedStageError, match="train"):
        pipeline.results()
    entries_before_restart = set(run_log.read().collect())

    assert pipeline.run() == ["train", "export"]
    assert pipeline.run() == []
    new_entries = set(run_log.read().collect()) - entries_before_restart
    assert [entry.model for entry in new_entries] == ["DecisionTree_FULL"]
    assert_each_model_once(pipeline.results().collect(), tiny_dir)


def test_reverting_input_restores_original_results(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(workflow, "MODELS", workflow.MODELS[1:2])
    csv_path = (
        support.write_raw_lines_csv(tiny_dir, tmp_path / "incoming") / "lines.csv"
    )
    pipeline = workflow.Workflow(spark, str(csv_path.parent), str(tmp_path / "work"))
    original, results = csv_path.read_bytes(), []

    for content in (original, original[: len(original) // 2], original):
        csv_path.write_bytes(content)
        pipeline.run()
        results.append(pipeline.results().collect())

    assert results[2] == results[0] and results[1][0].roc_auc != results[0][0].roc_auc


def test_incomplete_or_stale_output_blocks_downstream_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    source_dir = support.write_raw_lines_csv(tiny_dir, tmp_path / "incoming")
    pipeline = workflow.Workflow(spark, str(source_dir), str(tmp_path / "work"))

    def assert_blocked(stage: str, upstream_stage: str) -> None:
        with pytest.raises(
            workflow.UnfinishedStageError, match=f"needs {upstream_stage}"
        ):
            pipeline.run(stage)

    assert_blocked("load", "check")
    for stage in ("check", "load", "prepare"):
        pipeline.run(stage)

    monkeypatch.setattr(preparation, "overwrite", stop)
    with pytest.raises(SimulatedCrash):
        pipeline.run("prepare")
    assert_blocked("train", "prepare")

    (source_dir / "later.csv").write_text("1" + ",0.5" * 18)
    assert_blocked("load", "check")


def test_missing_source_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw input is missing"):
        workflow.Workflow(spark, str(tmp_path / "absent"), str(tmp_path / "work")).run()
