"""Tests for the run log shared by all trainers and reports, using synthetic entries."""

import pandas as pd
import pytest

from signalsieve.plans import reviews, workflow
from signalsieve.queries import runs, streams, train
from signalsieve.schema import LOG_NUMERIC_COLUMNS
from signalsieve.sources.run_log import DETAIL_COLUMNS, RunLog
from signalsieve.sources.tables import read_table, create_small_dataframe
from tests import support


def make_log_entry(model: str, roc_auc: float = 0.75) -> dict:
    return {
        **dict.fromkeys(DETAIL_COLUMNS, 1),
        **dict.fromkeys(LOG_NUMERIC_COLUMNS, 1 / 3),
        **dict(run_key=model, run_time="2024-03-01T08:00:00", mode="full", model=model),
        "roc_auc": roc_auc,
    }


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "run_log.parquet"))


def test_concurrent_writes_are_preserved_and_deduplicated_in_reports(
    spark, log, tmp_path, monkeypatch
):
    other_log = RunLog(spark, log.path)
    original_write = log._write

    def write_after_other_writer(entries) -> None:
        other_log.record(make_log_entry("theirs", 1.5))
        other_log.record(make_log_entry("both"))
        original_write(entries)

    monkeypatch.setattr(log, "_write", write_after_other_writer)
    ids = {model: log.record(make_log_entry(model)) for model in ("both", "mine")}

    data_dir = str(tmp_path)
    coerced = runs.run_log_coerce(spark, data_dir).collect()
    assert sorted((row.model, row.f1) for row in coerced) == [
        (m, 1 / 3) for m in (*ids, "theirs")
    ]
    assert [row[1:] for row in runs.run_log_audit(spark, data_dir).collect()] == [
        ("roc_auc", "out_of_range")
    ]
    assert runs.run_log_upsert(spark, data_dir).count() == 3
    leaderboard_df = runs.model_leaderboard(spark, data_dir)
    assert dict(leaderboard_df.select("model", "best_entry_id").collect()) == ids
    best_runs_df = streams.stream_best_runs(spark, data_dir).select(
        "model", "entry_id", "entry_count"
    )
    assert sorted(best_runs_df.collect()) == [
        (model, entry_id, 1) for model, entry_id in ids.items()
    ]


def test_record_appends_after_history_without_rewriting_files(spark, log, tmp_path):
    schema = "entry_id bigint, accuracy string, f1_binary string"
    history_df = create_small_dataframe(spark, [(2**62, " n/a", "0.5")], schema)
    log.adopt(history_df)
    original_contents = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}

    log.adopt(history_df)
    entry_id = log.record(make_log_entry("new"))

    assert log.record(make_log_entry("new")) == entry_id > 2**62
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert spark.read.parquet(log.path, recursiveFileLookup=True).count() == 2
    oldest_entry = log.entries().orderBy("entry_id").first()
    assert (oldest_entry.accuracy, oldest_entry.f1_binary) == (" n/a", 0.5)


def test_log_evaluations_is_idempotent(spark, log, tiny_dir):
    predictions = read_table(spark, tiny_dir, "predictions")

    reviews.log_evaluations(predictions, log)
    reviews.log_evaluations(predictions.repartition(3), log)

    assert (
        log.entries().count()
        == predictions.select("run_id", "model").distinct().count()
    )


def test_dashboard_export_includes_existing_entries_and_evaluations(spark, awkward_dir):
    def run_reference_sql(name: str) -> pd.DataFrame:
        return (
            support.run_sql_definition(name, awkward_dir)
            .to_pandas()
            .set_index(["run_id", "model"])
        )

    actual = runs.predictions_to_dashboard(spark, awkward_dir)

    assert actual.columns[11:] == ["run_id", "f1_binary", "average_precision"]
    old = actual.where("entry_id IS NOT NULL").select(actual.columns[:11]).toArrow()
    support.assert_same_rows(
        old, support.run_sql_definition("run_log_coerce", awkward_dir), 0
    )
    new = (
        actual.where("entry_id IS NULL")
        .toPandas()
        .set_index(["run_id", "model"])
        .sort_index()
    )
    expected = pd.concat(
        map(run_reference_sql, ["classification_metrics", "roc_auc", "pr_areas"]),
        axis=1,
    )
    expected = expected.rename(columns={"f1_weighted": "f1"}).sort_index()
    pd.testing.assert_frame_equal(new[new.columns[4:]], expected[new.columns[4:]])
    assert set(zip(new.run_time, new["mode"])) == {
        ("1960-01-01T00:00:00", "evaluation")
    }


def test_trainers_append_to_existing_log(spark, tiny_dir):
    def run_reference_sql(name: str) -> pd.DataFrame:
        return support.run_sql_definition(name, tiny_dir).to_pandas()

    actual = train.shared_run_log(spark, tiny_dir).toPandas()

    old = actual[actual.entry_id.notna()].set_index("entry_id")
    new = actual[actual.entry_id.isna()]
    assert sorted(old.index) == sorted(support.read(tiny_dir, "run_log").entry_id)
    problem_counts = old.problem_count[old.problem_count > 0].to_dict()
    assert (
        problem_counts
        == run_reference_sql("run_log_audit").entry_id.value_counts().to_dict()
    )
    assert set(old.index[old.is_best]) == set(
        run_reference_sql("model_leaderboard").best_entry_id
    )
    assert sorted(new.model) == sorted(spec.name for spec in workflow.MODELS)
    assert (
        new.is_best.all() and not new.problem_count.any() and (new.roc_auc > 0.6).all()
    )


def test_column_with_special_characters_in_name_keeps_original_type(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    col_name = "cost.in `cores`"

    log.adopt(spark.sql("SELECT 1L, 'many'").toDF("entry_id", col_name))
    log.adopt(spark.sql("SELECT 2L, 64").toDF("entry_id", col_name))

    assert {row.entry_id: row[col_name] for row in log.read().collect()} == {
        1: "many",
        2: "64",
    }
