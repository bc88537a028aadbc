"""Tests for the dashboard reports, parsed with a standard CSV reader."""

import csv

import pytest
from pyspark.errors import SparkRuntimeException

from signalsieve.plans import dashboard
from signalsieve.schema import FEATURES, LOG_KEY
from signalsieve.sources.csv import read_report, write_report
from signalsieve.sources.tables import (
    read_table,
    create_small_dataframe,
    get_table_path,
)
from tests import support


@pytest.fixture
def export(spark, awkward_dir, tmp_path):
    def run(log_path: str) -> dict[str, list[dict]]:
        output_dir = tmp_path / "dashboard"
        dashboard.export_reports(
            read_table(spark, awkward_dir, "collisions"), log_path, str(output_dir)
        )
        return {
            file.stem: list(
                csv.DictReader(file.read_text("utf-8").splitlines(keepends=True))
            )
            for file in output_dir.glob("*.csv")
        }

    return run


@pytest.mark.parametrize("in_one_part", [True, False])
def test_each_report_is_single_sorted_file_with_header(
    export, awkward_dir, configure, in_one_part
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", in_one_part)
    reports = export(get_table_path(awkward_dir, "run_log"))

    labels = ["", "0.0", "0.5", "1.0", "2.0", "Infinity", "NaN"]
    assert [row["label"] for row in reports["data_quality"]] == labels
    assert [row["feature"] for row in reports["feature_summary_overall"]] == list(
        FEATURES
    )
    by_class = [
        (row["label"], row["feature"]) for row in reports["feature_summary_by_class"]
    ]
    assert by_class == [(label, feature) for label in labels for feature in FEATURES]

    entries = support.read(awkward_dir, "run_log").sort_values("entry_id").fillna("")
    keys = [[row[name] for name in LOG_KEY] for row in reports["model_metrics"]]
    assert keys == entries[list(LOG_KEY)].to_numpy().tolist()


def test_missing_run_log_skips_only_metrics_report(export, tmp_path, caplog):
    reports = export(str(tmp_path / "absent"))

    assert sorted(reports) == [
        "data_quality",
        "feature_summary_by_class",
        "feature_summary_overall",
    ]
    assert "There is no run log" in caplog.text


def test_csv_log_with_mllib_headers_overwrites_existing_report(
    export, awkward_dir, tmp_path
):
    # Synthetic log with an unparseable number and some missing columns.
    log_path = tmp_path / "results.csv"
    log_path.write_text("model,weightedRecall,roc_auc\nfirst,0.75,n/a\nsecond,,0.5\n")
    export(get_table_path(awkward_dir, "run_log"))

    rows = export(str(log_path))["model_metrics"]

    columns = ("entry_id", "model", "weighted_recall", "roc_auc", "f1")
    assert [[row[name] for name in columns] for row in rows] == [
        ["1", "first", "0.75", "", ""],
        ["2", "second", "", "0.5", ""],
    ]


def test_report_preserves_special_characters_and_survives_failed_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "sheet.csv")
    schema = "id bigint, text string"
    rows = list(
        enumerate([None, "", " ", '""', "a\r\nb", "c\r", "\\", "#d, e", "null"])
    )
    write_report(create_small_dataframe(spark, rows, schema), path, ["id"])
    failing_df = spark.range(9).selectExpr("id", "string(assert_true(id < 8)) AS text")

    with pytest.raises(SparkRuntimeException):
        write_report(failing_df, path, ["id"])

    assert read_report(spark, path, schema).collect() == rows
    assert {file.name for file in tmp_path.iterdir()} <= {"sheet.csv", ".sheet.csv.crc"}


def test_report_overwrite_does_not_affect_open_reader(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    write_report(spark.range(3), str(path), ["id"])

    with path.open() as reader:
        write_report(spark.range(1), str(path), ["id"])
        assert reader.read() == "id\n0\n1\n2\n"
    assert read_report(spark, str(path), "id bigint").collect() == [(0,)]
