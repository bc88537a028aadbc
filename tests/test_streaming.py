"""Tests that streaming jobs match batch results regardless of arrival order and restarts."""

import gzip
import random
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from signalsieve.operators.cleaning import filter_scorable
from signalsieve.plans import dashboard, loading
from signalsieve.schema import ID, LABEL
from signalsieve.sources.tables import read_table
from signalsieve.streaming import monitors, online, outcomes, routing
from signalsieve.streaming.jobs import StreamingJob
from tests import support

NUM_MICRO_BATCHES = 3


def write_micro_batch(
    source_dir: str, input_dir: Path, table_name: str, batch_id: int
) -> None:
    """Write one micro-batch of a shuffled table to the streaming job's input directory."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    indices = random.Random(table_name).sample(range(len(table)), len(table))
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(indices[batch_id::NUM_MICRO_BATCHES]),
        table_dir / f"{batch_id}.parquet",
    )


def delete_last_commit(job: StreamingJob) -> None:
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restarts(
    spark, job_class, source_dir: str, tmp_path: Path
) -> StreamingJob:
    """Restart the job for each micro-batch and force a replay of the second one."""
    input_dir = tmp_path / "inbox"
    for batch_id in range(NUM_MICRO_BATCHES):
        job = job_class(spark, str(tmp_path / "job"))
        for table_name in job.STREAMS:
            write_micro_batch(source_dir, input_dir, table_name, batch_id)
        shutil.copyfile(
            f"{source_dir}/linear_models.parquet", input_dir / "linear_models.parquet"
        )
        job.run_on(str(input_dir))
        if batch_id == 1:
            delete_last_commit(job)
    return job


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 3)


def test_outcome_counts_handle_sparse_ids_without_python_udfs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = pq.read_table(f"{awkward_dir}/predictions.parquet")
    sparse_id_table = table.drop_columns(ID).append_column(
        ID, pc.multiply(table[ID], 65_537)
    )
    pq.write_table(sparse_id_table, tmp_path / "predictions.parquet")
    monkeypatch.setattr("pyspark.sql.udf._wrap_function", support.stop)

    actual = outcomes.LiveOutcomeCounts(spark, str(tmp_path / "job")).run_on(
        str(tmp_path)
    )

    expected = support.run_sql_definition("stream_model_metrics", awkward_dir)
    support.assert_same_rows(actual.toArrow(), expected)


def test_stream_and_batch_write_the_same_summary_report(spark, tiny_dir, tmp_path):
    stream_dir = str(tmp_path / "stream")
    batch_dir = str(tmp_path / "batch")
    labeled_df = read_table(spark, tiny_dir, "collisions").where("label IN (0, 1)")

    monitors.LiveFeatureSummary(spark, stream_dir).run_on(tiny_dir)
    dashboard.export_reports(labeled_df, str(tmp_path / "no-log"), batch_dir)

    report = dashboard.SUMMARY_BY_CLASS
    headers = {
        Path(report.path(folder)).read_text().splitlines()[0]
        for folder in (stream_dir, batch_dir)
    }
    assert headers == {"label,feature,mean,std"}
    support.assert_same_rows(
        *(report.read(spark, folder).toArrow() for folder in (stream_dir, batch_dir))
    )


def test_stream_and_batch_read_the_same_lines_from_nested_folders(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "2024" / "03").mkdir(parents=True)
    for i, name in enumerate(["a.csv", "2024/b.csv", "2024/03/c.csv"]):
        (input_dir / name).write_text(f"1,{i}" + ",0.25" * 17)

    ingested_df = routing.FileIngest(spark, str(tmp_path / "job")).run_on(
        str(input_dir)
    )

    assert (
        ingested_df.count()
        == loading.read_completed_files(spark, str(input_dir)).count()
        == 3
    )


def test_each_line_is_parsed_or_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    job = run_with_restarts(spark, routing.LineIngest, awkward_dir, tmp_path)

    expected = support.run_sql_definition("stream_csv_ingest", awkward_dir)
    support.assert_same_rows(job.result().toArrow(), expected, 0)
    expected = support.run_sql_definition("ingest_quarantine", awkward_dir)
    support.assert_same_rows(job.quarantine().drop("line_text").toArrow(), expected)


def test_each_collision_is_scored_or_marked_unscorable_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = run_with_restarts(spark, routing.SignalSelection, awkward_dir, tmp_path)

    expected = support.run_sql_definition("stream_scoring", awkward_dir)
    support.assert_same_rows(job.result().toArrow(), expected)
    collisions = read_table(spark, awkward_dir, "collisions")
    assert (
        job.unscorable().count()
        == collisions.count() - filter_scorable(collisions).count()
    )


def test_online_model_trains_on_each_micro_batch_exactly_once(
    spark, small_dir, tmp_path
):
    train_pdf, test_pdf = support.read_train_test_split(small_dir)

    actual = (
        run_with_restarts(spark, online.OnlineLogistic, small_dir, tmp_path)
        .result()
        .toPandas()
    )

    margins = (
        actual.coefficient[0]
        + support.values(test_pdf) @ actual.coefficient[1:].to_numpy()
    )
    reference_loss = support.ReferenceLogisticRegression(
        train_pdf, penalty=1e-9
    ).log_loss(test_pdf)
    assert set(actual.train_rows) == {len(train_pdf)}
    assert len(list(tmp_path.glob("job/models/*.json"))) == NUM_MICRO_BATCHES
    assert support.mean_log_loss(test_pdf[LABEL], margins) == approx(
        reference_loss, abs=0.002
    )


def test_files_are_ingested_only_after_download_completes(spark, tmp_path):
    # Synthetic input: one valid line and one malformed line.
    content = ("1" + ",0.25" * 18 + "\njunk\n").encode()
    input_dir = tmp_path / "inbox"
    job = routing.FileIngest(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    (input_dir / "a.csv.gz").write_bytes(gzip.compress(content))
    (input_dir / "b.csv.part").write_bytes(content)
    assert job.run_on(str(input_dir)).count() == 1

    (input_dir / "b.csv.part").rename(input_dir / "b.csv")

    assert job.run_on(str(input_dir)).count() == 2
    assert [row.line_text for row in job.quarantine().collect()] == ["junk", "junk"]
