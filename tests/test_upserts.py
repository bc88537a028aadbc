"""Test that upserts produce the same table when loads are split, reordered, replayed or retried."""

import pytest
from pyspark.sql import functions as F

from signalsieve.plans.upserts import DeliveredMeasurements, LatestRuns, LatestScores
from signalsieve.sources import merged, storage
from signalsieve.sources.tables import read_table, create_small_dataframe
from tests.support import SimulatedCrash, assert_same_rows, run_sql_definition, stop

SCHEMA = "key int, revision int, text string"


@pytest.fixture(params=[merged.SMALL_TABLE_BYTES, 0], ids=["snapshots", "deltas"])
def either_layout(request, monkeypatch):
    monkeypatch.setattr(merged, "SMALL_TABLE_BYTES", request.param)


@pytest.fixture
def table(spark, tmp_path):
    return merged.open_keyed_table(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], ["revision"]
    )


def test_interrupted_merge_leaves_table_unchanged(
    spark, table, either_layout, monkeypatch
):
    assert table.read().isEmpty()
    table.merge(create_small_dataframe(spark, [(1, 1, "old"), (2, 1, "other")], SCHEMA))
    updates_df = create_small_dataframe(spark, [(1, 2, None), (3, 1, "new")], SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "write_json", stop)
        table.merge(updates_df)
    assert sorted(table.read().collect()) == [(1, 1, "old"), (2, 1, "other")]

    table.merge(updates_df)
    assert sorted(table.read().collect()) == [
        (1, 2, None),
        (2, 1, "other"),
        (3, 1, "new"),
    ]


def test_merge_fails_on_concurrent_write(spark, table, either_layout, monkeypatch):
    other_writer = merged.open_keyed_table(
        spark, table.path, SCHEMA, ["key"], ["revision"]
    )
    updates_df = create_small_dataframe(spark, [(1, 1, "mine")], SCHEMA)
    commit = storage.write_json

    def commit_after_concurrent_merge(*args) -> None:
        monkeypatch.setattr(storage, "write_json", commit)
        other_writer.merge(create_small_dataframe(spark, [(2, 1, "theirs")], SCHEMA))
        commit(*args)

    monkeypatch.setattr(storage, "write_json", commit_after_concurrent_merge)
    with pytest.raises(merged.ConcurrentMergeError):
        table.merge(updates_df)

    table.merge(updates_df)
    assert sorted(table.read().collect()) == [(1, 1, "mine"), (2, 1, "theirs")]


def test_small_loads_do_not_rewrite_a_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(merged, "SMALL_TABLE_BYTES", 0)

    for revision, key_count in enumerate([2_000, 10, 10, 3_000, 10]):
        columns = "int(id) AS key", f"{revision} AS revision", "md5(string(id)) AS text"
        table.merge(spark.range(key_count).selectExpr(*columns))

    version_types = [
        name.rpartition("-")[2] for name in storage.list_names(spark, table.path)
    ]
    assert version_types == ["snapshot", "delta", "delta", "delta", "snapshot"]
    assert len(table.superseded()) == 4
    assert dict(table.read().groupBy("revision").count().collect()) == {3: 2_990, 4: 10}


def test_many_tiny_loads_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(merged, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(merged, "MAX_DELTAS", 2)

    for revision, key_count in enumerate([2_000, 1, 1, 1]):
        columns = "int(id) AS key", f"{revision} AS revision", "md5(string(id)) AS text"
        table.merge(spark.range(key_count).selectExpr(*columns))

    assert len(table.superseded()) == 3
    assert table.read().count() == 2_000


def load_out_of_order(table, df) -> None:
    for bucket in (2, 0, 1, 0):
        table.load(
            f"part-{bucket}",
            df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == bucket),
        )


def test_run_log_upsert_is_order_independent(
    spark, awkward_dir, tmp_path, either_layout
):
    entries = read_table(spark, awkward_dir, "run_log")
    table = LatestRuns(spark, str(tmp_path))

    load_out_of_order(table, entries)

    assert_same_rows(
        table.read().toArrow(), run_sql_definition("run_log_upsert", awkward_dir)
    )
    invalid_df = entries.filter(
        "run_time = 'run_time' OR concat(run_time, mode, model) IS NULL"
    )
    assert_same_rows(table.rejected().drop("load").toArrow(), invalid_df.toArrow())


def test_score_upsert_is_order_independent(spark, awkward_dir, tmp_path, either_layout):
    predictions = read_table(spark, awkward_dir, "predictions")
    table = LatestScores(spark, str(tmp_path))

    load_out_of_order(table, predictions)

    expected = run_sql_definition("latest_scores_upsert", awkward_dir)
    assert_same_rows(table.read().drop("scored_at").toArrow(), expected)
    valid_df = predictions.filter("get(probability, 1) BETWEEN 0 AND 1")
    assert table.rejected().count() == predictions.count() - valid_df.count()


def test_delivery_merge_is_order_independent(
    spark, awkward_dir, tmp_path, either_layout
):
    deliveries = read_table(spark, awkward_dir, "deliveries")
    raw_lines = read_table(spark, awkward_dir, "raw_lines")
    table = DeliveredMeasurements(spark, str(tmp_path))

    for predicate in ("> 7", "< 3", "BETWEEN 2 AND 8"):
        table.load(deliveries.filter(f"delivery_id {predicate}"), raw_lines)
    versions = sorted(tmp_path.iterdir())
    table.load(deliveries, raw_lines)

    assert sorted(tmp_path.iterdir()) == versions
    assert_same_rows(
        table.read().toArrow(), run_sql_definition("delivery_merge", awkward_dir), 0
    )
    completed_df = deliveries.filter("file_name NOT LIKE '%.part'")
    assert_same_rows(table.ledger().toArrow(), completed_df.toArrow())


def test_rejects_path_traversal_in_load_name(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="plain word"):
        LatestRuns(spark, str(tmp_path)).load(
            "x/../..", read_table(spark, awkward_dir, "run_log")
        )
