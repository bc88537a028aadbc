"""Tests for large or skewed data: size-limit fallbacks and distribution of work across tasks."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from signalsieve.models import linear, training, trees
from signalsieve.operators import confusion, curves, joins, lines, sampling, wide_curves
from signalsieve.queries.catalog import all_queries
from signalsieve.schema import ID, LABEL
from signalsieve.sources import scratch, tables
from tests import support

QUERIES = all_queries()
CURVE_COLUMNS = [
    "score",
    "positives",
    "negatives",
    "positives_before",
    "negatives_before",
]


@pytest.fixture
def as_if_large(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="module")
def hot_run() -> pd.DataFrame:
    """Return a single skewed run in which a third of the rows have the same score."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 30_000).astype(float)
    scores = np.where(rng.random(len(labels)) < 1 / 3, 0.5, rng.lognormal(labels, 3))
    return pd.DataFrame({"run": 1, LABEL: labels, "score": scores})


def max_partition_fraction(df) -> float:
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    return max(sizes) / sum(sizes)


def assert_curve_matches(curve_df, scores_pdf: pd.DataFrame) -> None:
    counts = pd.crosstab(scores_pdf.score, scores_pdf[LABEL]).sort_index(
        ascending=False
    )[[1.0, 0.0]]
    expected = np.column_stack([counts.index, counts, counts.cumsum() - counts])
    assert np.array_equal(
        curve_df.toPandas()[CURVE_COLUMNS].sort_values("score", ascending=False),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "module", "limit"),
    [
        ("score_linear_models", linear, "MAX_FETCHED_MODELS"),
        ("feature_ablation", linear, "MAX_FETCHED_MODELS"),
        ("stream_scoring", linear, "MAX_FETCHED_MODELS"),
        ("stored_model_evaluation", linear, "MAX_FETCHED_MODELS"),
        ("score_tree_models", trees, "MAX_FETCHED_NODES"),
        ("tree_leaf_profile", trees, "MAX_FETCHED_NODES"),
        ("delivery_merge", joins, "BROADCAST_BYTES"),
        ("raw_file_check", joins, "BROADCAST_BYTES"),
        ("metrics_by_batch", joins, "BROADCAST_BYTES"),
        ("model_blend", joins, "BROADCAST_BYTES"),
    ],
)
def test_results_are_unchanged_when_size_limit_is_exceeded(
    spark, awkward_dir, as_if_large, monkeypatch, name, module, limit
):
    monkeypatch.setattr(module, limit, 1)

    result_df = QUERIES[name](spark, awkward_dir)

    support.assert_same_rows(
        result_df.toArrow(), support.run_sql_definition(name, awkward_dir)
    )
    # Only a curve's cut points may still be broadcast; there are few at any input size.
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput .*", support.get_query_plan(result_df)
    )
    assert all("_cuts" in broadcast for broadcast in broadcasts)


@pytest.mark.parametrize(("files", "partitions"), [(1, 1), (3, 3), (0, 7)])
def test_repartition_respects_file_count_for_large_tables(
    spark, configure, files, partitions
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(10**12, numPartitions=7).toDF(ID)

    assert tables.repartition_by_id(df, files).rdd.getNumPartitions() == partitions


def test_training_partition_count_scales_with_row_count():
    counts = [
        training.partition_count(num_rows)
        for num_rows in (0, 160_000, 16_000_000, 10**10)
    ]
    assert counts == [1, 8, 64, 40_000]


def get_full_query_plan(spark, name: str, module, data_dir: str, monkeypatch) -> str:
    """Return a query's plan along with the plans of the DataFrames that ``module`` materializes."""
    plans = []

    def materialize_spy(df, purpose: str):
        plans.append(support.get_query_plan(df))
        return scratch.materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(support.get_query_plan(QUERIES[name](spark, data_dir)))
    return "\n".join(plans)


def test_raw_file_check_avoids_sort_aggregate(spark, tiny_dir, monkeypatch):
    plans = get_full_query_plan(spark, "raw_file_check", lines, tiny_dir, monkeypatch)
    assert "HashAggregate" in plans and "SortAggregate" not in plans


def test_metrics_by_batch_scans_predictions_once(spark, tiny_dir, monkeypatch):
    plans = get_full_query_plan(
        spark, "metrics_by_batch", confusion, tiny_dir, monkeypatch
    )
    assert plans.count("predictions.parquet") == 1


def test_class_curve_balances_skewed_run_across_partitions(spark, as_if_large, hot_run):
    curve_df = curves.compute_class_curve(support.to_spark_df(spark, hot_run), ["run"])

    assert_curve_matches(curve_df, hot_run)
    assert max_partition_fraction(curve_df) < 0.3


def test_wide_curves_merge_partial_counts_across_slices(
    spark, as_if_large, hot_run, configure, monkeypatch
):
    monkeypatch.setattr(wide_curves, "ROWS_PER_DRAW", 16)
    monkeypatch.setattr(wide_curves, "BATCHES_PER_TALLY", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)

    curve_df = wide_curves.compute_wide_curves(
        support.to_spark_df(spark, hot_run).drop("run"), "name"
    )

    assert_curve_matches(curve_df, hot_run)
    assert max_partition_fraction(curve_df) < 0.3


@pytest.mark.parametrize("rows_per_draw", [16, 1 << 40])
def test_wide_curves_score_only_on_executors_with_or_without_sample(
    spark, hot_run, monkeypatch, rows_per_draw
):
    monkeypatch.setattr(wide_curves, "ROWS_PER_DRAW", rows_per_draw)

    def scorer(batch):
        if TaskContext.get() is None:
            raise RuntimeError("Scored outside a task")
        return wide_curves.own_columns(batch)

    curve_df = wide_curves.compute_wide_curves(
        support.to_spark_df(spark, hot_run).drop("run"), "name", scorer
    )

    assert_curve_matches(curve_df, hot_run)


@pytest.mark.parametrize(
    "name",
    [
        "best_single_cuts",
        "feature_separation",
        "split_balance",
        "stored_model_evaluation",
    ],
)
def test_results_are_unchanged_with_many_slices(spark, awkward_dir, monkeypatch, name):
    # This makes a tied minimum value a cut point, which leaves the slice below it empty.
    monkeypatch.setattr(wide_curves, "ROWS_PER_DRAW", 2)

    actual = QUERIES[name](spark, awkward_dir).toArrow()

    support.assert_same_rows(actual, support.run_sql_definition(name, awkward_dir))


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    skewed_df = spark.range(9_000).selectExpr("id", "if(id % 3 > 0, 0, id) AS key")
    lookup_df = spark.range(9_000).selectExpr("id AS key", "-id AS found")
    assert "Broadcast" in support.get_query_plan(
        joins.join_lookup(skewed_df, lookup_df, ["key"], "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)

    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], "id")

    assert "Broadcast" not in support.get_query_plan(joined_df)
    assert joined_df.where("found = -key").count() == joined_df.count() == 9_000
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("size", [0, 1, 137, 5_000])
@pytest.mark.parametrize("order", [sampling.source_order, sampling.shuffled_order])
def test_histogram_refinement_selects_first_rows(
    spark, awkward_dir, monkeypatch, order, size
):
    monkeypatch.setattr(sampling, "HISTOGRAM_BITS", 3)
    ids_df = tables.read_table(spark, awkward_dir, "collisions").select(ID)
    sort_key = (
        F.col(ID) if order is sampling.source_order else F.md5(F.col(ID).cast("string"))
    )
    expected = [row[ID] for row in ids_df.orderBy(sort_key).take(size)]

    selected_df = sampling.take_first_rows(ids_df, order(), size)
    numbered_df = sampling.take_numbered_rows(ids_df, order(), size)

    assert sorted(row[ID] for row in selected_df.collect()) == sorted(expected)
    assert dict(numbered_df.collect()) == {
        row_id: rank for rank, row_id in enumerate(expected, start=1)
    }
    assert "Exchange" not in support.get_query_plan(selected_df)


def test_take_first_rows_breaks_ties_at_cutoff(spark):
    order = sampling.SortOrder(F.expr("id div 10"), (-F.col("id"),))
    selected_df = sampling.take_first_rows(spark.range(100), order, 13)
    assert sorted(row.id for row in selected_df.collect()) == [*range(10), 17, 18, 19]


@pytest.mark.parametrize(
    "name",
    [
        "assemble_vectors",
        "bernoulli_sample",
        "features_long",
        "random_split",
        "run_log_audit",
        "scale_unit_std",
        "score_linear_models",
        "score_tree_models",
        "stratified_split",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in support.get_query_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("class_distribution", {LABEL}),
        ("stratified_split", {ID, LABEL}),
        ("confusion_matrix", {"run_id", "model", LABEL, "prediction"}),
        ("pr_areas", {"run_id", "model", LABEL, "probability"}),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, name, columns):
    schemas = re.findall(
        "ReadSchema: (.*)", support.get_query_plan(QUERIES[name](spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_top_candidates_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in support.get_query_plan(
        QUERIES["top_candidates"](spark, tiny_dir)
    )


def test_materialize_writes_to_shared_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(scratch.SHARED_FOLDER_SETTING, str(tmp_path))

    materialized_df = scratch.materialize(spark.range(10), "numbers")

    assert materialized_df.count() == 10
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_its_own_intermediate_tables(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    existing_df = scratch.materialize(spark.range(10), "earlier")

    result_df = scratch.materialize_and_clean_up(
        lambda: scratch.materialize(existing_df, "step"), "result"
    )

    assert result_df.count() == existing_df.count() == 10
    remaining = sorted(
        folder.name.partition("-")[0] for folder in tmp_path.glob("signalsieve/*")
    )
    assert remaining == ["earlier", "result"]


def test_shared_folder_is_required_on_a_cluster(spark, configure, monkeypatch):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(scratch.SHARED_FOLDER_SETTING, "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_folder(spark, "numbers")
