"""Tests that random samples and sketches stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from signalsieve.operators import curves, splitting, uncertainty
from signalsieve.queries import evaluate, ingest, prepare, profile
from signalsieve.schema import FEATURES, ID, LABEL, MEASUREMENT_COLUMNS, RUN_MODEL_KEY
from signalsieve.sources.tables import read_table
from tests import support


def assert_one_fifth_sampled_per_group(rows: pd.DataFrame, sampled_ids) -> None:
    is_sampled = rows[ID].isin(sampled_ids)
    decile = rows[ID].rank() * 10 // (len(rows) + 1)
    for group_key in (
        np.zeros(len(rows)),
        rows[LABEL].fillna(9),
        rows.batch_id,
        decile,
    ):
        counts = is_sampled.groupby(group_key).agg(["size", "sum"])
        assert (
            abs(counts["sum"] - counts["size"] / 5) <= 2.4 * counts["size"] ** 0.5 + 3
        ).all()


def read_scores_by_run(data_dir: str) -> dict[tuple, pd.DataFrame]:
    rows = support.read(data_dir, "predictions")
    rows["score"] = [
        np.nan if probs is None or len(probs) < 2 else probs[1]
        for probs in rows.probability
    ]
    return dict(
        list(
            rows[rows[LABEL].isin([0, 1]) & np.isfinite(rows.score)].groupby(
                list(RUN_MODEL_KEY)
            )
        )
    )


def delong_standard_error(rows: pd.DataFrame) -> float:
    pairwise = support.compare_score_pairs(rows[LABEL], rows.score)
    return (
        sum(
            means.var(ddof=1) / len(means)
            for means in (pairwise.mean(0), pairwise.mean(1))
        )
        ** 0.5
    )


def test_bernoulli_sample_is_uniform_and_preserves_values(spark, data_dir):
    rows = support.read(data_dir, "collisions")
    actual = prepare.bernoulli_sample(spark, data_dir).toPandas().set_index(ID)

    assert actual.index.is_unique
    assert actual.equals(
        rows.set_index(ID).loc[actual.index, ["batch_id", *MEASUREMENT_COLUMNS]]
    )
    assert_one_fifth_sampled_per_group(rows, actual.index)


def test_random_split_depends_on_seed_but_not_partitioning(spark, data_dir):
    rows = support.read(data_dir, "collisions")
    spark_df = read_table(spark, data_dir, "collisions")
    actual = prepare.random_split(spark, data_dir)

    def get_test_ids(split_df) -> set:
        return {row[ID] for row in split_df.where("split = 'test'").collect()}

    assert sorted(row[ID] for row in actual.collect()) == sorted(rows[ID])
    assert_one_fifth_sampled_per_group(rows, get_test_ids(actual))
    assert get_test_ids(
        splitting.split_randomly(spark_df.repartition(5), seed=42)
    ) == get_test_ids(actual)
    assert get_test_ids(splitting.split_randomly(spark_df, seed=43)) != get_test_ids(
        actual
    )


def test_approx_stratified_split_holds_out_one_fifth_per_class(spark, data_dir):
    actual = prepare.stratified_split_approx(spark, data_dir).toPandas()

    assert len(actual) == support.read(data_dir, "collisions")[LABEL].isin([0, 1]).sum()
    assert list(actual.draw) == list(support.hash_ids(actual[ID]))
    for _, rows in actual.groupby(LABEL):
        test_df = rows[rows.split == "test"]
        train_df = rows[rows.split == "train"]
        assert abs(len(test_df) - len(rows) / 5) <= 0.0005 * len(rows) + 2
        assert test_df.draw.max() < train_df.draw.min()


def test_sampled_scaler_matches_statistics_of_finite_sampled_rows(spark, data_dir):
    sample = support.values(prepare.bernoulli_sample(spark, data_dir).toPandas())
    sample = sample[np.isfinite(sample).all(axis=1)]
    actual = prepare.sampled_scaler_fit(spark, data_dir).toPandas().set_index("feature")

    assert set(actual.sample_rows) == {len(sample)}
    assert list(actual["mean"][list(FEATURES)]) == approx(list(sample.mean(axis=0)))
    assert list(actual["std"][list(FEATURES)]) == approx(
        list(sample.std(axis=0, ddof=1))
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    rows = support.read(data_dir, "collisions")
    actual = profile.feature_quantiles_approx(spark, data_dir).collect()

    assert len(actual) == 2 * 18 * 5
    for label, feature, percentile, count, value in actual:
        values = rows[feature][(rows[LABEL] == label) & np.isfinite(rows[feature])]
        assert count == len(values) and (values == value).any()
        assert (values < value).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.001) * count - 1


def test_relayout_distributes_rows_evenly_across_files(spark, small_dir):
    rows = support.read(small_dir, "collisions")
    actual = ingest.parquet_relayout(spark, small_dir).toPandas()

    assert list(actual.file_no) == list(range(1, 65))
    assert actual.row_count.sum() == len(rows) and np.ptp(actual.row_count) <= 1
    assert actual.positive_rows.sum() == (rows[LABEL] == 1).sum()


def assert_close_to_exact_auc(actual, rows: pd.DataFrame) -> None:
    expected = support.metrics(rows[LABEL], rows.score > 0.5, rows.score)
    assert actual.row_count == len(rows)
    assert actual.point_count <= min(2_000, rows.score.nunique())
    assert actual.roc_auc == approx(expected["roc_auc"], abs=0.002)
    assert actual.pr_auc == approx(expected["pr_auc"], abs=0.005)


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    runs = {
        key: rows
        for key, rows in read_scores_by_run(data_dir).items()
        if rows[LABEL].nunique() == 2
    }
    actual = evaluate.curve_areas_approx(spark, data_dir).collect()

    assert sorted(row[:2] for row in actual) == sorted(runs)
    for row in actual:
        assert_close_to_exact_auc(row, runs[row[:2]])


def test_approx_auc_handles_class_imbalance_and_tied_scores(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.02).astype(float)
    scores = np.where(rng.random(len(labels)) < 0.4, 1.0, rng.normal(2 * labels, 1))
    rows = pd.DataFrame(
        {ID: range(len(labels)), "run": 1, LABEL: labels, "score": scores}
    )
    actual = curves.approximate_areas(support.to_spark_df(spark, rows), ["run"]).first()
    assert_close_to_exact_auc(actual, rows)


@pytest.mark.parametrize(
    "stretch", [uncertainty.ROWS_PER_STRETCH, 64], ids=["whole", "stretches"]
)
def test_bootstrap_standard_error_matches_delong(
    spark, small_dir, stretch, monkeypatch
):
    monkeypatch.setattr(uncertainty, "ROWS_PER_STRETCH", stretch)
    runs = read_scores_by_run(small_dir)
    eligible_keys = [
        key for key, rows in runs.items() if 100 <= rows[LABEL].sum() <= len(rows) - 100
    ]
    actual = sorted(evaluate.roc_auc_bootstrap(spark, small_dir).collect())

    assert [row[:2] for row in actual] == sorted(eligible_keys)
    for row in actual:
        rows = runs[row[:2]]
        assert (row.positive_rows, row.negative_rows) == (
            sum(rows[LABEL]),
            sum(1 - rows[LABEL]),
        )
        assert row.roc_auc == approx(support.roc_area(rows[LABEL], rows.score))
        assert row.std_error == approx(delong_standard_error(rows), rel=0.3, abs=1e-6)
    rerun = sorted(evaluate.roc_auc_bootstrap(spark, small_dir).collect())
    assert [row.std_error for row in rerun] == approx(
        [row.std_error for row in actual], rel=1e-12
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (prepare.stratified_split_approx, 0),
        (prepare.sampled_scaler_fit, 18),
        (profile.feature_quantiles_approx, 0),
        (ingest.parquet_relayout, 0),
        (evaluate.curve_areas_approx, 0),
        (evaluate.roc_auc_bootstrap, 0),
    ],
)
def test_approx_queries_handle_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
