"""Tests for metrics against reference values and at very large row counts."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pytest import approx

from signalsieve.functions.numbers import fraction_sort_key
from signalsieve.operators import confusion, curves, summaries
from signalsieve.sources.tables import create_small_dataframe

# Confusion counts (tn, fp, fn, tp) of models evaluated on real collisions, with the accuracy,
# weighted precision and weighted F1 reported by MLlib's evaluators, to six decimal places.
KNOWN_RUNS = [
    ((19_316, 2_277, 6_425, 11_972), (0.782396, 0.791710, 0.778106)),
    ((18_373, 3_220, 5_687, 12_710), (0.777269, 0.779381, 0.775284)),
    ((18_902, 2_691, 5_696, 12_701), (0.790273, 0.794536, 0.787769)),
    ((18_817, 2_776, 5_501, 12_896), (0.793023, 0.796368, 0.790888)),
    ((484_084, 59_153, 158_434, 298_666), (0.782486, 0.790552, 0.778343)),
    ((462_135, 81_102, 140_509, 316_591), (0.778464, 0.780199, 0.776508)),
    ((472_194, 71_043, 147_815, 309_285), (0.781216, 0.785177, 0.778407)),
    ((471_716, 71_521, 143_851, 313_249), (0.784701, 0.788157, 0.782171)),
]


@pytest.mark.parametrize("copies", [1, 10**7])
@pytest.mark.parametrize(("counts", "expected"), KNOWN_RUNS)
def test_class_metrics_match_known_runs(spark, counts, expected, copies):
    row = [count * copies for count in counts]
    counts_df = create_small_dataframe(
        spark, [row], "tn bigint, fp bigint, fn bigint, tp bigint"
    )

    metrics = confusion.class_metrics(counts_df, []).first()

    actual = metrics.accuracy, metrics.weighted_precision, metrics.f1_weighted
    assert actual == approx(expected, abs=5e-7)
    assert metrics.weighted_recall == approx(metrics.accuracy)


def test_binary_f1_matches_known_baseline_run(spark):
    counts = [(19_197, 2_489, 5_873, 12_441)]
    counts_df = create_small_dataframe(
        spark, counts, "tn bigint, fp bigint, fn bigint, tp bigint"
    )

    metrics = confusion.class_metrics(counts_df, []).first()

    actual = metrics.accuracy, metrics.weighted_precision, metrics.f1_binary
    assert actual == approx((0.790950, 0.796665, 0.748466), abs=5e-7)


def test_merged_class_summaries_match_known_overall_statistics(spark):
    # Per-class count, mean and standard deviation of three features over 5M real collisions.
    class_stats = [
        ("f1", 2_712_173, 0.7557622429662174, 0.44084806211875727),
        ("f1", 2_287_827, 1.2902331053361076, 0.8044479377187366),
        ("f2", 2_712_173, 0.0003239693705906126, 1.106406987616717),
        ("f2", 2_287_827, -0.0003361407847987877, 0.8648082936135474),
        ("f3", 2_712_173, 0.0003748175403255728, 1.0018888339747305),
        ("f3", 2_287_827, -0.0005534959077776065, 1.0014098627052255),
    ]
    # Mean and standard deviation computed directly over both classes.
    expected = {
        "f1": (1.000317616894841, 0.6873340716049581),
        "f2": (2.1925803295799505e-05, 1.0031071733700565),
        "f3": (-4.994657388113769e-05, 1.0016697083246229),
    }
    schema = "feature string, value_count bigint, mean double, std double"
    df = create_small_dataframe(spark, class_stats, schema)

    merged = summaries.merge_summaries(
        df.selectExpr("*", "-9D AS min", "99D AS max")
    ).collect()

    assert len(merged) == 3
    for row in merged:
        assert (row.mean, row.std) == approx(expected[row.feature], abs=1e-13)


def test_auc_metrics_do_not_overflow_at_a_trillion_rows(spark):
    unit = 10**11
    curve_df = create_small_dataframe(
        spark,
        [(4 * unit, unit, 0, 0), (unit, 4 * unit, 4 * unit, unit)],
        "positives bigint, negatives bigint, positives_before bigint, negatives_before bigint",
    )

    areas = curve_df.agg(
        curves.roc_area(), curves.pr_area(), curves.average_precision()
    ).first()

    assert tuple(areas) == approx((0.8, 0.77, 0.74))


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    fractions = [(10**12 + i, 10**12 + i + 1) for i in (2, 0, 3, 1)] + [(0, 1), (1, 1)]
    df = create_small_dataframe(spark, fractions, "above bigint, below bigint")

    sorted_rows = df.orderBy(
        fraction_sort_key(F.col("above"), F.col("below"))
    ).collect()

    assert sorted_rows == sorted(fractions, key=lambda pair: Fraction(*pair))


def test_merge_summaries_is_numerically_stable_for_large_values(spark):
    def summarize_range(first: float, count: int) -> tuple:
        last = first + count - 1
        return (
            "f1",
            count,
            (first + last) / 2,
            (count * (count + 1) / 12) ** 0.5,
            first,
            last,
        )

    partial_summaries_df = create_small_dataframe(
        spark,
        (summarize_range(1e9 + start, 100) for start in range(0, 1_000, 100)),
        "feature string, value_count bigint, mean double, std double, min double, max double",
    )

    merged = summaries.merge_summaries(partial_summaries_df).first()

    assert merged[1:] == approx(summarize_range(1e9, 1_000)[1:], rel=1e-12)
