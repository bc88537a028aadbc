"""Bootstrap standard errors for ROC AUC."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.operators.curves import compute_class_curve

ROWS_PER_STRETCH = 1 << 18
OBSERVED_RESAMPLE = 0

register_pickle_by_value(__name__)


def _resample_segment(
    key: tuple, segment: pa.Table, num_resamples: int, seed: int
) -> dict:
    """Return class counts and concordant pair counts per resample for one curve segment."""
    segment = segment.sort_by([("score", "descending")])
    counts = np.array(
        [np.asarray(segment["positives"]), np.asarray(segment["negatives"])]
    )

    # Adjacent scores of a single class form no positive-negative pairs, so sample them together.
    class_sign = np.sign(counts[0]) - np.sign(counts[1])
    block_starts = np.flatnonzero(
        (class_sign == 0) | (np.diff(class_sign, prepend=0) != 0)
    )
    counts = np.add.reduceat(counts, block_starts, axis=1)

    seed_bytes = repr((seed, *(value.as_py() for value in key))).encode()
    rng = np.random.default_rng(
        int.from_bytes(hashlib.sha256(seed_bytes).digest(), "big")
    )
    stats = np.empty((num_resamples + 1, 3))
    for resample in range(num_resamples + 1):
        positives, negatives = (
            counts if resample == OBSERVED_RESAMPLE else rng.poisson(counts)
        )
        concordant_pairs = negatives @ (np.cumsum(positives) - positives / 2)
        stats[resample] = positives.sum(), negatives.sum(), concordant_pairs
    return {
        "resample": np.arange(num_resamples + 1),
        **dict(zip(("positives", "negatives", "pairs"), stats.T)),
    }


def bootstrap_roc_areas(
    scored_df: DataFrame,
    group_columns: Sequence[str],
    seed: int,
    num_resamples: int = 200,
    min_class_rows: int = 100,
) -> DataFrame:
    """Compute the exact ROC AUC and its standard error from Poisson bootstrap resamples.

    Rows are weighted rather than replicated. Each row's weight in a resample is Poisson(1), so n
    rows with the same score have a combined weight of Poisson(n), and the curve is sorted once for
    all resamples. It is split into segments by rank, so segment sizes and random draws are
    independent of partitioning.
    """
    curve_df = compute_class_curve(scored_df, group_columns).filter(
        F.least("positives_total", "negatives_total") >= min_class_rows
    )
    segment_id = F.expr(f"(positives_before + negatives_before) div {ROWS_PER_STRETCH}")
    keys = [*group_columns, "stretch"]
    curve_df = curve_df.select(
        *group_columns, segment_id.alias("stretch"), "score", "positives", "negatives"
    )

    def resample_group(key, segment):
        stats = _resample_segment(key, segment, num_resamples, seed)
        key_arrays = {
            name: pa.repeat(value, num_resamples + 1) for name, value in zip(keys, key)
        }
        return pa.table({**key_arrays, **stats})

    stats_schema = "resample bigint, positives double, negatives double, pairs double"
    segment_stats_df = curve_df.groupBy(*keys).applyInArrow(
        resample_group,
        f"{curve_df.select(*keys).schema.toNullable().toDDL()}, {stats_schema}",
    )

    running_window = Window.partitionBy(*group_columns, "resample").orderBy("stretch")
    preceding_positives = F.sum("positives").over(running_window) - F.col("positives")
    auc_df = (
        segment_stats_df.withColumn(
            "pairs", F.col("pairs") + preceding_positives * F.col("negatives")
        )
        .groupBy(*group_columns, "resample")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "pairs")))
        .withColumn(
            "area", F.try_divide("pairs", F.col("positives") * F.col("negatives"))
        )
    )
    is_observed = F.col("resample") == OBSERVED_RESAMPLE
    return auc_df.groupBy(*group_columns).agg(
        F.max(F.when(is_observed, F.col("positives")))
        .cast("bigint")
        .alias("positive_rows"),
        F.max(F.when(is_observed, F.col("negatives")))
        .cast("bigint")
        .alias("negative_rows"),
        F.max(F.when(is_observed, F.col("area"))).alias("roc_auc"),
        F.stddev_samp(F.when(~is_observed, F.col("area"))).alias("std_error"),
    )
