"""Compute the candidate split thresholds that MLlib's trees use for each feature."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from signalsieve.operators.scaling import VECTOR_COLUMN

SAMPLE_ROWS = 10_000


def compute_bin_edges(
    vectors: DataFrame, num_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return ascending edges of up to ``max_bins`` quantile bins per feature.

    The edges match those MLlib computes for the same ``seed``.
    """
    fraction = min(1.0, max(SAMPLE_ROWS, max_bins * max_bins) / num_rows)
    sample = (
        _sample_like_mllib(vectors, fraction, seed)
        .select(vector_to_array(VECTOR_COLUMN))
        .toArrow()
    )
    values = np.asarray(sample[0].combine_chunks().flatten()).reshape(len(sample), -1)
    return [
        _compute_quantile_edges(column, fraction * num_rows, min(max_bins, num_rows))
        for column in values.T
    ]


def _sample_like_mllib(vectors: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. DataFrame and Python RDD sampling select different rows."""
    spark = vectors.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = vectors._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, vectors._jdf.schema()), spark
    )


def _compute_quantile_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints near the quantiles, as if the sample were zero-padded to its expected size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * counts.sum():
        pos = np.searchsorted(values, 0)
        values = np.insert(values, pos, 0)
        counts = np.insert(counts.astype(float), pos, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints

    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = expected_size / num_bins
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_size / num_bins
    return np.array(edges)
