"""Data profiling: class balance, missing values, distributions, drift and correlations."""

import itertools
import math
import statistics
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.numbers import is_finite
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.operators.summaries import (
    posexplode_columns,
    merge_summaries,
    column_name_at,
    summarize,
)
from signalsieve.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources.scratch import materialize
from signalsieve.sources.tables import on_all_cores, create_small_dataframe

ORIGIN_SAMPLE_ROWS = 101


def fill_missing_features(
    stats_df: DataFrame,
    count_columns: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add missing features to a per-feature table, with 0 in ``count_columns``, null elsewhere."""
    features_df = create_small_dataframe(
        stats_df.sparkSession, zip(features), "feature string"
    )
    return features_df.join(F.broadcast(stats_df), "feature", "left").fillna(
        0, list(count_columns)
    )


def _labelled_values(df: DataFrame) -> DataFrame:
    return (
        filter_labelled(df)
        .select(LABEL, posexplode_columns())
        .filter(is_finite("value"))
    )


def with_fractions(counts_df: DataFrame) -> DataFrame:
    """Add the sum of ``row_count`` as ``total_rows``, and each row's ``fraction`` of it."""
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("row_count")).scalar()
    )
    return with_total_df.withColumn(
        "fraction", F.col("row_count") / F.col("total_rows")
    )


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and fraction per label, including null and NaN labels."""
    return with_fractions(df.groupBy(LABEL).agg(F.count("*").alias("row_count")))


def profile_feature_quality(df: DataFrame) -> DataFrame:
    """Return summary statistics and null, NaN and infinite value counts for each feature."""
    checks = {
        "null_count": F.isnull("value"),
        "nan_count": F.isnan("value"),
        "infinite_count": F.abs("value") == math.inf,
    }
    summary_df = summarize(
        df, also=[F.count_if(check).alias(name) for name, check in checks.items()]
    )
    summary_df = summary_df.withColumnRenamed("value_count", "finite_count")
    return fill_missing_features(summary_df, [*checks, "finite_count"])


def compute_drift(df: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's shift from the global feature means, in global standard deviations.

    The input is scanned once; global statistics are merged from the materialized group summaries.
    """
    group_stats_df = materialize(summarize(df, [group_column]), "group-summaries")
    global_stats_df = merge_summaries(group_stats_df).select(
        "feature", F.col("mean").alias("table_mean"), F.col("std").alias("table_std")
    )
    # The global statistics have one row per feature, so they are safe to broadcast.
    return group_stats_df.join(F.broadcast(global_stats_df), "feature").select(
        group_column,
        "feature",
        "value_count",
        "mean",
        F.try_divide(F.col("mean") - F.col("table_mean"), F.col("table_std")).alias(
            "shift"
        ),
        ((F.col("value_count") > 1) & (F.col("min") == F.col("max"))).alias("is_stuck"),
    )


def compute_histograms(df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Compute per-class feature histograms with equal-width bins over the range of both classes."""
    values_df = _labelled_values(df)
    ranges_df = values_df.groupBy("position").agg(
        F.min("value").alias("range_min"), F.max("value").alias("range_max")
    )
    low, high = F.col("range_min"), F.col("range_max")
    bin_index = F.least(
        F.floor(num_bins * (F.col("value") - low) / (high - low)), F.lit(num_bins - 1)
    )
    # Both inputs are small: the broadcast has one row per feature, the window one row per bin.
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "position")
        .withColumn("bin", F.when(high == low, 0).otherwise(bin_index).cast("int"))
        .groupBy("position", LABEL, "bin")
        .agg(
            F.min(low).alias("range_min"),
            F.max(high).alias("range_max"),
            F.count("*").alias("row_count"),
        )
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("position", LABEL)
    )
    feature = column_name_at("position").alias("feature")
    return counts_df.select(feature, *counts_df.columns[1:], share.alias("share"))


def _compute_scatter_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Return the row count and the scatter matrix (sums of mean-centered cross products).

    Each column is shifted by a sample median, which keeps the single-pass computation numerically
    stable far from zero and exact for constant columns. Each group sums one row of the matrix,
    which keeps the aggregate narrow enough for whole-stage codegen.
    """
    medians = map(
        statistics.median_low, zip(*df.select(*columns).take(ORIGIN_SAMPLE_ROWS))
    )
    shifted_exprs = [
        f"{name} - {value!r}D AS {name}" for name, value in zip(columns, medians)
    ]
    if not shifted_exprs:
        return 0, np.zeros((len(columns), len(columns)))
    sums_df = (
        df.selectExpr(*shifted_exprs)
        .select(posexplode_columns(columns), *columns)
        .groupBy("position")
        .agg(
            F.count("*"),
            F.sum("value"),
            *(F.expr(f"sum(value * {name})") for name in columns),
        )
    )
    _, counts, totals, *cross_products = zip(*sorted(sums_df.collect()))
    return counts[0], np.array(cross_products) - np.outer(totals, totals) / counts[0]


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns; null if either is constant."""
    row_count, scatter = _compute_scatter_matrix(df, columns)
    norms = np.sqrt(scatter.diagonal())

    def compute_correlation(i: int, j: int) -> float | None:
        denominator = norms[i] * norms[j]
        return (
            float(np.clip(scatter[i, j] / denominator, -1, 1)) if denominator else None
        )

    pairs = itertools.combinations(range(len(columns)), 2)
    return create_small_dataframe(
        df.sparkSession,
        (
            (columns[i], columns[j], row_count, compute_correlation(i, j))
            for i, j in pairs
        ),
        "column_a string, column_b string, row_count bigint, correlation double",
    )


def compute_class_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles per feature and class, with a rank error of 1/accuracy."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        _labelled_values(on_all_cores(df))
        .groupBy(LABEL, "position")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias("values"),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return quantiles_df.select(
        "*", F.explode(percentile_map).alias("percentile", "value")
    ).select(
        LABEL,
        column_name_at("position").alias("feature"),
        "percentile",
        "value_count",
        "value",
    )


def estimate_scaler_params(sample_df: DataFrame) -> DataFrame:
    """Estimate scaler means and standard deviations from a sample; null with under two rows."""
    estimates_df = summarize(sample_df).select(
        "feature",
        F.col("value_count").alias("sample_rows"),
        F.when(F.col("value_count") > 1, F.col("mean")).alias("mean"),
        "std",
    )
    return fill_missing_features(estimates_df, ["sample_rows"])
