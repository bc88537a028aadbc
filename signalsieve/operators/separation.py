"""Exact two-sample rank statistics, computed per column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.operators.curves import class_totals, roc_area
from signalsieve.operators.profiling import fill_missing_features
from signalsieve.operators.summaries import summarize
from signalsieve.operators.wide_curves import compute_wide_curves
from signalsieve.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS

register_pickle_by_value(__name__)


def class_separation(df: DataFrame) -> DataFrame:
    """Compute each feature's standardized difference of class means and univariate ROC AUC."""

    def get_class_stat(label: int, statistic: str) -> Column:
        return F.expr(f"max({statistic}) FILTER (WHERE {LABEL} = {label})")

    pooled_std = F.sqrt(
        (get_class_stat(1, "std") ** 2 + get_class_stat(0, "std") ** 2) / 2
    )
    effect_sizes_df = (
        summarize(filter_labelled(df), [LABEL])
        .groupBy("feature")
        .agg(
            F.try_divide(
                get_class_stat(1, "mean") - get_class_stat(0, "mean"), pooled_std
            ).alias("effect_size")
        )
    )
    auc_df = (
        compute_wide_curves(filter_labelled(df).select(*MEASUREMENT_COLUMNS), "feature")
        .groupBy("feature")
        .agg(*class_totals(), roc_area().alias("roc_auc"))
    )
    stats_df = fill_missing_features(
        auc_df.join(effect_sizes_df, "feature"), ["positive_rows", "negative_rows"]
    )
    return stats_df.select(
        "feature", "positive_rows", "negative_rows", "effect_size", "roc_auc"
    )


def _best_threshold_per_direction(points: pa.Table) -> pa.Table:
    count_diff = np.asarray(points["positives_before"]) - np.asarray(
        points["negatives_before"]
    )
    return (
        points.take([count_diff.argmax(), count_diff.argmin()])
        if len(points)
        else points
    )


def find_best_thresholds(df: DataFrame) -> DataFrame:
    """Find the threshold and direction that maximize classification accuracy for each feature.

    Every distinct value is evaluated. Ties go to the lowest threshold, then to direction ``above``.
    """
    labelled_df = filter_labelled(df).select(*MEASUREMENT_COLUMNS)
    candidates_df = compute_wide_curves(
        labelled_df, "feature", shortlist=_best_threshold_per_direction
    ).selectExpr(
        "feature",
        "score AS cut",
        "positives_total + negatives_total AS row_count",
        "positives_before + negatives_total - negatives_before AS correct_above",
    )
    error_count = F.expr("least(correct_above, row_count - correct_above) AS errors")
    best_df = candidates_df.groupBy("feature", "row_count").agg(
        F.min(F.struct(error_count, "cut", "correct_above")).alias("rule")
    )
    return best_df.selectExpr(
        "feature",
        "rule.cut",
        "if(2 * rule.correct_above >= row_count, 'above', 'at_most') AS direction",
        "row_count",
        "row_count - rule.errors AS correct_rows",
        "(row_count - rule.errors) / row_count AS accuracy",
    )


def compare_split_distributions(df: DataFrame, test_predicate: Column) -> DataFrame:
    """Compare the train and test sets per column by mean and Kolmogorov-Smirnov distance.

    The two splits are treated as the classes, and the original label as another score column.
    """
    relabelled_df = df.select(
        test_predicate.cast("double").alias(LABEL),
        F.col(LABEL).alias("own_label"),
        *FEATURES,
    )
    count_columns = {"train": "negatives", "test": "positives"}
    train_fraction, test_fraction = (
        f"try_divide({name}_before, {name}_total)" for name in count_columns.values()
    )
    stats_df = (
        compute_wide_curves(relabelled_df, "feature")
        .groupBy("feature")
        .agg(
            *(
                F.sum(name).alias(f"{split}_rows")
                for split, name in count_columns.items()
            ),
            *(
                F.expr(f"try_divide(sum(score * {name}), sum({name})) AS {split}_mean")
                for split, name in count_columns.items()
            ),
            F.expr(f"max(abs({train_fraction} - {test_fraction})) AS max_gap"),
        )
        .replace("own_label", LABEL, "feature")
    )
    stats_df = fill_missing_features(
        stats_df, ["train_rows", "test_rows"], MEASUREMENT_COLUMNS
    )
    return stats_df.withColumnRenamed("feature", "column_name")
