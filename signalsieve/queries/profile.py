"""Jobs that profile the collisions for analysts and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from signalsieve.operators import cleaning, profiling, separation, summaries
from signalsieve.plans import dashboard
from signalsieve.schema import ID, LABEL
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import overwrite, read_table, get_table_path


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and proportion of each label, including invalid labels."""
    return profiling.compute_class_distribution(
        read_table(spark, data_dir, "collisions")
    )


def feature_summary_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's missing values, mean, standard deviation and range over all rows."""
    return profiling.profile_feature_quality(read_table(spark, data_dir, "collisions"))


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, mean, standard deviation and range per label."""
    return summaries.summarize(read_table(spark, data_dir, "collisions"), [LABEL])


def features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each collision into 18 feature-value rows for plotting tools."""
    return summaries.unpivot_features(
        read_table(spark, data_dir, "collisions"), [ID, LABEL]
    )


def summary_merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and merge them into cumulative ones without rescanning the source."""
    daily_df = summaries.daily_summaries(
        read_table(spark, data_dir, "collisions", "recorded_at")
    )
    return summaries.cumulative_summaries(
        overwrite(daily_df, scratch_folder(spark, "daily-summaries"))
    )


def skipped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that are kept for training or skipped, by skip reason."""
    return cleaning.count_by_skip_reason(
        read_table(spark, data_dir, "collisions", "batch_id"), "batch_id"
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drifted, constant or missing features in each batch."""
    return profiling.compute_drift(
        read_table(spark, data_dir, "collisions", "batch_id"), "batch_id"
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feature as a univariate classifier by effect size and exact ROC AUC."""
    return separation.class_separation(read_table(spark, data_dir, "collisions"))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal and background histograms for each feature, using 32 equal-width bins."""
    return profiling.compute_histograms(read_table(spark, data_dir, "collisions"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label and feature correlations over valid rows to identify redundant features."""
    return profiling.compute_correlations(
        cleaning.filter_valid(read_table(spark, data_dir, "collisions"))
    )


def best_single_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most accurate threshold for each feature, as a baseline for the models."""
    return separation.find_best_thresholds(read_table(spark, data_dir, "collisions"))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's median, quartiles and 1st and 99th percentiles per class."""
    return profiling.compute_class_quantiles(read_table(spark, data_dir, "collisions"))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's four CSV reports, then read back and return their numeric values."""
    collisions = read_table(spark, data_dir, "collisions")
    folder = scratch_folder(spark, "dashboard")
    reports = dashboard.export_reports(
        collisions, get_table_path(data_dir, "run_log"), folder
    )
    return dashboard.read_report_values(spark, folder, reports)
