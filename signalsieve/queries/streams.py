"""Streaming jobs that process all files currently available in their source tables."""

from pyspark.sql import DataFrame, SparkSession

from signalsieve.schema import TABLE_SCHEMAS
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import get_table_path
from signalsieve.streaming import labels, monitors, online, outcomes, routing
from signalsieve.streaming.jobs import replay_table_as_stream


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse or quarantine each incoming raw line exactly once."""
    job = routing.LineIngest(spark, scratch_folder(spark, "line-ingest"))
    return job.run_on(data_dir)


def stream_daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of daily class counts, including late-arriving rows."""
    job = monitors.DailyClassCounts(spark, scratch_folder(spark, "daily-counts"))
    return job.run_on(data_dir)


def stream_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-class feature summary from running aggregates, reading each row only once."""
    job = monitors.LiveFeatureSummary(spark, scratch_folder(spark, "live-summary"))
    return job.run_on(data_dir)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the incoming collisions that a stored linear model classifies as signal."""
    job = routing.SignalSelection(spark, scratch_folder(spark, "selection"))
    return job.run_on(data_dir)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain confusion matrix counts using only the latest prediction for each collision."""
    job = outcomes.LiveOutcomeCounts(spark, scratch_folder(spark, "outcome-counts"))
    return job.run_on(data_dir)


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unlabelled predictions to incoming labels and mark them as correct or incorrect."""
    job = labels.LabelCompletion(spark, scratch_folder(spark, "label-completion"))
    return job.run_on(data_dir)


def stream_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best run for each mode and model as new run log entries arrive."""
    job = monitors.BestRuns(spark, scratch_folder(spark, "best-runs"))
    return job.run_on(data_dir)


def stream_online_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an online logistic regression model in one pass over at least four micro-batches."""
    job = online.OnlineLogistic(spark, scratch_folder(spark, "online-model"))
    path = get_table_path(data_dir, "collisions")
    return job.run(
        replay_table_as_stream(spark, path, TABLE_SCHEMAS["collisions"], at_least=4)
    )
