"""Jobs that clean and analyze the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.operators import runs
from signalsieve.plans import dashboard, reviews
from signalsieve.plans.upserts import LatestRuns, split_into_loads
from signalsieve.sources.run_log import RunLog, read_log
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import read_table


def run_log_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the log's numeric columns; unparseable values become null."""
    return runs.coerce_numeric_columns(read_log(spark, data_dir))


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a keyed run log, upserting so that a rerun replaces its earlier entry."""
    table = LatestRuns(spark, scratch_folder(spark, "runs"))
    for load_name, load_df in split_into_loads(
        read_log(spark, data_dir), "entry_id"
    ).items():
        table.load(load_name, load_df)
    return table.read()


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's missing, unparseable and implausible fields."""
    return runs.audit(read_log(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each mode by their best ROC AUC across runs."""
    return runs.build_leaderboard(runs.get_latest_valid_runs(read_log(spark, data_dir)))


def sample_versus_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's gain from training on the full dataset with the extra time required."""
    return runs.compare_sample_to_full(
        runs.get_latest_valid_runs(read_log(spark, data_dir))
    )


def cost_quality_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto-optimal runs in each mode, where no other run is both faster and better."""
    return runs.find_pareto_frontier(
        runs.get_latest_valid_runs(read_log(spark, data_dir))
    )


def predictions_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log metrics for the stored predictions, and export the full log with all columns."""
    run_log = RunLog(spark, scratch_folder(spark, "run-log"))
    folder = scratch_folder(spark, "dashboard")
    run_log.adopt(read_log(spark, data_dir))
    reviews.log_evaluations(read_table(spark, data_dir, "predictions"), run_log)
    report, report_df = dashboard.build_metrics_report(
        run_log.entries(), all_columns=True
    )
    report.write(report_df, folder)
    # New entries have timestamp-based IDs, so set them to null to keep the result deterministic.
    existing_entry_id = F.when(F.col("run_id").isNull(), F.col("entry_id"))
    return report.read(spark, folder).withColumn("entry_id", existing_entry_id)
