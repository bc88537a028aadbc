"""Jobs that evaluate stored predictions per run and model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.operators import confusion, curves, uncertainty
from signalsieve.plans import reviews
from signalsieve.plans.upserts import LatestScores, split_into_loads
from signalsieve.schema import ID, RUN_MODEL_KEY, SEED
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import read_table


def _read_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.scored_predictions(read_table(spark, data_dir, "predictions"))


def _outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.outcome_counts(
        read_table(spark, data_dir, "predictions"), RUN_MODEL_KEY
    )


def latest_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest score per collision, deduplicating retried and rescored predictions."""
    table = LatestScores(spark, scratch_folder(spark, "scores"))
    for load_name, load_df in split_into_loads(
        read_table(spark, data_dir, "predictions"), ID
    ).items():
        table.load(load_name, load_df)
    return table.read().drop("scored_at")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the four combinations of actual and predicted class."""
    return confusion.unpivot_confusion_matrix(
        _outcome_counts(spark, data_dir), RUN_MODEL_KEY
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, weighted F1 and positive-class F1."""
    return confusion.class_metrics(_outcome_counts(spark, data_dir), RUN_MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC from probability and raw output (which understates single trees)."""
    scores = {
        "roc_auc": F.col("score"),
        "raw_roc_auc": curves.positive_class_output("raw_prediction"),
    }
    return curves.roc_areas(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY, scores
    )


def pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact precision-recall AUC by the trapezoidal rule and as average precision."""
    return curves.precision_recall_areas(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct score."""
    return curves.compute_curve_points(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for the signal class."""
    return curves.best_f1_thresholds(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal efficiency at background rejections of 10, 100 and 1,000."""
    return curves.rejection_points(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed positive rates in ten bins."""
    return curves.compute_calibration_bins(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def curve_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC from sketches to avoid the cost of sorting all scores."""
    return curves.approximate_areas(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def roc_auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC with a standard error from 200 bootstrap resamples."""
    return uncertainty.bootstrap_roc_areas(
        _read_scored_predictions(spark, data_dir), RUN_MODEL_KEY, SEED
    )


def metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect predictions per model family and production batch across runs."""
    collisions = read_table(spark, data_dir, "collisions", "batch_id")
    return confusion.errors_by_batch(
        read_table(spark, data_dir, "predictions"), collisions
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of models within a run using McNemar's test."""
    return confusion.compute_mcnemar_table(read_table(spark, data_dir, "predictions"))


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unmatched, malformed and mislabelled predictions, and count the missing ones."""
    tables = (
        read_table(spark, data_dir, name) for name in ("predictions", "collisions")
    )
    return reviews.audit(*tables, scratch_folder(spark, "audit"))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply an isotonic calibration that maps each model's scores to probabilities."""
    predictions = read_table(spark, data_dir, "predictions")
    return reviews.recalibrate(predictions, scratch_folder(spark, "calibration"))


def model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's model scores and compare the ensemble with the best individual model."""
    return reviews.blend(
        read_table(spark, data_dir, "predictions"), scratch_folder(spark, "blend")
    )
