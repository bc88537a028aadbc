"""Jobs that audit, blend, calibrate and evaluate stored predictions, and write the results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.operators import blending, confusion, curves, isotonic, reconciling
from signalsieve.schema import RUN_MODEL_KEY
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.storage import join_path
from signalsieve.sources.tables import overwrite


def audit(predictions: DataFrame, collisions: DataFrame, folder: str) -> DataFrame:
    """Write invalid predictions to ``quarantine`` and reconcile all of them by run and model."""
    invalid_df = reconciling.find_invalid_predictions(predictions, collisions)
    return reconciling.reconcile_predictions(
        predictions, overwrite(invalid_df, join_path(folder, "quarantine"))
    )


def blend(predictions: DataFrame, folder: str) -> DataFrame:
    """Write each run's averaged scores to ``blended``, and compare them with its best model."""
    blended_df = overwrite(blending.blend(predictions), join_path(folder, "blended"))
    return blending.compare_with_best_member(blended_df)


def recalibrate(predictions: DataFrame, folder: str) -> DataFrame:
    """Write each model's calibration ``steps`` and its ``calibrated`` rows; return the steps."""
    scored_df = curves.scored_predictions(predictions)
    steps = overwrite(
        isotonic.fit_isotonic(scored_df, RUN_MODEL_KEY), join_path(folder, "steps")
    )
    overwrite(
        isotonic.apply_isotonic(scored_df, steps, RUN_MODEL_KEY),
        join_path(folder, "calibrated"),
    )
    return steps


def log_evaluations(predictions: DataFrame, run_log: RunLog) -> None:
    """Log metrics for every run and model, with mode 'evaluation' and the run's start time.

    Entries also include ``run_id``, ``f1_binary`` and ``average_precision``. Metrics that are
    undefined for a model's rows are null. A model is logged again only if its rows have changed.
    """
    models = predictions.groupBy(*RUN_MODEL_KEY).agg(
        F.min("scored_at").alias("began"),
        F.sum(F.hash(*predictions.columns).cast("decimal(20, 0)")).alias("checksum"),
    )
    class_metrics = confusion.class_metrics(
        confusion.outcome_counts(predictions, RUN_MODEL_KEY), RUN_MODEL_KEY
    )
    curve = curves.compute_class_curve(
        curves.scored_predictions(predictions), RUN_MODEL_KEY
    )
    auc_metrics = curve.groupBy(*RUN_MODEL_KEY).agg(
        curves.roc_area().alias("roc_auc"),
        curves.pr_area().alias("pr_auc"),
        curves.average_precision().alias("average_precision"),
    )
    # Avoid date_format: it converts via the session time zone, where some local times don't exist.
    run_start = F.min("began").over(Window.partitionBy("run_id")).cast("string")
    metrics_df = models.join(class_metrics, [*RUN_MODEL_KEY], "left").join(
        auc_metrics, [*RUN_MODEL_KEY], "left"
    )
    entries = metrics_df.select(
        F.translate(F.substring(run_start, 1, 19), " ", "T").alias("run_time"),
        F.lit("evaluation").alias("mode"),
        F.col("f1_weighted").alias("f1"),
        *[
            "model",
            "accuracy",
            "weighted_precision",
            "weighted_recall",
            "roc_auc",
            "pr_auc",
        ],
        *["run_id", "f1_binary", "average_precision"],
        F.to_json(F.struct(*RUN_MODEL_KEY, "checksum")).alias("identity"),
    )
    run_log.append(entries, key="identity")
