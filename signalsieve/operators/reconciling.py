"""Reconciliation of stored predictions against their source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.numbers import is_binary
from signalsieve.schema import ID, LABEL, RUN_MODEL_KEY

REJECTION_REASONS = (
    "unknown",
    "bad_probability",
    "bad_prediction",
    "unlabelled",
    "wrong_label",
)
SUM_TOLERANCE = 0.000001


def _first_rejection_reason() -> Column:
    background_prob = F.get("probability", 0)
    signal_prob = F.get("probability", 1)
    is_valid_distribution = (
        (F.array_size("probability") == 2)
        & background_prob.between(0, 1)
        & signal_prob.between(0, 1)
        & (F.abs(background_prob + signal_prob - 1) <= SUM_TOLERANCE)
    )
    checks = (
        F.col("_known"),
        is_valid_distribution,
        F.col("prediction") == (signal_prob > 0.5).cast("double"),
        is_binary(LABEL),
        F.col(LABEL) == F.col("_true_label"),
    )
    failures = (
        F.when(~check.eqNullSafe(True), reason)
        for reason, check in zip(REJECTION_REASONS, checks)
    )
    return F.coalesce(*failures)


def find_invalid_predictions(
    predictions_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Return invalid predictions unchanged, with the first match from ``REJECTION_REASONS``.

    Both sides are joined directly from their scans, so Spark can split partitions skewed by a
    collision with many predictions.
    """
    source_df = collisions_df.selectExpr(
        ID, f"{LABEL} AS _true_label", "true AS _known"
    )
    joined_df = predictions_df.join(source_df, ID, "left")
    checked_df = joined_df.select(
        *predictions_df.columns, _first_rejection_reason().alias("reason")
    )
    return checked_df.filter("reason IS NOT NULL")


def reconcile_predictions(
    predictions_df: DataFrame, invalid_df: DataFrame
) -> DataFrame:
    """Count rows by rejection reason, and scored and missing collisions, per run and model.

    A collision is missing if it was scored only by other models in the same run.
    """
    collision_count = F.count_distinct(ID).alias("collision_count")
    by_model_df = predictions_df.groupBy(*RUN_MODEL_KEY).agg(
        F.count("*").alias("row_count"), collision_count
    )
    by_run_df = predictions_df.groupBy("run_id").agg(
        F.count_distinct(ID).alias("in_run")
    )
    count_columns = [f"{reason}_rows" for reason in REJECTION_REASONS]
    counts = (
        F.count_if(F.col("reason") == reason).alias(name)
        for reason, name in zip(REJECTION_REASONS, count_columns)
    )
    by_reason_df = invalid_df.groupBy(*RUN_MODEL_KEY).agg(*counts)
    joined_df = by_model_df.join(by_run_df, "run_id").join(
        by_reason_df, [*RUN_MODEL_KEY], "left"
    )
    return joined_df.fillna(0, count_columns).selectExpr(
        *by_model_df.columns,
        "in_run - collision_count AS missing_collisions",
        *count_columns,
        f"row_count - {' - '.join(count_columns)} AS sound_rows",
    )
