"""Measurement schema definitions and validation."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

ID = "collision_id"
LABEL = "label"
FEATURES = tuple(f"f{number}" for number in range(1, 19))

MEASUREMENT_COLUMNS = (LABEL, *FEATURES)
MEASUREMENT_SCHEMA = ", ".join(f"{name} double" for name in MEASUREMENT_COLUMNS)

RUN_MODEL_KEY = ("run_id", "model")

LOG_KEY = ("run_time", "mode", "model")
LOG_METRICS = (
    "accuracy",
    "f1",
    "weighted_precision",
    "weighted_recall",
    "roc_auc",
    "pr_auc",
)
LOG_NUMERIC_COLUMNS = ("train_seconds", *LOG_METRICS)

SEED = 42

# Schemas for tables that can be read as streams, since streaming reads need an explicit schema.
TABLE_SCHEMAS = {
    "collisions": f"{ID} bigint, batch_id bigint, recorded_at timestamp_ntz, {MEASUREMENT_SCHEMA}",
    "raw_lines": "line_id bigint, delivery_id bigint, line_text string",
    "predictions": (
        f"run_id bigint, model string, {ID} bigint, scored_at timestamp_ntz, {LABEL} double, "
        "prediction double, raw_prediction array<double>, probability array<double>"
    ),
    "run_log": "entry_id bigint, "
    + ", ".join(f"{name} string" for name in LOG_KEY + LOG_NUMERIC_COLUMNS),
}


class SchemaError(ValueError):
    """Raised when a table's columns don't match the expected schema."""


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return f"`{name.replace('`', '``')}`"


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any required columns missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"The table has no column {', '.join(missing_columns)}")


def require_measurement_columns(df: DataFrame) -> None:
    """Validate that ``df`` has the ID, the label and exactly the declared feature columns.

    Any column named ``f`` followed by digits counts as a feature. Extra columns such as ``flag``
    are allowed, but ``f19`` indicates schema drift and must not be silently dropped.
    """
    require_columns(df, (ID, *MEASUREMENT_COLUMNS))
    feature_columns = [name for name in df.columns if re.fullmatch("f[0-9]+", name)]
    if len(feature_columns) != len(FEATURES):
        raise SchemaError(
            f"The table has {len(feature_columns)} feature columns instead of {len(FEATURES)}: "
            + ", ".join(feature_columns)
        )
