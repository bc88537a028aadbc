"""Result comparison helpers and single-node reference implementations for the tests."""

import contextlib
import hashlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from signalsieve.queries.catalog import load_sql_definitions
from signalsieve.schema import FEATURES, ID, LABEL

SQL_DEFINITIONS = load_sql_definitions()


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException to bypass the library's error handlers."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(SQL_DEFINITIONS[name]))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (2, 0) if value != value else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected, strict=True)
        return all(_values_match(left, right, tolerance) for left, right in pairs)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use ``tolerance``."""

    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    def sort_rows(table: pa.Table) -> list[tuple]:
        floats_last = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        return sorted(
            zip(*(table[field.name].to_pylist() for field in floats_last)),
            key=_sort_key,
        )

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def write_raw_lines_csv(data_dir: str, output_dir: Path) -> Path:
    """Create ``output_dir`` and write the ``raw_lines`` text to it as a single CSV file."""
    output_dir.mkdir()
    (output_dir / "lines.csv").write_text(
        "\n".join(read(data_dir, "raw_lines").line_text), "utf-8"
    )
    return output_dir


def to_spark_df(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def hash_ids(ids, offset: int = 0) -> np.ndarray:
    """Hash each ID to an integer using eight hex digits of its MD5, starting at ``offset``."""
    digests = (hashlib.md5(str(row_id).encode()).hexdigest() for row_id in ids)
    return np.array([int(digest[offset : offset + 8], 16) for digest in digests])


def read_valid_rows(data_dir: str) -> pd.DataFrame:
    """Read valid collisions, adding the ID hash (``draw``) and test set flag (``held_out``)."""
    rows = read(data_dir, "collisions")
    rows = rows[rows[LABEL].isin([0, 1]) & np.isfinite(values(rows)).all(axis=1)]
    return rows.assign(draw=hash_ids(rows[ID]), held_out=hash_ids(rows[ID]) % 100 < 20)


def read_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    rows = read_valid_rows(data_dir)
    return rows[~rows.held_out], rows[rows.held_out]


def values(rows: pd.DataFrame) -> np.ndarray:
    return rows[list(FEATURES)].to_numpy()


def compare_score_pairs(labels, scores) -> np.ndarray:
    """Compare each signal/background pair: 1 if signal scores higher, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
    ) / 2


def roc_area(labels, scores) -> float:
    is_signal = np.asarray(labels) == 1
    mean_rank = pd.Series(np.asarray(scores)).rank().to_numpy()[is_signal].mean()
    return (mean_rank - (is_signal.sum() + 1) / 2) / (~is_signal).sum()


def metrics(labels, predictions, scores) -> dict[str, float]:
    """Compute the run log metrics directly from their definitions."""
    labels, predictions, scores = np.array([labels, predictions, scores], dtype=float)
    correct, support, predicted = (
        np.bincount(classes.astype(int), minlength=2)
        for classes in (labels[labels == predictions], labels, predictions)
    )
    f1 = 2 * correct / np.maximum(support + predicted, 1)

    cumulative_counts = pd.Series(labels).groupby(-scores).agg(["size", "sum"]).cumsum()
    precision = (cumulative_counts["sum"] / cumulative_counts["size"]).to_numpy()
    recall_delta = np.diff(cumulative_counts["sum"], prepend=0) / support[1]
    return {
        "accuracy": correct.sum() / len(labels),
        "f1": np.average(f1, weights=support),
        "f1_binary": f1[1],
        "weighted_precision": np.average(
            correct / np.maximum(predicted, 1), weights=support
        ),
        "weighted_recall": np.average(
            correct / np.maximum(support, 1), weights=support
        ),
        "roc_auc": roc_area(labels, scores),
        "pr_auc": recall_delta @ (precision + np.r_[precision[0], precision[:-1]]) / 2,
        "average_precision": recall_delta @ precision,
    }


def mean_log_loss(labels, margins) -> float:
    return float(
        np.mean(np.logaddexp(0, np.where(np.asarray(labels) == 1, -margins, margins)))
    )


class ReferenceLogisticRegression:
    """Minimizes mean log loss plus ``penalty`` / 2 times the squared standardized weights.

    Uses bound optimization with a fixed Hessian bound, independent of the library's solver.
    """

    def __init__(self, rows: pd.DataFrame, penalty: float, ddof: int = 1) -> None:
        features = values(rows)
        labels = rows[LABEL].to_numpy()
        self.stds = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=ddof), 0
        )
        scales = np.where(self.stds > 0, self.stds, np.inf)
        design = np.column_stack(
            [np.ones(len(features)), (features - features.mean(axis=0)) / scales]
        )
        ridge = np.diag([0] + [penalty] * len(FEATURES))
        inv_hessian_bound = np.linalg.pinv(
            design.T @ design / (4 * len(features)) + ridge
        )
        coefs, gradient = np.zeros(len(ridge)), np.ones(1)
        while np.abs(gradient).max() > 1e-12:
            residuals = 1 / (1 + np.exp(-(design @ coefs))) - labels
            gradient = residuals @ design / len(features) + ridge @ coefs
            coefs -= inv_hessian_bound @ gradient
        self.weights = coefs[1:] / scales
        self.intercept = coefs[0] - self.weights @ features.mean(axis=0)
        self.objective = (
            mean_log_loss(labels, design @ coefs) + coefs @ ridge @ coefs / 2
        )

    def margins(self, rows: pd.DataFrame) -> np.ndarray:
        return self.intercept + values(rows) @ self.weights

    def log_loss(self, rows: pd.DataFrame) -> float:
        return mean_log_loss(rows[LABEL], self.margins(rows))

    def roc_area(self, rows: pd.DataFrame) -> float:
        return roc_area(rows[LABEL], self.margins(rows))
