"""Feature scaling and feature vectors."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from signalsieve.operators.summaries import summarize
from signalsieve.schema import FEATURES, ID, LABEL, require_measurement_columns

VECTOR_COLUMN = "features"


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(value - center) / scale``, or to 0 where the scale is 0.

    It operates on plain columns, so it stays within whole-stage codegen and is JSON-serializable.
    """

    centers: Sequence[float]
    scales: Sequence[float]
    columns: Sequence[str] = FEATURES

    @classmethod
    def from_summaries(
        cls, summaries: Iterable[Row], columns: Sequence[str] = FEATURES
    ) -> "Scaler":
        """Build a scaler to zero mean and unit sample variance. Constant columns map to 0."""
        stats_by_feature = {
            row.feature: (row.mean or 0.0, row.std or 0.0) for row in summaries
        }
        centers, scales = zip(
            *(stats_by_feature.get(name, (0.0, 0.0)) for name in columns)
        )
        return cls(centers, scales, columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the scaler's columns with their scaled values."""
        scaled_columns = {
            name: F.expr(f"(`{name}` - {center!r}D) / {scale!r}D" if scale else "0D")
            for name, center, scale in zip(self.columns, self.centers, self.scales)
        }
        return df.withColumns(scaled_columns)

    def unscaled_cut(self, index: int, threshold: float) -> float:
        """Return the largest raw value of a column that scales to at most ``threshold``.

        Uses bisection, because the inverse transform may round past a value on the threshold.
        """
        center = self.centers[index]
        scale = self.scales[index]
        low = center + scale * (threshold - 1)
        high = center + scale * (threshold + 1)
        while low < (mid := (low + high) / 2) < high:
            low, high = (
                (mid, high) if (mid - center) / scale <= threshold else (low, mid)
            )
        return low


def fit_z_score_scaler(df: DataFrame, columns: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler that standardizes to zero mean and unit sample variance."""
    return Scaler.from_summaries(summarize(df, columns=columns).collect(), columns)


def fit_unit_std_scaler(df: DataFrame) -> Scaler:
    """Fit a scaler that divides by the sample standard deviation without centering."""
    return Scaler((0.0,) * len(FEATURES), fit_z_score_scaler(df).scales)


def fit_population_scaler(df: DataFrame) -> Scaler | None:
    """Fit a scaler to zero mean and unit population variance, or return None for empty input.

    Constant features are centered but not scaled.
    """
    stats_by_feature = {row.feature: row for row in summarize(df).collect()}
    if not stats_by_feature:
        return None
    summaries = [stats_by_feature[name] for name in FEATURES]
    stddevs = [
        (row.std or 0.0) * math.sqrt(1 - 1 / row.value_count) for row in summaries
    ]
    return Scaler(
        [row.mean for row in summaries], [stddev or 1.0 for stddev in stddevs]
    )


def with_vector(df: DataFrame) -> DataFrame:
    """Replace the feature columns, which must have no missing values, with one MLlib vector."""
    # VectorAssembler gives the same values, but takes a third longer on a large table.
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    vector = array_to_vector(F.array(*FEATURES)).alias(VECTOR_COLUMN, metadata=metadata)
    return df.select(*(name for name in df.columns if name not in FEATURES), vector)


def feature_arrays(df: DataFrame) -> DataFrame:
    """Pack the features into one array per row, dropping rows with a null or NaN feature."""
    require_measurement_columns(df)
    complete_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in FEATURES)
    )
    return complete_df.select(ID, LABEL, F.array(*FEATURES).alias(VECTOR_COLUMN))
