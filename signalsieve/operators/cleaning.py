"""Filter measurements for scoring and training, and count skipped rows by reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.numbers import all_finite, is_binary
from signalsieve.schema import FEATURES, LABEL


def is_valid_row() -> Column:
    """Return a predicate for rows with a label of 0 or 1 and only finite features."""
    return is_binary(LABEL) & all_finite(FEATURES)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(is_binary(LABEL))


def filter_scorable(df: DataFrame) -> DataFrame:
    """Return the rows whose features are all finite."""
    return df.filter(all_finite(FEATURES))


def unscorable(df: DataFrame) -> DataFrame:
    """Return the rows with at least one null, NaN or infinite feature."""
    return df.filter(~all_finite(FEATURES).eqNullSafe(True))


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows that are valid for training or testing a model."""
    return df.filter(is_valid_row())


def count_by_skip_reason(df: DataFrame, group_col: str) -> DataFrame:
    """Count valid and skipped rows per group, attributing each skip to the first failed check."""

    def any_feature_matches(predicate: str) -> Column:
        return F.expr(" OR ".join(f"{predicate}({name})" for name in FEATURES))

    outcome_conditions = {
        "null_rows": any_feature_matches("isnull"),
        "nan_rows": any_feature_matches("isnan"),
        "infinite_rows": ~all_finite(FEATURES),
        "bad_label_rows": F.col(LABEL).isNull() | ~is_binary(LABEL),
        "kept_rows": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in outcome_conditions.items())
    )
    outcome = F.col("outcome")
    return (
        df.select(group_col, LABEL, first_match.alias("outcome"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(outcome == name).alias(name) for name in outcome_conditions),
            F.avg(F.when(outcome == "kept_rows", F.col(LABEL))).alias(
                "kept_positive_share"
            ),
        )
    )
