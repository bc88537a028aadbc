"""Feature summary statistics that can be persisted and merged.

A summary is ``value_count``, ``mean``, ``std``, ``min`` and ``max`` of a feature's finite values.
Merging sums squared deviations from the mean rather than raw squares, so it stays numerically
stable for values far from zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.numbers import nested_literal, is_finite
from signalsieve.schema import FEATURES, LABEL

STATISTICS = {
    "value_count": "count",
    "mean": "avg",
    "std": "stddev",
    "min": "min",
    "max": "max",
}


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, preserving nulls."""
    return df.unpivot(list(id_columns), list(columns), "feature", "value")


def posexplode_columns(columns: Sequence[str] = FEATURES) -> Column:
    """Explode columns or SQL expressions into rows of 0-based ``position`` and ``value``."""
    return F.expr(f"posexplode(array({', '.join(columns)})) AS (position, value)")


def column_name_at(position_column: str, columns: Sequence[str] = FEATURES) -> Column:
    """Look up the column name for a position produced by ``posexplode_columns``."""
    return F.get(nested_literal(list(columns), "array<string>"), position_column)


def _correct_constant_features(summary_df: DataFrame) -> DataFrame:
    """Set the exact mean and a zero standard deviation for constant features.

    Rounding error otherwise leaves a standard deviation near 1e-17, which callers would divide by.
    """
    return summary_df.withColumns(
        {
            "mean": F.expr("if(min = max, min, mean)"),
            "std": F.expr("if(min = max AND value_count > 1, 0D, std)"),
        }
    )


def _sample_stddev(sum_of_squares: Column, count: Column) -> Column:
    return F.when(count > 1, F.sqrt(sum_of_squares / (count - 1)))


def _sum_squared_deviations() -> Column:
    return F.expr("coalesce(std * std * (value_count - 1), 0D)")


def summarize(
    df: DataFrame,
    group_columns: Sequence[str] = (),
    columns: Sequence[str] = FEATURES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute a summary per group and column in one pass over a batch or streaming DataFrame.

    ``std`` is the sample standard deviation. ``also`` adds aggregates over the raw ``value``.
    """
    # Grouping by column position is 25% cheaper than grouping by column name.
    values_df = df.select(*group_columns, posexplode_columns(columns)).withColumn(
        "finite", F.when(is_finite("value"), F.col("value"))
    )
    summary_df = values_df.groupBy(*group_columns, "position").agg(
        *also,
        *(
            F.expr(f"{function}(finite) AS {name}")
            for name, function in STATISTICS.items()
        ),
    )
    named_df = summary_df.withColumn("position", column_name_at("position", columns))
    return _correct_constant_features(named_df.withColumnRenamed("position", "feature"))


def _merge_around_means(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count = F.col("value_count")
    delta = F.expr("mean - merged_mean")
    merged_df = summary_df.groupBy(*keys).agg(
        F.sum(count).alias("value_count"),
        F.max("merged_mean").alias("mean"),
        _sample_stddev(
            F.sum(_sum_squared_deviations() + count * delta * delta), F.sum(count)
        ).alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    return _correct_constant_features(merged_df)


def merge_summaries(
    summary_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries of disjoint rows into one per group and feature. Group keys must be non-null.

    Scales to any number of summaries. The input is read twice, so it should be materialized.
    """
    keys = [*group_columns, "feature"]
    merged_mean = F.expr(
        "try_divide(sum(value_count * mean), sum(value_count)) AS merged_mean"
    )
    means_df = summary_df.groupBy(*keys).agg(merged_mean)
    # Broadcast when ungrouped: there is one mean per feature, and too few keys to shuffle evenly.
    return _merge_around_means(
        summary_df.join(means_df if group_columns else F.broadcast(means_df), keys),
        keys,
    )


def merge_few_summaries(
    summary_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Merge like ``merge_summaries`` in a single pass, for groups known to have few summaries."""
    keys = [*group_columns, "feature"]
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    merged_mean = F.expr(
        f"try_divide(sum(value_count * mean) {over_clause}, sum(value_count) {over_clause})"
    )
    return _merge_around_means(summary_df.withColumn("merged_mean", merged_mean), keys)


def daily_summaries(df: DataFrame) -> DataFrame:
    """Compute a summary per date, label and feature, skipping rows with a null timestamp."""
    dated_df = df.filter(F.col("recorded_at").isNotNull())
    dated_df = dated_df.withColumn("recorded_on", F.col("recorded_at").cast("date"))
    return summarize(dated_df, ["recorded_on", LABEL])


def cumulative_summaries(daily_df: DataFrame) -> DataFrame:
    """Compute each feature's cumulative summary up to and including each date.

    Each window partition holds one row per calendar day, regardless of the number of measurements.
    """
    date_window = Window.partitionBy("feature").orderBy("recorded_on")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count = F.col("value_count")
    running_count = F.col("count_so_far")
    running_df = (
        merge_summaries(daily_df, ["recorded_on"])
        .withColumn("count_so_far", F.sum(count).over(running_window))
        .withColumn(
            "mean_so_far",
            F.try_divide(
                F.sum(count * F.col("mean")).over(running_window), running_count
            ),
        )
        .withColumn("step", F.col("mean") - F.lag("mean_so_far").over(date_window))
    )
    correction = (
        F.col("step")
        * F.col("step")
        * count
        * F.try_divide(running_count - count, running_count)
    )
    sum_of_squares = F.sum(
        _sum_squared_deviations() + F.coalesce(correction, F.lit(0.0))
    ).over(running_window)
    return _correct_constant_features(
        running_df.select(
            F.col("recorded_on").alias("as_of"),
            "feature",
            running_count.alias("value_count"),
            F.col("mean_so_far").alias("mean"),
            _sample_stddev(sum_of_squares, running_count).alias("std"),
            F.min("min").over(running_window).alias("min"),
            F.max("max").over(running_window).alias("max"),
        )
    )
