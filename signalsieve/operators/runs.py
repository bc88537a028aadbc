"""Validation and analysis of the run log, whose fields are ingested as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.text import parse_finite_number, is_blank, is_local_time
from signalsieve.operators.ordering import (
    exact_medians,
    running_counts,
    running_maximum,
)
from signalsieve.schema import LOG_KEY, LOG_METRICS, LOG_NUMERIC_COLUMNS, quoted
from signalsieve.sources.scratch import materialize

# Weighted recall equals accuracy by definition; this tolerance allows for rounding in the log.
RECALL_TOLERANCE = 0.00001


def is_header() -> Column:
    """Return a predicate matching header lines repeated within the log."""
    return F.col("run_time").eqNullSafe("run_time")


def has_key() -> Column:
    """Return a predicate matching entries whose run and model key columns are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LOG_KEY))


def extra_columns(log_df: DataFrame) -> list[Column]:
    """Return the columns outside the standard log schema, quoted to support arbitrary names."""
    names = (
        name
        for name in log_df.columns
        if name not in ("entry_id", *LOG_KEY, *LOG_NUMERIC_COLUMNS)
    )
    return [F.col(quoted(name)) for name in names]


def coerce_numeric_columns(log_df: DataFrame, all_columns: bool = False) -> DataFrame:
    """Cast the seven numeric log columns to double; unparsable or non-finite values become null."""
    numeric_columns = (
        parse_finite_number(F.col(name).cast("string")).alias(name)
        for name in LOG_NUMERIC_COLUMNS
    )
    return log_df.select(
        "entry_id",
        *LOG_KEY,
        *numeric_columns,
        *(extra_columns(log_df) if all_columns else ()),
    )


def audit(log_df: DataFrame) -> DataFrame:
    """Return one row per invalid field, with the first validation check it fails."""
    log_df = log_df.select(
        "entry_id",
        *(F.col(name).cast("string") for name in LOG_KEY + LOG_NUMERIC_COLUMNS),
    )
    accuracy = parse_finite_number(F.col("accuracy"))
    fields_df = log_df.withColumns(
        {
            "is_header": is_header(),
            "sound_accuracy": F.when(accuracy.between(0, 1), accuracy),
        }
    ).unpivot(
        ["entry_id", "is_header", "sound_accuracy"],
        [*LOG_KEY, *LOG_NUMERIC_COLUMNS],
        "column_name",
        "text",
    )
    name = F.col("column_name")
    text = F.col("text")
    value = F.col("value")
    differs_from_accuracy = F.abs(value - F.col("sound_accuracy")) > RECALL_TOLERANCE
    problem = (
        F.when(F.col("is_header"), F.when(name == "run_time", "header"))
        .when(text.isNull() | is_blank(text), "missing")
        .when((name == "run_time") & ~is_local_time(F.trim(text)), "bad_time")
        .when(name.isin(*LOG_KEY), None)
        .when(value.isNull(), "not_a_number")
        .when((value < 0) | (name.isin(*LOG_METRICS) & (value > 1)), "out_of_range")
        .when(
            (name == "weighted_recall") & differs_from_accuracy, "differs_from_accuracy"
        )
    )
    return (
        fields_df.withColumn("value", parse_finite_number(text))
        .select("entry_id", "column_name", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def get_latest_valid_runs(log_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest entry per run and model, then keep those with ROC AUC in [0, 1].

    ``train_seconds`` is null unless it is positive.
    """
    latest_df = (
        coerce_numeric_columns(log_df.filter(has_key()))
        .groupBy(*LOG_KEY)
        .agg(
            F.max("entry_id").alias("entry_id"),
            F.max_by("train_seconds", "entry_id").alias("train_seconds"),
            F.max_by("roc_auc", "entry_id").alias("roc_auc"),
        )
    )
    train_seconds = F.when(F.col("train_seconds") > 0, F.col("train_seconds"))
    return latest_df.filter(F.col("roc_auc").between(0, 1)).select(
        "entry_id", "mode", "model", train_seconds.alias("train_seconds"), "roc_auc"
    )


def _best_entry_id() -> Column:
    """Aggregate valid runs to the entry ID with the highest ROC AUC; ties go to the earliest."""
    return F.min(F.struct((-F.col("roc_auc")).alias("shortfall"), "entry_id"))[
        "entry_id"
    ]


def annotate_entries(log_df: DataFrame) -> DataFrame:
    """Annotate each entry with its invalid field count and flag the best run per mode and model."""
    problems_df = (
        audit(log_df)
        .groupBy("entry_id")
        .agg(F.count("*").cast("int").alias("problem_count"))
    )
    best_df = (
        get_latest_valid_runs(log_df)
        .groupBy("mode", "model")
        .agg(_best_entry_id().alias("entry_id"))
    )
    return (
        coerce_numeric_columns(log_df)
        .select("entry_id", "mode", "model", "accuracy", "roc_auc")
        .join(problems_df, "entry_id", "left")
        .join(
            best_df.select("entry_id", F.lit(True).alias("is_best")), "entry_id", "left"
        )
        .fillna({"problem_count": 0, "is_best": False})
    )


def build_leaderboard(runs_df: DataFrame) -> DataFrame:
    """Rank the models in each mode by their best ROC AUC; ties get the same rank."""
    model_stats_df = runs_df.groupBy("mode", "model").agg(
        F.count("*").alias("run_count"),
        F.max("roc_auc").alias("best_roc_auc"),
        F.avg("roc_auc").alias("mean_roc_auc"),
        _best_entry_id().alias("best_entry_id"),
        F.max_by("roc_auc", "entry_id").alias("latest_roc_auc"),
    )
    model_stats_df = materialize(model_stats_df, "model-records")
    counts_df = running_counts(
        model_stats_df, ["mode"], "best_roc_auc", {"models": "true"}, descending=True
    )
    return model_stats_df.join(counts_df, ["mode", "best_roc_auc"]).select(
        *model_stats_df.columns, (F.col("models_before") + 1).cast("int").alias("place")
    )


def compare_sample_to_full(runs_df: DataFrame) -> DataFrame:
    """Return each model's mean ROC AUC per mode and full-to-sample median training time ratio."""
    modes = ("sample", "full")
    timed_df = runs_df.filter(
        F.col("train_seconds").isNotNull() & F.col("mode").isin(*modes)
    )
    timed_df = materialize(timed_df, "timed-runs")

    def when_mode(mode: str, column_name: str) -> Column:
        return F.when(F.col("mode") == mode, F.col(column_name))

    metrics_df = timed_df.groupBy("model").agg(
        *(F.count(when_mode(mode, "roc_auc")).alias(f"{mode}_runs") for mode in modes),
        *(F.avg(when_mode(mode, "roc_auc")).alias(f"{mode}_roc_auc") for mode in modes),
    )
    time_ratio = F.max(when_mode("full", "median")) / F.max(
        when_mode("sample", "median")
    )
    medians_df = exact_medians(timed_df, ["model", "mode"], "train_seconds")
    return metrics_df.join(
        medians_df.groupBy("model").agg(time_ratio.alias("time_ratio")), "model"
    )


def find_pareto_frontier(runs_df: DataFrame) -> DataFrame:
    """Return the runs in each mode that are Pareto-optimal in training time and ROC AUC.

    These have the best ROC AUC for their duration and outperform every faster run, so a running
    maximum finds them without a pairwise comparison.
    """
    timed_df = materialize(
        runs_df.filter(F.col("train_seconds").isNotNull()), "timed-runs"
    )
    running_max_df = running_maximum(timed_df, ["mode"], "train_seconds", "roc_auc")
    best_faster_auc = F.col("roc_auc_before")
    frontier_df = running_max_df.filter(
        best_faster_auc.isNull() | (F.col("roc_auc") > best_faster_auc)
    )
    optimal_runs_df = timed_df.join(
        frontier_df, ["mode", "train_seconds", "roc_auc"], "left_semi"
    )
    return optimal_runs_df.select(*timed_df.columns)
