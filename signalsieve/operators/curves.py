"""ROC and precision-recall curves and their derived metrics.

The curve operators take scored rows, with a ``label`` of 0 or 1 and a finite ``score``, and the
grouping columns that identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.numbers import (
    nested_literal,
    fraction_sort_key,
    is_finite,
    softplus,
)
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.operators.joins import join_lookup
from signalsieve.operators.ordering import running_counts, with_bucket_index
from signalsieve.schema import ID, LABEL
from signalsieve.sources.scratch import materialize

# Quantiles per label for downsampled curves. ROC AUC and PR AUC both integrate over the
# signal rows, so that class gets the finer grid.
THINNING_STEPS = {1: 500, 0: 100}
THINNING_ACCURACY = 10_000

# Metrics over the rows scoring at or above a curve point's threshold.
TP = "(positives_before + positives)"
FP = "(negatives_before + negatives)"
PRECISION = f"({TP} / ({TP} + {FP}))"


def positive_class_output(outputs: Column | str) -> Column:
    """Return the class-1 element of a model output array, or null if it is null or too short."""
    return F.get(outputs, 1)


def scored_predictions(predictions: DataFrame) -> DataFrame:
    """Return labelled predictions with a finite class-1 probability, added as ``score``."""
    scored = filter_labelled(predictions).withColumn(
        "score", positive_class_output("probability")
    )
    return scored.filter(is_finite("score"))


def compute_class_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative class counts, with one curve point per group and distinct score.

    ``positives`` and ``negatives`` count the rows with that score, ``*_before`` the rows with a
    higher score, and ``*_total`` the rows in the whole group.
    """
    class_conditions = {"positives": f"{LABEL} = 1", "negatives": f"{LABEL} = 0"}
    return running_counts(
        scored, group_cols, "score", class_conditions, descending=True
    )


def _counts_by_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return curve points with ``tp`` and ``fp``, the class counts at or above each score."""
    return compute_class_curve(scored, group_cols).selectExpr(
        "*", f"{TP} AS tp", f"{FP} AS fp"
    )


def class_totals() -> list[Column]:
    """Aggregate curve points into a row count for each class."""
    return [
        F.sum("positives").alias("positive_rows"),
        F.sum("negatives").alias("negative_rows"),
    ]


def roc_area() -> Column:
    """Aggregate curve points into ROC AUC, counting ties as half; null if a class is missing.

    Pairs are counted as doubles because the count overflows a bigint at six billion rows.
    """
    concordant_pairs = "sum(negatives * (positives_before + positives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))"
    )


def pr_area() -> Column:
    """Aggregate curve points into trapezoidal PR AUC, extending the first precision to recall 0."""
    previous_precision = (
        "try_divide(positives_before, positives_before + negatives_before)"
    )
    height = f"(coalesce({previous_precision}, {PRECISION}) + {PRECISION}) / 2"
    return F.expr(f"try_divide(sum(positives * {height}), sum(positives))")


def average_precision() -> Column:
    """Aggregate curve points into average precision: the sum of precision times recall gain."""
    return F.expr(f"try_divide(sum(positives * {PRECISION}), sum(positives))")


def row_count() -> Column:
    """Aggregate curve points into the total row count across both classes."""
    return F.expr("sum(positives + negatives)")


def confusion_counts_at(threshold: float) -> list[Column]:
    """Aggregate curve points into confusion counts, predicting 1 for scores above ``threshold``."""
    cells = {
        "tn": ("negatives", "<="),
        "fn": ("positives", "<="),
        "fp": ("negatives", ">"),
        "tp": ("positives", ">"),
    }
    return [
        F.expr(f"sum(if(score {operator} {threshold}D, {count_col}, 0)) AS {name}")
        for name, (count_col, operator) in cells.items()
    ]


def mean_log_loss() -> Column:
    """Aggregate curve points into mean log loss. Scores must be log odds."""
    signal_loss = softplus(-F.col("score"))
    background_loss = softplus(F.col("score"))
    return (
        F.sum(F.col("positives") * signal_loss + F.col("negatives") * background_loss)
        / row_count()
    )


def compute_curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute every point of the ROC and precision-recall curves."""
    return _counts_by_threshold(scored, group_cols).select(
        *group_cols,
        "score",
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("tpr"),
        F.try_divide("fp", "negatives_total").alias("fpr"),
        F.expr(PRECISION).alias("precision"),
    )


def roc_areas(
    scored: DataFrame, group_cols: Sequence[str], scores: dict[str, Column]
) -> DataFrame:
    """Compute ROC AUC for each named score, over the rows where that score is finite.

    Class counts are reported for the first score.
    """
    # Use posexplode: with ``unpivot``, Spark would not reuse the curve's first shuffle exchange.
    exploded_scores = F.posexplode(F.array(*scores.values())).alias("kind", "score")
    unpivoted = scored.select(*group_cols, LABEL, exploded_scores).filter(
        is_finite("score")
    )
    auc_by_kind = (
        compute_class_curve(unpivoted, [*group_cols, "kind"])
        .groupBy(*group_cols, "kind")
        .agg(*class_totals(), roc_area().alias("area"))
    )

    def pivot_metric(kind: int, metric: str) -> Column:
        return F.expr(f"max({metric}) FILTER (WHERE kind = {kind})")

    return auc_by_kind.groupBy(*group_cols).agg(
        *(
            pivot_metric(0, name).alias(name)
            for name in ("positive_rows", "negative_rows")
        ),
        *(pivot_metric(kind, "area").alias(name) for kind, name in enumerate(scores)),
    )


def precision_recall_areas(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute trapezoidal PR AUC and average precision, which differ most when scores tie."""
    return (
        compute_class_curve(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            row_count().alias("row_count"),
            F.sum("positives").alias("positive_rows"),
            pr_area().alias("pr_auc"),
            average_precision().alias("average_precision"),
        )
    )


def best_f1_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes positive-class F1, breaking ties by highest threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    denominator = tp + fp + F.col("positives_total")
    candidate = F.struct(
        fraction_sort_key(tp, denominator).alias("exact"),
        F.col("score").alias("threshold"),
        tp,
        fp,
        (F.col("positives_total") - tp).alias("fn"),
        (2 * tp / denominator).alias("f1_binary"),
    )
    # Skip thresholds that only add false positives, since they cannot improve F1.
    candidate_points = _counts_by_threshold(scored, group_cols).filter(
        F.col("positives") > 0
    )
    best = candidate_points.groupBy(*group_cols).agg(F.max(candidate).alias("best"))
    return best.select(*group_cols, "best.*").drop("exact")


def rejection_points(
    scored: DataFrame,
    group_cols: Sequence[str],
    rejection_factors: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Find the lowest threshold with a false positive rate of at most 1 / ``rejection``."""

    def when_within_fpr_limit(name: str) -> Column:
        return F.when(
            F.col("fp") * F.col("rejection") <= F.col("negatives_total"), F.col(name)
        )

    tp = F.coalesce(F.max(when_within_fpr_limit("tp")), F.lit(0))
    return (
        _counts_by_threshold(scored, group_cols)
        .filter((F.col("positives_total") > 0) & (F.col("negatives_total") > 0))
        .withColumn("rejection", F.explode(F.lit(list(rejection_factors))))
        .groupBy(*group_cols, "rejection")
        .agg(
            F.min(when_within_fpr_limit("score")).alias("threshold"),
            tp.alias("tp"),
            F.coalesce(F.max(when_within_fpr_limit("fp")), F.lit(0)).alias("fp"),
            (tp / F.max("positives_total")).alias("tpr"),
        )
    )


def compute_calibration_bins(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean score with the observed positive rate in equal-width bins over [0, 1]."""
    error = F.col("score") - F.col(LABEL)
    return (
        scored.filter(F.col("score").between(0, 1))
        .withColumn(
            "bin",
            F.least(F.floor(num_bins * F.col("score")), F.lit(num_bins - 1)).cast(
                "int"
            ),
        )
        .groupBy(*group_cols, "bin")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("positive_share"),
            F.avg(error * error).alias("brier"),
        )
    )


def approximate_areas(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC and PR AUC from about a thousand bins per group, without sorting scores.

    Bin edges are approximate quantiles of each class. A score equal to an edge gets its own bin,
    so heavily tied scores are never merged with their neighbours. No bin with mixed scores holds
    more than about 1/500 of the signal, which bounds the ROC AUC error to half of that.
    Groups missing either class are omitted.
    """
    quantiles = [
        F.percentile_approx(
            F.when(F.col(LABEL) == label, F.col("score")),
            nested_literal(
                [step / steps for step in range(steps + 1)], "array<double>"
            ),
            THINNING_ACCURACY,
        )
        for label, steps in THINNING_STEPS.items()
    ]
    edges = F.sort_array(F.array_distinct(F.concat(*quantiles))).alias("edges")
    # Quantile sketches depend on merge order, so materialize them to keep task retries consistent.
    group_edges = materialize(scored.groupBy(*group_cols).agg(edges), "score-edges")
    group_edges = group_edges.filter(F.col("edges").isNotNull())

    with_edges = join_lookup(scored, group_edges, group_cols, spread_by=ID)
    max_edges = sum(steps + 1 for steps in THINNING_STEPS.values())
    with_edges = with_bucket_index(with_edges, "reached", "score", "edges", max_edges)
    is_on_edge = F.get("edges", F.col("reached") - 1).eqNullSafe(F.col("score"))
    bins = with_edges.groupBy(
        *group_cols, (2 * F.col("reached") - is_on_edge.cast("int")).alias("bin")
    ).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )

    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    curve = bins.withColumns(
        {
            f"{name}_before": F.sum(name).over(cumulative_window) - F.col(name)
            for name in ("positives", "negatives")
        }
    )
    return curve.groupBy(*group_cols).agg(
        row_count().alias("row_count"),
        F.count("*").cast("int").alias("point_count"),
        roc_area().alias("roc_auc"),
        pr_area().alias("pr_auc"),
    )
