"""Classification metrics, all derived from a single aggregation of confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.numbers import is_binary, ratio_or_zero
from signalsieve.operators.joins import join_lookup
from signalsieve.schema import ID, LABEL, RUN_MODEL_KEY
from signalsieve.sources.scratch import materialize

# Confusion matrix cells, indexed by 2 * prediction + label.
OUTCOMES = ("tn", "fn", "fp", "tp")


def filter_binary_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are each 0 or 1."""
    return predictions.filter(is_binary(LABEL) & is_binary("prediction"))


def outcome() -> Column:
    """Return the index into OUTCOMES for a row with a binary label and prediction."""
    return (2 * F.col("prediction") + F.col(LABEL)).cast("int")


def verdict() -> Column:
    """Encode a binary prediction's timestamp and outcome as one sort key for deduplication.

    The maximum key identifies the latest record, breaking ties by highest prediction, then
    highest label. The outcome index is the key modulo 4.
    """
    since_epoch = F.col("scored_at") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    microseconds = (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
    return len(OUTCOMES) * microseconds + outcome()


def accuracy() -> Column:
    """Compute accuracy from the columns returned by ``outcome_counts``."""
    return F.expr("try_divide(tp + tn, tp + fp + fn + tn)")


def outcome_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fn``, ``fp`` and ``tp`` per group, over binary labels and predictions."""
    counts = (
        F.count_if(outcome() == index).alias(name)
        for index, name in enumerate(OUTCOMES)
    )
    return filter_binary_predictions(predictions).groupBy(*group_cols).agg(*counts)


def roll_up_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum confusion counts over coarser groups."""
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in OUTCOMES)
    )


def unpivot_confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including cells with a zero count."""

    def build_cell(label: int, prediction: int) -> Column:
        count = F.col(OUTCOMES[2 * prediction + label])
        label_total = F.col(OUTCOMES[label]) + F.col(OUTCOMES[2 + label])
        return F.struct(
            F.lit(float(label)).alias(LABEL),
            F.lit(float(prediction)).alias("prediction"),
            count.alias("row_count"),
            F.try_divide(count, label_total).alias("share_of_label"),
        )

    cells = [build_cell(label, prediction) for label in (0, 1) for prediction in (0, 1)]
    return counts.select(*group_cols, F.inline(F.array(*cells)))


def class_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, support-weighted precision, recall and F1, and the positive-class F1."""
    tn, fn, fp, tp = (F.col(name) for name in OUTCOMES)
    total = tn + fn + fp + tp

    def weight_by_support(signal_metric: Column, background_metric: Column) -> Column:
        return F.try_divide(
            (tp + fn) * signal_metric + (tn + fp) * background_metric, total
        )

    def compute_f1(correct: Column) -> Column:
        return ratio_or_zero(2 * correct, 2 * correct + fp + fn)

    precision = weight_by_support(
        ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)
    )
    recall = weight_by_support(ratio_or_zero(tp, tp + fn), ratio_or_zero(tn, tn + fp))
    return counts.select(
        *group_cols,
        total.alias("row_count"),
        accuracy().alias("accuracy"),
        precision.alias("weighted_precision"),
        recall.alias("weighted_recall"),
        weight_by_support(compute_f1(tp), compute_f1(tn)).alias("f1_weighted"),
        compute_f1(tp).alias("f1_binary"),
    )


def errors_by_batch(predictions: DataFrame, collisions: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per model and production batch.

    Unmatched collisions get a null ``batch_id``. Predictions are pre-aggregated by collision and
    model, so a repeatedly scored collision contributes only one row per model to the join.
    Model totals are rolled up from the batch counts.
    """
    per_collision = outcome_counts(predictions, [ID, "model"])
    with_batch = per_collision.join(collisions.select(ID, "batch_id"), ID, "left")
    per_batch = materialize(
        roll_up_counts(with_batch, ["model", "batch_id"]), "batch-outcomes"
    )
    per_model = roll_up_counts(per_batch, ["model"]).select(
        "model", accuracy().alias("model_accuracy")
    )
    with_accuracy = per_batch.withColumn("accuracy", accuracy())
    return join_lookup(
        with_accuracy, per_model, ["model"], spread_by="batch_id"
    ).select("model", "batch_id", "tp", "fp", "fn", "tn", "accuracy", "model_accuracy")


def compute_mcnemar_table(predictions: DataFrame) -> DataFrame:
    """Build McNemar's contingency table for each model pair in a run, over collisions both scored.

    To avoid a self-join, each collision is reduced to a pattern of per-model correctness flags.
    Identical patterns are counted, and only the distinct ones are exploded into model pairs.
    """
    latest = (
        filter_binary_predictions(predictions)
        .groupBy(*RUN_MODEL_KEY, ID)
        .agg(F.max(verdict()).alias("verdict"))
    )
    correct_outcomes = [OUTCOMES.index("tn"), OUTCOMES.index("tp")]
    is_correct = (
        F.pmod("verdict", F.lit(len(OUTCOMES))).isin(correct_outcomes).alias("is_right")
    )
    patterns = (
        latest.groupBy("run_id", ID)
        .agg(
            F.sort_array(F.collect_list(F.struct("model", is_correct))).alias("pattern")
        )
        .groupBy("run_id", "pattern")
        .agg(F.count("*").alias("collisions"))
    )
    remaining_models = F.slice("pattern", F.col("index") + 2, F.size("pattern"))
    pairs = patterns.select(
        "*", F.posexplode("pattern").alias("index", "a")
    ).withColumn("b", F.explode(remaining_models))

    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    cell_conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    counts = [
        F.sum(F.when(condition, F.col("collisions")).otherwise(0)).alias(name)
        for name, condition in cell_conditions.items()
    ]
    model_cols = [F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")]
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pairs.groupBy("run_id", *model_cols)
        .agg(*counts)
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )
