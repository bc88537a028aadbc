"""Ensemble a run's models by averaging probabilities, and compare the blend with the best model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.operators import curves
from signalsieve.operators.joins import join_lookup
from signalsieve.schema import ID, LABEL, RUN_MODEL_KEY
from signalsieve.sources.scratch import materialize


def blend(predictions: DataFrame) -> DataFrame:
    """Return the mean score, ``blend``, per run and collision.

    Only collisions scored by all of the run's models with a consistent label are included.
    Predictions are deduplicated to the latest per model and collision, breaking ties by highest
    score, then highest label. ``members`` is sorted by ascending score so that the floating-point
    sum is deterministic.
    """
    scored = curves.scored_predictions(predictions).filter(F.col("score").between(0, 1))
    member_counts = scored.groupBy("run_id").agg(
        F.count_distinct("model").alias("member_count")
    )
    latest_record = F.max(F.struct("scored_at", "score", LABEL))
    deduplicated = scored.groupBy(*RUN_MODEL_KEY, ID).agg(latest_record.alias("kept"))
    collisions = deduplicated.groupBy("run_id", ID).agg(
        F.avg(f"kept.{LABEL}").alias(LABEL),
        F.sort_array(F.collect_list(F.struct("kept.score", "model"))).alias("members"),
    )
    joined = join_lookup(
        collisions, materialize(member_counts, "members"), ["run_id"], spread_by=ID
    )
    complete = joined.filter(
        (F.size("members") == F.col("member_count")) & F.col(LABEL).isin(0, 1)
    )
    score_sum = F.aggregate("members.score", F.lit(0.0), lambda acc, score: acc + score)
    return complete.select(
        "run_id", ID, LABEL, (score_sum / F.size("members")).alias("blend"), "members"
    )


def compare_with_best_member(blended: DataFrame) -> DataFrame:
    """Return the ROC AUC of the blend and of the best individual model for each run.

    Only runs with multiple models and both classes are included. Models are ranked by their exact
    concordant pair count, with ties broken by name. ``blended`` is read twice, so materialize it
    first.
    """
    blend_entry = F.struct(
        F.col("blend").alias("score"), F.lit(None).cast("string").alias("model")
    )
    scored = blended.filter(F.size("members") > 1).select(
        "run_id", LABEL, F.inline(F.concat("members", F.array(blend_entry)))
    )
    doubled_pair_count = (
        "sum(cast(negatives AS decimal(18, 0)) * (2 * positives_before + positives))"
    )
    auc_by_model = (
        curves.compute_class_curve(scored, RUN_MODEL_KEY)
        .groupBy(*RUN_MODEL_KEY)
        .agg(
            curves.row_count().alias("row_count"),
            curves.roc_area().alias("area"),
            F.expr(f"-{doubled_pair_count} AS rank"),
        )
    )
    is_member = F.col("model").isNotNull()
    best_member = F.min(F.when(is_member, F.struct("rank", "model", "area")))
    return (
        auc_by_model.filter(F.col("area").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("model").cast("int").alias("member_count"),
            F.max("row_count").alias("row_count"),
            F.max(F.when(~is_member, F.col("area"))).alias("blend_roc_auc"),
            best_member["model"].alias("best_model"),
            best_member["area"].alias("best_roc_auc"),
        )
    )
