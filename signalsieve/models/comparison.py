"""Compare stored linear and tree models on the same labelled dataset."""

import functools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.arrays import to_matrix, register_pickle_by_value
from signalsieve.models import linear, trees
from signalsieve.operators.curves import compute_class_curve, roc_area, row_count
from signalsieve.operators.wide_curves import compute_wide_curves
from signalsieve.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources.scratch import materialize

MAX_MODELS_PER_TASK = 32

register_pickle_by_value(__name__)


def _compute_margins(
    models: Mapping[str, linear.LinearModel | trees.Ensemble], batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    features = to_matrix(batch, FEATURES)
    return {name: model.margins(features) for name, model in models.items()}


def _compute_margin_curves(
    rows: DataFrame, linear_models: DataFrame, tree_nodes: DataFrame
) -> DataFrame:
    """Compute each model's class curve from its margins.

    A small set of models is scored and aggregated in the same tasks. For larger sets, the scores
    are materialized first.
    """
    collected = linear.collect_if_small(linear_models), trees.fetch_if_small(tree_nodes)
    if None not in collected and sum(map(len, collected)) <= MAX_MODELS_PER_TASK:
        scorer = functools.partial(_compute_margins, collected[0] | collected[1])
        return compute_wide_curves(rows.select(*MEASUREMENT_COLUMNS), "model", scorer)

    scores = (
        linear.score(rows, linear_models, [LABEL])
        .union(trees.score(rows, tree_nodes, [LABEL]))
        .select("model", LABEL, F.col("margin").alias("score"))
    )
    return compute_class_curve(materialize(scores, "scores"), ["model"])


def compare_stored_models(
    rows: DataFrame, linear_models: DataFrame, tree_nodes: DataFrame
) -> DataFrame:
    """Compute each model's accuracy and exact ROC AUC on ``rows``, which must all be valid."""
    correct_count = F.expr("sum(if(score > 0, positives, negatives))")
    metrics = (
        _compute_margin_curves(rows, linear_models, tree_nodes)
        .groupBy("model")
        .agg(
            row_count().alias("row_count"),
            (correct_count / row_count()).alias("accuracy"),
            roc_area().alias("roc_auc"),
        )
    )
    model_names = (
        linear_models.select("model").union(tree_nodes.select("model")).distinct()
    )
    return model_names.join(metrics, "model", "left").fillna(0, ["row_count"])
