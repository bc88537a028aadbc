"""Score rows with stored logistic regression models.

Each model is stored as a row with ``model``, ``intercept`` and the arrays ``centers``, ``scales``
and ``weights``. Its margin is the intercept plus the sum of weight * (value - center) / scale over
all features. Features with scale 0 contribute 0. Input rows must have finite feature values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.functions.numbers import nested_literal, log_loss, sigmoid
from signalsieve.operators.joins import (
    SHARD,
    replicate_across_shards,
    assign_shard,
    get_shuffle_partitions,
)
from signalsieve.operators.summaries import posexplode_columns, column_name_at
from signalsieve.schema import FEATURES, ID, LABEL
from signalsieve.sources.tables import on_all_cores, create_small_dataframe

MODEL_SCHEMA = (
    "model string, intercept double, "
    "centers array<double>, scales array<double>, weights array<double>"
)
TERMS = ("intercept", *FEATURES)
MAX_FETCHED_MODELS = 1_000

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LinearModel:
    """The parameters of a logistic regression model, stored as one row of a model table."""

    intercept: float
    centers: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]

    @property
    def slopes(self) -> list[float]:
        """The weights for unscaled features."""
        pairs = zip(self.weights, self.scales)
        return [weight / scale if scale else 0.0 for weight, scale in pairs]

    @property
    def coefficients(self) -> list[float]:
        """The intercept and weights for raw (uncentred and unscaled) features."""
        return [self.intercept - np.dot(self.slopes, self.centers), *self.slopes]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute the margins for a feature matrix within a task.

        Accumulates by column because a matrix product might round identical rows differently.
        """
        margins = np.full(len(features), self.intercept)
        for column, center, slope in zip(features.T, self.centers, self.slopes):
            margins += slope * (column - center)
        return margins


def create_model_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Create a model table with one row per named model."""
    rows = ((name, *astuple(model)) for name, model in models.items())
    return create_small_dataframe(spark, rows, MODEL_SCHEMA)


def collect_if_small(models: DataFrame) -> dict[str, LinearModel] | None:
    """Collect the models by name, or return None if the table exceeds MAX_FETCHED_MODELS rows."""
    columns = ["model", *(field.name for field in fields(LinearModel))]
    collected = models.select(columns).take(MAX_FETCHED_MODELS + 1)
    if len(collected) > MAX_FETCHED_MODELS:
        return None
    return {name: LinearModel(*parameters) for name, *parameters in collected}


def _cross_join_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join rows with models, adding ``center_`` and ``slope_`` columns for each feature.

    Up to MAX_FETCHED_MODELS models are inlined in the query plan as a literal to avoid a shuffle.
    Larger model tables stay on the executors and are replicated and joined by shard. Flat columns,
    unlike array lookups, keep the generated scoring code small enough for the JVM to compile.
    """
    flat_models = models.selectExpr(
        "model",
        "intercept",
        *(f"centers[{index}] AS center_{name}" for index, name in enumerate(FEATURES)),
        *(
            f"coalesce(try_divide(weights[{index}], scales[{index}]), 0D) AS slope_{name}"
            for index, name in enumerate(FEATURES)
        ),
    )
    collected = flat_models.take(MAX_FETCHED_MODELS + 1)
    if len(collected) <= MAX_FETCHED_MODELS:
        literal = nested_literal(
            [row.asDict() for row in collected],
            f"array<{flat_models.schema.simpleString()}>",
        )
        return rows.select("*", F.inline(literal))
    num_shards = get_shuffle_partitions(rows)
    replicated_models = replicate_across_shards(flat_models, num_shards).hint("merge")
    return assign_shard(rows, ID, num_shards).join(replicated_models, SHARD).drop(SHARD)


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum, since Catalyst's planning time doubles per chained addition."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _margin() -> Column:
    terms = [f"slope_{name} * ({name} - center_{name})" for name in FEATURES]
    return F.expr(f"intercept + {_balanced_sum_sql(terms)}")


def score(rows: DataFrame, models: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute ``margin``, ``probability`` and ``prediction`` for each row and model.

    Supports both batch and streaming input.
    """
    margins = _cross_join_models(rows, models).select(
        *keep, "model", _margin().alias("margin")
    )
    margin = F.col("margin")
    return margins.withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("double")}
    )


def top_rows_by_margin(
    rows: DataFrame, models: DataFrame, group_col: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` rows by margin per group and model, breaking ties by lowest id.

    Spark also applies the rank limit before the shuffle, so a skewed group sends only ``count``
    rows per input partition to its task.
    """
    rank_window = Window.partitionBy(group_col, "model").orderBy(F.desc("margin"), ID)
    return (
        score(rows, models, [group_col, ID, LABEL])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select("model", group_col, "place", ID, LABEL, "margin")
    )


def compute_feature_ablation(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's mean log loss at baseline and with each feature in turn set to its mean."""
    means = rows.selectExpr(
        *(f"coalesce(avg({name}), 0D)" for name in FEATURES)
    ).first()
    margin_deltas = [
        f"slope_{name} * ({mean!r}D - {name})" for name, mean in zip(FEATURES, means)
    ]
    label, margin = F.col(LABEL), F.col("margin")
    losses = (
        _cross_join_models(on_all_cores(rows), models)
        .withColumn("margin", _margin())
        .withColumn("loss", log_loss(margin, label))
        .select("*", posexplode_columns(margin_deltas))
        .groupBy("model", "position")
        .agg(
            F.avg("loss").alias("base_log_loss"),
            F.avg(log_loss(margin + F.col("value"), label)).alias("ablated_log_loss"),
        )
    )
    feature = column_name_at("position").alias("feature")
    return losses.select("model", feature, "base_log_loss", "ablated_log_loss")
