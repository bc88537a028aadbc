"""Train MLlib classifiers reproducibly and evaluate them.

Input rows have an id, a label of 0 or 1, and either finite feature columns or one feature vector.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.concurrency import map_concurrently
from signalsieve.models import boosting
from signalsieve.models.catalog import ModelSpec
from signalsieve.operators import confusion, curves
from signalsieve.operators.scaling import VECTOR_COLUMN, with_vector
from signalsieve.operators.wide_curves import compute_wide_curves
from signalsieve.schema import FEATURES, ID, LABEL, SEED
from signalsieve.sources.scratch import cached

MAX_ROWS_PER_PARTITION = 250_000
SIGNAL_THRESHOLD = 0.5

# Declaring the number of classes in the metadata saves each fit a pass to infer it.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""

    def __init__(self, model: str, rows: int) -> None:
        super().__init__(
            f"{model} needs both classes, but its {rows} train rows lack one"
        )


def select_training_columns(rows: DataFrame) -> DataFrame:
    """Select the columns required for training and evaluation."""
    return rows.select(
        ID, LABEL, *([VECTOR_COLUMN] if VECTOR_COLUMN in rows.columns else FEATURES)
    )


def _ensure_feature_vector(rows: DataFrame) -> DataFrame:
    return rows if VECTOR_COLUMN in rows.columns else with_vector(rows)


@dataclass(frozen=True)
class Census:
    """A dataset's row count, positive count and order-independent checksum."""

    rows: int
    positives: int
    checksum: int

    @classmethod
    def take(cls, rows: DataFrame) -> "Census":
        """Compute the counts and checksum in a single pass."""
        agg_exprs = (
            "count(*)",
            f"count_if({LABEL} = 1)",
            "coalesce(bit_xor(xxhash64(*)), 0)",
        )
        return cls(*select_training_columns(rows).selectExpr(*agg_exprs).first())

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return 0 < self.positives < self.rows


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is partitioned, sorted and cached for fitting."""

    vectors: DataFrame
    census: Census

    def fit(self, spec: ModelSpec, seed: int = SEED) -> Model:
        """Fit one classifier."""
        if not self.census.has_both_classes:
            raise MissingClassError(spec.name, self.census.rows)
        if boosting.is_applicable(spec, self.vectors, self.census.rows):
            return boosting.fit(spec.estimator(seed), self.vectors, self.census.rows)
        return spec.estimator(seed).fit(self.vectors)


@dataclass(frozen=True)
class TrainTestData:
    """A training set and its cached test set."""

    train: TrainingSet
    test: DataFrame
    test_census: Census


def partition_count(rows: int) -> int:
    """Return the number of partitions for a training set of the given size.

    Each pass has a per-row cost and a per-task overhead, so the count initially grows with the
    square root of the row count, in powers of two. Once partitions reach MAX_ROWS_PER_PARTITION,
    it grows linearly.
    """
    sqrt_partitions = 1 << (math.isqrt(rows) // 80).bit_length()
    return max(sqrt_partitions, math.ceil(rows / MAX_ROWS_PER_PARTITION))


@contextmanager
def training_set(
    rows: DataFrame, census: Census | None = None
) -> Iterator[TrainingSet]:
    """Prepare and cache training data for reuse across fits.

    MLlib samples per partition for bagging and bin edges. Partitioning and sorting by id makes
    models depend only on the data and the seed, not on file layout, core count or executor loss.
    """
    census = census or Census.take(rows)
    partitioned = select_training_columns(rows).repartition(
        partition_count(census.rows), ID
    )
    label = F.col(LABEL).alias(LABEL, metadata=BINARY_LABEL_METADATA)
    with cached(
        _ensure_feature_vector(partitioned.sortWithinPartitions(ID)).select(
            label, VECTOR_COLUMN
        )
    ) as vectors:
        yield TrainingSet(vectors, census)


@contextmanager
def held_sides(train: DataFrame, test: DataFrame) -> Iterator[TrainTestData]:
    """Cache the training and test sets for reuse across models."""
    with cached(select_training_columns(test)) as cached_test:
        split_stats = map_concurrently(
            train.sparkSession, Census.take, [train, cached_test]
        )
        with training_set(train, split_stats[0]) as cached_train:
            # Materialize the cache now to exclude that work from the first model's timing.
            cached_train.vectors.count()
            yield TrainTestData(cached_train, cached_test, split_stats[1])


def fit_classifiers(specs: Sequence[ModelSpec], rows: DataFrame) -> dict[str, Model]:
    """Fit several classifiers on the same data and return the models by name."""
    with training_set(rows) as cached_train:
        return {spec.name: cached_train.fit(spec) for spec in specs}


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Return id, label, positive-class ``probability`` and ``raw`` output, and ``prediction``."""
    scored = model.transform(
        _ensure_feature_vector(select_training_columns(rows))
    ).select(
        ID,
        LABEL,
        curves.positive_class_output(vector_to_array("probability")).alias(
            "probability"
        ),
        curves.positive_class_output(vector_to_array("rawPrediction")).alias("raw"),
    )
    return scored.withColumn(
        "prediction", F.expr(f"double(probability > {SIGNAL_THRESHOLD})")
    )


def measure(
    predictions: DataFrame, rank_by: str = "probability"
) -> dict[str, float | None]:
    """Compute all evaluation metrics for one model's predictions from an exact curve.

    With ``rank_by='raw'`` the AUCs match the defaults of MLlib's evaluator. A single tree's raw
    output is a leaf's row count, which ranks large leaves above pure ones and understates the AUCs.
    """
    auc_exprs = {
        "roc_auc": curves.roc_area(),
        "pr_auc": curves.pr_area(),
        "average_precision": curves.average_precision(),
    }
    aggregates = (
        compute_wide_curves(
            predictions.select(LABEL, *dict.fromkeys(["probability", rank_by])),
            "output",
        )
        .groupBy("output")
        .agg(
            *curves.confusion_counts_at(SIGNAL_THRESHOLD),
            *(auc_exprs[name].alias(name) for name in auc_exprs),
        )
    )
    metrics = confusion.class_metrics(aggregates, ["output", *auc_exprs])
    by_output = {row.output: row.asDict() for row in metrics.collect()}
    if not by_output:
        return {**dict.fromkeys(metrics.columns), "row_count": 0}
    return {
        **by_output["probability"],
        **{name: by_output[rank_by][name] for name in auc_exprs},
    }
