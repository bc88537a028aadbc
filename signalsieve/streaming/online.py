"""Online logistic regression, updated once per micro-batch."""

import dataclasses

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalsieve.functions.hashing import is_test
from signalsieve.functions.newton import Problem
from signalsieve.models import logistic
from signalsieve.models.linear import TERMS, LinearModel
from signalsieve.operators.cleaning import filter_valid
from signalsieve.operators.scaling import fit_population_scaler
from signalsieve.schema import FEATURES, ID, MEASUREMENT_COLUMNS
from signalsieve.sources import storage
from signalsieve.sources.tables import create_small_dataframe
from signalsieve.streaming.jobs import StreamingJob

MICRO_BATCH_TOLERANCE = 1e-3


def _create_initial_model() -> Problem:
    """Return zero weights with a weak prior that keeps single-class micro-batch fits finite."""
    dim = len(FEATURES)
    return Problem(
        np.zeros(dim), np.ones(dim), 0, np.zeros(dim + 1), np.identity(dim + 1)
    )


def _learn(model: Problem, train_df: DataFrame) -> Problem:
    row_count = train_df.count()
    if not row_count:
        return model
    if not model.rows:
        scaler = fit_population_scaler(train_df)
        model = dataclasses.replace(
            model, centers=np.array(scaler.centers), scales=np.array(scaler.scales)
        )
    tasks = {
        "online": logistic.FitTask([0], dataclasses.replace(model, rows=row_count))
    }
    initial_weights = (
        {"online": model.anchor}
        if model.rows
        else logistic.estimate_initial_weights(train_df, tasks)
    )
    solution = logistic.minimize(
        train_df, tasks, initial_weights, MICRO_BATCH_TOLERANCE
    )["online"]
    return dataclasses.replace(
        model,
        rows=model.rows + row_count,
        anchor=solution.weights,
        stiffness=solution.curvature,
    )


class OnlineLogistic(StreamingJob):
    """Updates a logistic model with the training rows of each micro-batch and saves it.

    All earlier rows are summarized by their fitted weights and the Hessian of their loss at those
    weights. Each micro-batch is fitted with that quadratic as its penalty (an online Laplace
    approximation), so the model stays close to a batch fit on all rows.
    """

    STREAMS = ("collisions",)

    def start(self, collisions_df: DataFrame) -> list[StreamingQuery]:
        train_df = (
            filter_valid(collisions_df)
            .filter(~is_test())
            .select(ID, *MEASUREMENT_COLUMNS)
        )
        return [self._launch(train_df.writeStream.foreachBatch(self._update), "model")]

    def _update(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        last_micro_batch_id, model = self._latest()
        if micro_batch_id <= last_micro_batch_id:
            return
        with logistic.cache_with_cells(micro_batch_df, F.lit(0)) as train_df:
            model = _learn(model, train_df)
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(model).items()
        }
        storage.write_json(
            self.spark, self._path("models", f"{micro_batch_id:010d}.json"), fields
        )

    def _latest(self) -> tuple[int, Problem]:
        """Return ``(micro_batch_id, model)`` for the latest fully written model."""
        for file_name in reversed(storage.list_names(self.spark, self._path("models"))):
            if fields := storage.read_json(self.spark, self._path("models", file_name)):
                row_count = fields.pop("rows")
                arrays = {field: np.array(value) for field, value in fields.items()}
                return int(file_name.removesuffix(".json")), Problem(
                    rows=row_count, **arrays
                )
        return -1, _create_initial_model()

    def result(self) -> DataFrame:
        _, model = self._latest()
        linear_model = LinearModel(
            model.anchor[0], model.centers, model.scales, model.anchor[1:]
        )
        return create_small_dataframe(
            self.spark,
            ((*term, model.rows) for term in zip(TERMS, linear_model.coefficients)),
            "term string, coefficient double, train_rows bigint",
        )
