"""Publish fitted MLlib models to the ``linear_models``, ``tree_nodes`` and ``predictions`` tables.

Published models take unscaled features: any scaler applied to the training data is folded into
the weights and thresholds.
"""

import dataclasses
import functools
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.models.export import TreeNode, create_node_table, extract_nodes
from signalsieve.models.linear import LinearModel, create_model_table
from signalsieve.operators.scaling import Scaler
from signalsieve.schema import FEATURES, ID, LABEL
from signalsieve.sources import storage
from signalsieve.sources.tables import overwrite, get_table_path

IDENTITY_SCALER = Scaler((0.0,) * len(FEATURES), (1.0,) * len(FEATURES))


def load_saved_models(spark: SparkSession, folder: str) -> dict[str, Model]:
    """Load the models that a training run saved in ``folder``, keyed by name."""
    names = storage.list_names(spark, folder)
    if not names:
        raise storage.MissingInputError(
            f"A saved model is missing: nothing at {folder}"
        )
    return {
        name: DefaultParamsReader.loadParamsInstance(
            storage.join_path(folder, name), spark
        )
        for name in names
    }


def _unscale_node(node: TreeNode, scaler: Scaler) -> TreeNode:
    if node.is_leaf:
        return node
    threshold = scaler.unscaled_cut(node.feature_no - 1, node.threshold)
    return dataclasses.replace(node, threshold=threshold)


def publish_models(
    spark: SparkSession,
    models: Mapping[str, Model],
    data_dir: str,
    scaler: Scaler | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the two model tables in ``data_dir`` and return them, read back from storage."""
    scaler = scaler or IDENTITY_SCALER
    linear_models = {}
    node_tables = [create_node_table(spark, "", [])]
    for name, model in models.items():
        if isinstance(model, LogisticRegressionModel):
            weights = model.coefficients.toArray()
            linear_models[name] = LinearModel(
                model.intercept, scaler.centers, scaler.scales, weights
            )
        else:
            nodes = (
                _unscale_node(node, scaler) for node in extract_nodes(spark, model)
            )
            node_tables.append(create_node_table(spark, name, nodes))

    tree_nodes = functools.reduce(DataFrame.union, node_tables)
    return (
        overwrite(
            create_model_table(spark, linear_models),
            get_table_path(data_dir, "linear_models"),
        ),
        overwrite(tree_nodes, get_table_path(data_dir, "tree_nodes")),
    )


def store_predictions(
    models: Mapping[str, Model], test: DataFrame, path: str, run_id: int
) -> DataFrame:
    """Score prepared test rows and write the output as one run of a ``predictions`` table.

    The table is partitioned by run, so rewriting a run overwrites only its own partition.
    Returns the run's rows, read back from storage.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    prediction_dfs = (
        model.transform(test).select(
            F.lit(name).alias("model"),
            ID,
            F.lit(now).cast("timestamp_ntz").alias("scored_at"),
            LABEL,
            "prediction",
            vector_to_array("rawPrediction").alias("raw_prediction"),
            vector_to_array("probability").alias("probability"),
        )
        for name, model in models.items()
    )
    partition_path = storage.join_path(path, f"run_id={run_id:d}")
    return overwrite(functools.reduce(DataFrame.union, prediction_dfs), partition_path)
