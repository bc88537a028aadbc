"""Deploy the best of several classifiers and use it to score incoming lines."""

import dataclasses
import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.models.catalog import ModelSpec
from signalsieve.models.training import SIGNAL_THRESHOLD
from signalsieve.operators import curves, lines
from signalsieve.operators.scaling import Scaler, with_vector
from signalsieve.plans import preparation, suites
from signalsieve.schema import FEATURES
from signalsieve.sources import storage
from signalsieve.sources.run_log import RunLog
from signalsieve.sources.tables import overwrite

CURRENT_FILE = "current.json"

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Deployed:
    """A fitted model and the scaler applied to its training data."""

    name: str
    test_roc_auc: float | None
    scaler: Scaler
    model: Model


@dataclasses.dataclass(frozen=True)
class ClassificationResult:
    """Scored lines, and rejected lines with their text and reason, read back from storage."""

    scored: DataFrame
    set_aside: DataFrame


def deploy_best(
    specs: Sequence[ModelSpec], prepared_dir: str, run_log: RunLog, folder: str
) -> suites.Outcome:
    """Train and log the candidates, and save the one with the highest test ROC AUC in ``folder``.

    Ties are broken by name. The model is saved under a new name, and then a small manifest that
    holds the scaler is updated to point to it. Readers therefore see either the old model and
    scaler or the new ones, never a mix.
    """
    spark = run_log.spark
    outcome = suites.run_suite(
        specs, *preparation.read_splits(spark, prepared_dir), "full", run_log
    )
    entries = outcome.entries or outcome.complete().entries
    best = min(entries, key=lambda entry: (-(entry["roc_auc"] or 0), entry["model"]))
    manifest = {
        "name": best["model"],
        "test_roc_auc": best["roc_auc"],
        "scaler": dataclasses.asdict(preparation.read_scaler(spark, prepared_dir)),
        "model": f"model-{uuid.uuid4().hex}",
    }
    outcome.models[best["model"]].save(storage.join_path(folder, manifest["model"]))
    storage.replace_json(spark, storage.join_path(folder, CURRENT_FILE), manifest)
    log.info("Deployed %s, with a test ROC area of %s", best["model"], best["roc_auc"])
    return outcome


def load(spark: SparkSession, folder: str) -> Deployed:
    """Load the model deployed in ``folder``, with everything needed for scoring."""
    storage.require_exists(
        spark, storage.join_path(folder, CURRENT_FILE), "deployed model"
    )
    manifest = storage.read_json(spark, storage.join_path(folder, CURRENT_FILE))
    model = DefaultParamsReader.loadParamsInstance(
        storage.join_path(folder, manifest["model"]), spark
    )
    return Deployed(
        manifest["name"], manifest["test_roc_auc"], Scaler(**manifest["scaler"]), model
    )


def classify_lines(
    raw_lines: DataFrame, deployed: Deployed, path: str, keep: Sequence[str]
) -> ClassificationResult:
    """Score each line with valid features, regardless of its label, in one pass and one commit.

    Output goes to the ``verdict=accepted`` and ``verdict=rejected`` partitions under ``path``.
    """
    # Zero-fill invalid lines so they can go through the model, to avoid parsing all lines twice.
    parsed_df = lines.parse_features(raw_lines, keep).fillna(0.0, list(FEATURES))
    predictions = deployed.model.transform(
        with_vector(deployed.scaler.transform(parsed_df))
    )
    is_valid = F.col("reason").isNull()
    # A linear model returns NaN when terms overflow in both directions; fall back to the threshold.
    probability = F.nanvl(
        curves.positive_class_output(vector_to_array("probability")),
        F.lit(SIGNAL_THRESHOLD),
    )
    classified_df = predictions.select(
        *keep,
        F.lit(deployed.name).alias("model"),
        F.lit(deployed.test_roc_auc).cast("double").alias("test_roc_auc"),
        F.when(is_valid, probability).alias("probability"),
        "line_text",
        "reason",
        F.when(is_valid, "accepted").otherwise("rejected").alias("verdict"),
    ).withColumn("prediction", (F.col("probability") > SIGNAL_THRESHOLD).cast("double"))
    written_df = overwrite(classified_df, path, partition_by=["verdict"])
    rejected_df = lines.rejected(written_df).select(*keep, "line_text", "reason")
    return ClassificationResult(lines.accepted(written_df), rejected_df)
