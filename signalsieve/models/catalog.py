"""Classifier definitions and their hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from signalsieve.schema import SEED

REG_PARAM = 0.01


@dataclass(frozen=True)
class ModelSpec:
    """An MLlib classifier, its hyperparameters and its name in the run log."""

    name: str
    family: type[Estimator]
    settings: Mapping[str, Any]

    def variant(self, name: str, **overrides: Any) -> "ModelSpec":
        """Return a copy of this spec with a new name and the given hyperparameter overrides."""
        return replace(self, name=name, settings={**self.settings, **overrides})

    def estimator(self, seed: int = SEED) -> Estimator:
        """Create an estimator, seeded explicitly because PySpark's default varies by process."""
        estimator = self.family(**self.settings)
        return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


# Run log names and hyperparameters for each model. Logged results are comparable by name.
LOGISTIC = ModelSpec(
    "LogisticRegression", LogisticRegression, {"maxIter": 30, "regParam": REG_PARAM}
)
TREE = ModelSpec("DecisionTree", DecisionTreeClassifier, {"maxDepth": 6})
FOREST = ModelSpec(
    "RandomForest", RandomForestClassifier, {"numTrees": 30, "maxDepth": 8}
)
BOOSTED = ModelSpec("GBTClassifier", GBTClassifier, {"maxIter": 20, "maxDepth": 5})
FULL_LOGISTIC = LOGISTIC.variant("LogisticRegression_FULL", maxIter=40)
FULL_TREE = TREE.variant("DecisionTree_FULL")
LIGHT_FOREST = FOREST.variant(
    "RandomForest_FULL_light", numTrees=20, maxDepth=6, featureSubsetStrategy="sqrt"
)
LIGHT_BOOSTED = BOOSTED.variant("GBTClassifier_FULL_light", maxIter=10, maxDepth=4)

SUITES = {
    "all": (LOGISTIC, TREE, FOREST, BOOSTED),
    "logistic-and-tree": (FULL_LOGISTIC, FULL_TREE),
    "light-ensembles": (LIGHT_FOREST, LIGHT_BOOSTED),
}
