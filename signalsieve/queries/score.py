"""Jobs that score the collisions with stored models."""

from pyspark.sql import DataFrame, SparkSession

from signalsieve.models import comparison, linear, trees
from signalsieve.operators.cleaning import filter_scorable, filter_valid
from signalsieve.schema import ID
from signalsieve.sources.tables import read_table


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linear model's margin, probability and class for every scorable collision."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "collisions"))
    return linear.score(scorable_df, read_table(spark, data_dir, "linear_models"), [ID])


def score_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's probability and class for every scorable collision."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "collisions"))
    return trees.score(
        scorable_df, read_table(spark, data_dir, "tree_nodes"), [ID]
    ).drop("margin")


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy and ROC AUC of all stored models on the labelled collisions."""
    return comparison.compare_stored_models(
        filter_valid(read_table(spark, data_dir, "collisions")),
        read_table(spark, data_dir, "linear_models"),
        read_table(spark, data_dir, "tree_nodes"),
    )


def tree_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled collisions per leaf of the stored trees to find empty or stale leaves."""
    valid_df = filter_valid(read_table(spark, data_dir, "collisions"))
    return trees.leaf_profile(valid_df, read_table(spark, data_dir, "tree_nodes"))


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten signal candidates in each batch, ranked by linear model margin."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "collisions", "batch_id"))
    return linear.top_rows_by_margin(
        scorable_df, read_table(spark, data_dir, "linear_models"), "batch_id"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in each linear model's loss when a feature is replaced by its mean."""
    valid_df = filter_valid(read_table(spark, data_dir, "collisions"))
    return linear.compute_feature_ablation(
        valid_df, read_table(spark, data_dir, "linear_models")
    )
