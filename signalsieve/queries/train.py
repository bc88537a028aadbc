"""Model training and training diagnostics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.models.catalog import REG_PARAM, SUITES
from signalsieve.models.comparison import compare_stored_models
from signalsieve.models.per_batch import fit_per_batch
from signalsieve.models.training import fit_classifiers, held_sides
from signalsieve.operators import runs, sampling, splitting
from signalsieve.operators.cleaning import filter_valid
from signalsieve.plans import (
    deployment,
    logistic_studies,
    preparation,
    suites,
    tree_studies,
    workflow,
)
from signalsieve.plans.publishing import publish_models, store_predictions
from signalsieve.sources.run_log import RunLog, read_log
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import overwrite, read_table, get_table_path


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(read_table(spark, data_dir, "collisions"))


def _read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return splitting.split_train_test(_read_valid_rows(spark, data_dir))


def _prepare_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    collisions_df = read_table(spark, data_dir, "collisions")
    path = scratch_folder(spark, "sample")
    overwrite(sampling.take_first_rows(collisions_df, sampling.source_order()), path)
    return suites.read_sample(spark, path)


def _create_run_log(spark: SparkSession) -> RunLog:
    return RunLog(spark, scratch_folder(spark, "run-log"))


def _prepare_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepared_dir = scratch_folder(spark, "prepared")
    preparation.prepare(read_table(spark, data_dir, "collisions"), prepared_dir)
    return preparation.read_splits(spark, prepared_dir)


def _prepare_and_train(
    spark: SparkSession, data_dir: str, suite: str
) -> suites.Outcome:
    train_df, test_df = _prepare_splits(spark, data_dir)
    return suites.run_suite(
        SUITES[suite], train_df, test_df, "full", _create_run_log(spark)
    )


def train_suite_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four classifiers on the head sample as a quick check before a full run."""
    train_df, test_df = splitting.split_train_test(_prepare_sample(spark, data_dir))
    outcome = suites.run_suite(
        SUITES["all"], train_df, test_df, "sample", _create_run_log(spark)
    )
    return outcome.complete().metrics(spark)


def train_suite_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the full dataset, then train, evaluate and log all four classifiers."""
    return _prepare_and_train(spark, data_dir, "all").complete().metrics(spark)


def train_full_logistic_and_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the full dataset and train the logistic and tree models, which need few passes."""
    return (
        _prepare_and_train(spark, data_dir, "logistic-and-tree")
        .complete()
        .metrics(spark)
    )


def train_full_light_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the full dataset and train the lightweight ensembles, omitting any that fail."""
    return _prepare_and_train(spark, data_dir, "light-ensembles").metrics(spark)


def baseline_logistic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and log the baseline logistic regression on a stratified split of the head sample."""
    return suites.run_baseline(
        _prepare_sample(spark, data_dir), _create_run_log(spark)
    ).metrics(spark)


def raw_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw lines to dashboard and return results for the exported models."""
    source_path = get_table_path(data_dir, "raw_lines")
    work_dir = scratch_folder(spark, "workflow")
    pipeline = workflow.Workflow(spark, source_path, work_dir, archived=True)
    pipeline.run()
    return pipeline.results()


def shared_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log two training suites to a shared log seeded with past runs, then annotate all entries."""
    history_df = read_log(spark, data_dir)
    shared_log = _create_run_log(spark)
    shared_log.adopt(history_df)
    with held_sides(*_prepare_splits(spark, data_dir)) as splits:
        for suite in ("logistic-and-tree", "light-ensembles"):
            suites.run_suite_on(
                SUITES[suite], splits, "full", RunLog(spark, shared_log.path)
            )
    # New entry IDs are timestamps, so null them out to keep them from varying between runs.
    is_historical = F.col("entry_id") <= history_df.agg(F.max("entry_id")).first()[0]
    annotated_df = runs.annotate_entries(shared_log.entries())
    return annotated_df.withColumn("entry_id", F.when(is_historical, F.col("entry_id")))


def deploy_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best of four classifiers with its scaler and use it to score the raw lines."""
    prepared_dir = scratch_folder(spark, "prepared")
    model_dir = scratch_folder(spark, "deployed")
    preparation.prepare(read_table(spark, data_dir, "collisions"), prepared_dir)
    deployment.deploy_best(
        workflow.MODELS, prepared_dir, _create_run_log(spark), model_dir
    )
    return deployment.classify_lines(
        read_table(spark, data_dir, "raw_lines"),
        deployment.load(spark, model_dir),
        scratch_folder(spark, "classified"),
        keep=["line_id", "delivery_id"],
    ).scored


def training_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the four full-data models on increasing sample fractions for cluster sizing."""
    return suites.profile_costs(_read_valid_rows(spark, data_dir), workflow.MODELS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of the fully converged logistic model."""
    train_df, _ = _read_train_test(spark, data_dir)
    return logistic_studies.coefficients(train_df)


def logistic_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic loss per iteration to check whether the iteration limit is sufficient."""
    train_df, _ = _read_train_test(spark, data_dir)
    return logistic_studies.compute_loss_history(train_df)


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation on three logistic regularization strengths and flag the best."""
    return logistic_studies.cross_validate(_read_valid_rows(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic models trained on 4%, 20% and 100% of the training set."""
    return logistic_studies.gain_from_more_data(_read_valid_rows(spark, data_dir))


def per_batch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a logistic model per batch, or report why none could be fitted."""
    return fit_per_batch(
        read_table(spark, data_dir, "collisions", "batch_id"), REG_PARAM
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision tree and list its splits and leaves with their training row counts."""
    train_df, _ = _read_train_test(spark, data_dir)
    return tree_studies.extract_tree_rules(train_df)


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trees of depth 4, 5, 6 and 8 to find where overfitting begins."""
    return tree_studies.compare_depths(*_read_train_test(spark, data_dir))


def tree_areas_by_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the tree's AUCs when ranking by raw prediction, MLlib's default."""
    return tree_studies.compare_areas_by_output(*_read_train_test(spark, data_dir))


def published_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic and tree models, publish them as tables, and evaluate from the tables."""
    train_df, test_df = _read_train_test(spark, data_dir)
    models = fit_classifiers(SUITES["logistic-and-tree"], train_df)
    return compare_stored_models(
        test_df, *publish_models(spark, models, scratch_folder(spark, "published"))
    )


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic and tree models and save their test set predictions for evaluation."""
    train_df, test_df = _prepare_splits(spark, data_dir)
    models = fit_classifiers(SUITES["logistic-and-tree"], train_df)
    predictions_df = store_predictions(
        models, test_df, scratch_folder(spark, "predictions"), run_id=1
    )
    return predictions_df.drop("scored_at")


def forest_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then reload it and write its test set scores."""
    train_df, test_df = _read_train_test(spark, data_dir)
    model_path = scratch_folder(spark, "forest")
    output_path = scratch_folder(spark, "predictions")
    tree_studies.store_forest(train_df, model_path)
    return tree_studies.score_with_stored_forest(test_df, model_path, output_path)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their gain-based importance in the lightweight random forest."""
    train_df, _ = _read_train_test(spark, data_dir)
    return tree_studies.compute_forest_importances(train_df)


def boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the improvement from each of the 20 boosting rounds on the training and test sets."""
    return tree_studies.evaluate_boosting_rounds(*_read_train_test(spark, data_dir))
