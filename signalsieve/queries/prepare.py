"""Jobs that sample, split and scale the collisions for training."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.functions.hashing import is_test, split_bucket
from signalsieve.operators import profiling, sampling, scaling, separation, splitting
from signalsieve.operators.cleaning import filter_scorable, filter_valid
from signalsieve.plans import preparation
from signalsieve.schema import FEATURES, ID, LABEL, MEASUREMENT_COLUMNS, SEED
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import overwrite, read_table


def _numbered_sample(collisions: DataFrame, order: sampling.SortOrder) -> DataFrame:
    sample = sampling.take_numbered_rows(
        collisions.select(ID, *MEASUREMENT_COLUMNS), order
    )
    return sample.select(ID, "sample_position", *MEASUREMENT_COLUMNS)


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 200,000 collisions as the working sample."""
    sample = _numbered_sample(
        read_table(spark, data_dir, "collisions"), sampling.source_order()
    )
    return overwrite(sample, scratch_folder(spark, "sample"))


def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic, hash-based sample of 200,000 collisions from the whole table."""
    return _numbered_sample(
        read_table(spark, data_dir, "collisions"), sampling.shuffled_order()
    )


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a seeded 20% Bernoulli sample of the collisions."""
    collisions = read_table(spark, data_dir, "collisions", "batch_id")
    return sampling.bernoulli(collisions, 0.2, SEED).select(
        ID, "batch_id", *MEASUREMENT_COLUMNS
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each collision to the test set with 20% probability, using a fixed seed."""
    collisions = read_table(spark, data_dir, "collisions", "batch_id")
    return splitting.split_randomly(collisions, SEED).select(
        ID, "batch_id", LABEL, "split"
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all collisions to train and test partitions, assigned by a stable hash of the ID."""
    collisions = read_table(spark, data_dir, "collisions").withColumn(
        "bucket", split_bucket()
    )
    split_df = overwrite(
        splitting.split_by_hash(collisions), scratch_folder(spark, "split"), ["split"]
    )
    return split_df.select(ID, LABEL, "bucket", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the signal and 20% of the background."""
    collisions = read_table(spark, data_dir, "collisions")
    return splitting.split_stratified(collisions).select(ID, LABEL, "split")


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out approximately 20% of each class after a single pass, regardless of table size."""
    collisions = read_table(spark, data_dir, "collisions")
    return splitting.split_approx_stratified(collisions).select(
        ID, LABEL, "draw", "split"
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the label and feature distributions of the training and test sets."""
    return separation.compare_split_distributions(
        filter_valid(read_table(spark, data_dir, "collisions")), is_test()
    )


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature array for each collision that has all 18 features."""
    return scaling.feature_arrays(read_table(spark, data_dir, "collisions"))


def scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each feature by its standard deviation, computed on the training set only."""
    split_df = splitting.split_by_hash(
        filter_valid(read_table(spark, data_dir, "collisions"))
    )
    scaler = scaling.fit_unit_std_scaler(split_df.filter(~is_test()))
    return scaler.transform(split_df).select(ID, "split", *MEASUREMENT_COLUMNS)


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features using training set statistics. Return no rows if that set is empty."""
    split_df = splitting.split_by_hash(
        filter_valid(read_table(spark, data_dir, "collisions"))
    )
    scaler = scaling.fit_population_scaler(split_df.filter(~is_test()))
    scaled_df = scaler.transform(split_df) if scaler else split_df.filter(F.lit(False))
    return scaled_df.select(ID, "split", *MEASUREMENT_COLUMNS)


def sampled_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature means and standard deviations from a seeded 20% sample of complete rows."""
    scorable_df = filter_scorable(read_table(spark, data_dir, "collisions"))
    return profiling.estimate_scaler_params(sampling.bernoulli(scorable_df, 0.2, SEED))


def preprocess_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test tables of scaled vectors, and return them as one column per feature."""
    collisions = read_table(spark, data_dir, "collisions")
    vectors_df = preparation.prepare(
        collisions, scratch_folder(spark, "prepared")
    ).vectors
    return vectors_df.withColumn(
        "scaled", vector_to_array(scaling.VECTOR_COLUMN)
    ).selectExpr(
        ID,
        "split",
        LABEL,
        *(f"scaled[{index}] AS {name}" for index, name in enumerate(FEATURES)),
    )
