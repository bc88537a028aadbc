"""Train/test splits that record each row's assignment in ``split`` without shuffling rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.concurrency import map_concurrently
from signalsieve.functions.hashing import (
    TEST_PERCENT,
    is_test,
    seeded_uniform,
    side,
    split_hash,
)
from signalsieve.operators.cleaning import filter_labelled
from signalsieve.operators.sampling import first_rows_predicate, shuffled_order
from signalsieve.schema import LABEL

SKETCH_ACCURACY = 10_000


def split_by_hash(df: DataFrame) -> DataFrame:
    """Assign the default split, which depends only on a hash of each row's ID."""
    return df.withColumn("split", side(is_test()))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames of the default split."""
    return df.filter(~is_test()), df.filter(is_test())


def split_randomly(
    df: DataFrame, seed: int, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Assign a random split determined by ``seed``."""
    return df.withColumn(
        "split", side(seeded_uniform("split", seed) < test_percent / 100)
    )


def split_stratified(df: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Split the labelled rows, holding out ``test_percent`` of each class to the nearest row."""
    order = shuffled_order()

    def build_test_predicate(label: int) -> Column:
        class_df = df.filter(F.col(LABEL) == label)
        return first_rows_predicate(
            class_df, order, lambda total: (total * test_percent + 50) // 100
        )

    background_predicate, signal_predicate = map_concurrently(
        df.sparkSession, build_test_predicate, (0, 1)
    )
    test_predicate = F.when(F.col(LABEL) == 1, signal_predicate).otherwise(
        background_predicate
    )
    return filter_labelled(df).withColumn("split", side(test_predicate))


def split_approx_stratified(
    df: DataFrame, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Approximate ``split_stratified`` with a single-pass quantile sketch.

    Rows whose ``draw`` is at most their class's threshold go to the test set. Test fractions are
    accurate to within 1 in 10,000.
    """
    hashed_df = filter_labelled(df).withColumn("draw", split_hash())
    approx_quantile = F.percentile_approx("draw", test_percent / 100, SKETCH_ACCURACY)
    test_predicate = F.lit(False)
    for label, threshold in hashed_df.groupBy(LABEL).agg(approx_quantile).collect():
        test_predicate |= (F.col(LABEL) == label) & (F.col("draw") <= threshold)
    return hashed_df.withColumn("split", side(test_predicate))
