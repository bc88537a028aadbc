"""Build and store train and test tables of scaled feature vectors from the typed table."""

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.concurrency import run_concurrently
from signalsieve.functions.hashing import is_test, sample_bucket
from signalsieve.operators import splitting
from signalsieve.operators.cleaning import filter_valid
from signalsieve.operators.scaling import (
    VECTOR_COLUMN,
    Scaler,
    fit_unit_std_scaler,
    with_vector,
)
from signalsieve.schema import ID, LABEL, require_columns, require_measurement_columns
from signalsieve.sources import storage
from signalsieve.sources.tables import repartition_by_id, overwrite, read_parquet

FILES_PER_SPLIT = 32
SCALER_SAMPLE_PERCENT = 20
SPLITS = ("train", "test")
SCALER_FILE = "_scaler.json"
LABEL_COUNTS = "_label_counts"

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class PreparedData:
    """Both splits read back from storage, with a ``split`` column, and a breakdown of input rows.

    ``label_counts`` holds the ``row_count`` of every input label, sorted by label.
    """

    vectors: DataFrame
    label_counts: DataFrame
    side_rows: dict[str, int]
    left_out_rows: int


def _write_label_counts(rows: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write row counts per label, at any label cardinality. Return the counts and their total."""
    path = storage.join_path(folder, LABEL_COUNTS)
    counts = rows.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    counts = overwrite(counts.orderBy(LABEL), path)
    predicates = (f"{LABEL} = 0", f"{LABEL} = 1", "true")
    sum_exprs = (
        f"coalesce(sum(row_count) FILTER (WHERE {predicate}), 0)"
        for predicate in predicates
    )
    background, signal, total = counts.selectExpr(*sum_exprs).first()
    log.info("Label 0.0: %d rows. Label 1.0: %d rows", background, signal)
    log.info(
        "Other labels: %d rows. %s lists every label", total - background - signal, path
    )
    return counts.orderBy(LABEL), total


def prepare(
    rows: DataFrame,
    folder: str,
    files: int = FILES_PER_SPLIT,
    fit_on_train: bool = False,
) -> PreparedData:
    """Scale valid rows to unit standard deviation and write ``split=train`` and ``split=test``.

    The scaler is fitted on a 20% sample of both splits, or on all training rows with
    ``fit_on_train``. One job writes both splits. The scaler is written last as a completion marker.
    """
    require_measurement_columns(rows)
    valid_df = filter_valid(rows)
    fit_df = valid_df.filter(
        ~is_test() if fit_on_train else sample_bucket() < SCALER_SAMPLE_PERCENT
    )
    scaler = fit_unit_std_scaler(fit_df)
    repartitioned_df = repartition_by_id(
        valid_df.select(ID, LABEL, *scaler.columns), files
    )
    vectors = splitting.split_by_hash(with_vector(scaler.transform(repartitioned_df)))

    written_df = overwrite(vectors, folder, partition_by=["split"])
    (label_counts, total), sizes = run_concurrently(
        rows.sparkSession,
        lambda: _write_label_counts(rows, folder),
        written_df.groupBy("split").count().collect,
    )
    scaler_path = storage.join_path(folder, SCALER_FILE)
    storage.write_json(rows.sparkSession, scaler_path, dataclasses.asdict(scaler))

    split_counts = dict.fromkeys(SPLITS, 0) | dict(sizes)
    dropped_count = total - sum(split_counts.values())
    log.info(
        "Wrote %d train and %d test rows; %d rows are left out",
        *split_counts.values(),
        dropped_count,
    )
    return PreparedData(written_df, label_counts, split_counts, dropped_count)


def read_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Read the scaler to apply to new rows before scoring with a model trained on ``folder``."""
    params = storage.read_json(spark, storage.join_path(folder, SCALER_FILE))
    if params is None:
        raise storage.MissingInputError(
            f"The preparation of {folder} didn't finish; run it again"
        )
    return Scaler(**params)


def read_splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test tables. Raise if either is missing or partially written."""
    train, test = (
        read_parquet(
            spark, storage.join_path(folder, f"split={split}"), f"{split} table"
        )
        for split in SPLITS
    )
    read_scaler(spark, folder)
    for split in (train, test):
        require_columns(split, (ID, LABEL, VECTOR_COLUMN))
    return train, test
