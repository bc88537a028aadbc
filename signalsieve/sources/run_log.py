"""Storage for the log of completed training runs."""

import time
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalsieve.operators import runs
from signalsieve.schema import (
    LOG_KEY,
    LOG_NUMERIC_COLUMNS,
    TABLE_SCHEMAS,
    quoted,
    require_columns,
)
from signalsieve.sources import csv, storage
from signalsieve.sources.tables import (
    read_parquet,
    create_small_dataframe,
    get_table_path,
)

# Columns common to all run log formats, with their types after numeric casting.
TYPED_COLUMNS = {
    "entry_id": "bigint",
    **dict.fromkeys(LOG_KEY, "string"),
    **dict.fromkeys(LOG_NUMERIC_COLUMNS, "double"),
}
# Additional columns recorded by training jobs.
DETAIL_COLUMNS = {
    "run_key": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "fit_seconds": "double",
    "eval_seconds": "double",
    "parallelism": "bigint",
    "f1_binary": "double",
    "average_precision": "double",
}
# MLlib's metric names, which CSV logs may use as headers.
HEADER_ALIASES = {
    "weightedPrecision": "weighted_precision",
    "weightedRecall": "weighted_recall",
}

ENTRY_KEY = "_key"
STORED_SCHEMA = f"{TABLE_SCHEMAS['run_log']}, {ENTRY_KEY} string"
FOLDER_PREFIX = "entries-"


def _schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TYPED_SCHEMA = _schema(TYPED_COLUMNS)


def _next_entry_id(max_id: int | None) -> int:
    """Return the epoch time in microseconds or, if needed, a time-derived ID above ``max_id``."""
    now = time.time_ns() // 1_000
    return now if max_id is None or max_id < now else max_id + 1 + now % 1_000_000


class RunLog:
    """An append-only log that supports concurrent writers.

    Each write creates a uniquely named Parquet directory, so writers never conflict and nothing
    is rewritten. Entries are deduplicated by key, keeping the first, which makes writes
    idempotent. New entries may add columns (schema evolution).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the path holds a ``RunLog``; False for a missing path or plain table."""
        return storage.exists(
            self.spark, storage.join_path(self.path, f"{FOLDER_PREFIX}*")
        )

    def entries(self) -> DataFrame:
        """Return deduplicated entries with all columns. The ten standard fields are raw strings."""
        if self._is_empty():
            return create_small_dataframe(self.spark, [], TABLE_SCHEMAS["run_log"])
        stored_df = self.spark.read.parquet(
            self.path, mergeSchema=True, recursiveFileLookup=True
        )
        # Duplicates only occur when concurrent writers race on the same key.
        row_number = F.row_number().over(
            Window.partitionBy(ENTRY_KEY).orderBy("entry_id")
        )
        return (
            stored_df.withColumn(ENTRY_KEY, row_number)
            .filter(F.col(ENTRY_KEY) == 1)
            .drop(ENTRY_KEY)
        )

    def read(self) -> DataFrame:
        """Return deduplicated entries with numeric columns cast from strings."""
        return runs.coerce_numeric_columns(self.entries(), all_columns=True)

    def find(self, run_key: str) -> int | None:
        """Return the entry ID for ``run_key``, or None if it isn't logged."""
        return self._ids(run_key)[0]

    def record(self, entry: Mapping[str, Any]) -> int:
        """Log a trained model unless its ``run_key`` already exists, and return the entry ID.

        The run key identifies a model's data, settings and seed.
        """
        entry_id, max_id = self._ids(entry["run_key"])
        if entry_id is None:
            entry_id, column_types = (
                _next_entry_id(max_id),
                TYPED_COLUMNS | DETAIL_COLUMNS,
            )
            row = [
                entry_id if name == "entry_id" else entry[name] for name in column_types
            ]
            entry_df = create_small_dataframe(self.spark, [row], _schema(column_types))
            self._write(entry_df.withColumn(ENTRY_KEY, F.col("run_key")))
        return entry_id

    def append(self, entries_df: DataFrame, key: str) -> None:
        """Append entries whose ``key`` isn't logged yet. The key column is hidden from readers."""
        entry_id = _next_entry_id(self._ids(None)[1]) + F.monotonically_increasing_id()
        self._write_new(
            entries_df.withColumn("entry_id", entry_id).withColumnRenamed(
                key, ENTRY_KEY
            )
        )

    def adopt(self, history_df: DataFrame) -> None:
        """Import entries from an older log, preserving their values and ``entry_id``."""
        require_columns(history_df, ["entry_id"])
        self._write_new(
            history_df.withColumn(ENTRY_KEY, F.md5(F.to_json(F.struct("*"))))
        )

    def _is_empty(self) -> bool:
        part_file_glob = storage.join_path(self.path, f"{FOLDER_PREFIX}*", "part-*")
        return not storage.exists(self.spark, part_file_glob)

    def _keys(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _ids(self, key: str | None) -> tuple[int | None, int | None]:
        """Return the entry ID for ``key`` and the maximum entry ID in the log."""
        if self._is_empty():
            return None, None
        matching_id = F.when(F.col(ENTRY_KEY) == key, F.col("entry_id"))
        return tuple(self._keys().agg(F.min(matching_id), F.max("entry_id")).first())

    def _write_new(self, keyed_df: DataFrame) -> None:
        """Write new entries, cast to the log's types because Parquet can't merge differing ones."""
        known_types = DETAIL_COLUMNS | dict(self.entries().dtypes)
        mismatched_columns = (
            name
            for name, data_type in keyed_df.dtypes
            if known_types.get(name, data_type) != data_type
        )
        casts = {
            name: F.col(quoted(name)).try_cast(known_types[name])
            for name in mismatched_columns
        }
        keyed_df = keyed_df.withColumns(casts)
        self._write(
            keyed_df
            if self._is_empty()
            else keyed_df.join(self._keys(), ENTRY_KEY, "left_anti")
        )

    def _write(self, keyed_df: DataFrame) -> None:
        def cast_to_string(name: str) -> Column:
            return (F.col(name) if name in keyed_df.columns else F.lit(None)).cast(
                "string"
            )

        standard_columns = (
            cast_to_string(name).alias(name)
            for name in (*LOG_KEY, *LOG_NUMERIC_COLUMNS)
        )
        output_df = keyed_df.select(
            F.col("entry_id").cast("bigint"),
            *standard_columns,
            *runs.extra_columns(keyed_df),
        )
        dir_name = f"{FOLDER_PREFIX}{time.time_ns()}-{uuid.uuid4().hex}"
        output_df.write.parquet(storage.join_path(self.path, dir_name))


def read_any_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``RunLog`` directory, a Parquet table of entries, or a ``.csv`` file with a header.

    For CSV files, ``entry_id`` defaults to the row position and other missing columns to null.
    """
    if path.endswith(".csv"):
        csv_df = csv.read_report(spark, path).withColumnsRenamed(HEADER_ALIASES)
        defaults = dict.fromkeys(TYPED_COLUMNS, F.lit(None).cast("string"))
        defaults["entry_id"] = F.monotonically_increasing_id() + 1
        standard_columns = (
            name if name in csv_df.columns else defaults[name].alias(name)
            for name in defaults
        )
        return csv_df.select(*standard_columns, *runs.extra_columns(csv_df))
    log = RunLog(spark, path)
    return log.entries() if log.exists() else read_parquet(spark, path, "run log")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run log in ``data_dir``, stored as either a plain table or a ``RunLog``."""
    return read_any_log(spark, get_table_path(data_dir, "run_log"))
