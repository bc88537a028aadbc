"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from signalsieve.sources.storage import ManagedFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar("steps")


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="signalsieve-", ignore_cleanup_errors=True
    )


def _shared_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def has_scratch_space(spark: SparkSession) -> bool:
    """Return whether ``scratch_folder`` can allocate a path for this session."""
    return bool(_shared_root(spark)) or spark.sparkContext.master.startswith("local")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, which is optional only in local mode."""
    root = _shared_root(spark)
    if not root:
        if not has_scratch_space(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file://{_local_root().name}"
    folder = ManagedFolder(spark, join_path(root, "signalsieve"), prefix)
    _scratch_folders.get([]).append(folder)
    return folder.path


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it to scratch storage and reading it back."""
    spark = frame.sparkSession
    path = scratch_folder(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_clean_up(build: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch directories."""
    intermediate_folders: list[ManagedFolder] = []
    token = _scratch_folders.set(intermediate_folders)
    try:
        df = build()
    finally:
        _scratch_folders.reset(token)
    result_df = materialize(df, prefix)
    for folder in intermediate_folders:
        folder.close()
    return result_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
