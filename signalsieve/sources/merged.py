"""Crash-safe upserts into plain Parquet directories."""

import re
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalsieve.sources import storage
from signalsieve.sources.tables import create_small_dataframe

SMALL_TABLE_BYTES = 32 << 20
MAX_DELTAS = 256
COMMIT_MARKER = "_COMMITTED"
VERSION_NAME_PATTERN = re.compile(r"version=([0-9]{10})-(snapshot|delta)")


class ConcurrentMergeError(RuntimeError):
    """Raised when a merge detects a concurrent writer. The merge may not have been applied."""


class MergedTable:
    """A versioned Parquet table that supports merges from one writer at a time.

    ``resolve`` reduces the union of existing and incoming rows to the rows to retain. Its result
    must not depend on how the input was previously batched and reduced.

    Each merge writes a new, immutable version directory, which becomes visible once its commit
    marker exists. A snapshot contains the full merged table. Updates to a large table are written
    as deltas and merged on read, then compacted once their total size reaches the snapshot's or
    their count reaches ``MAX_DELTAS``. Write cost therefore scales with the size of the updates
    rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._resolve = resolve
        self._partition_by = partition_by
        self._writing = threading.Lock()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge."""
        live_versions = self._live(self._versions())
        df = self._scan(live_versions)
        return (
            self._resolve(df).select(*self._columns) if len(live_versions) > 1 else df
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Atomically merge ``updates_df``, creating the table if needed.

        Concurrent writes raise an error, so a merge that returns successfully is never lost.
        """
        with self._writing:
            versions = self._versions()
            live_versions = self._live(versions)
            df, version_type = updates_df.select(*self._columns), "delta"
            if self._snapshot_is_due(live_versions):
                df, version_type = df.union(self._scan(live_versions)), "snapshot"

            version_number = (
                int(VERSION_NAME_PATTERN.fullmatch(versions[-1])[1]) + 1
                if versions
                else 1
            )
            version_name = f"version={version_number:010d}-{version_type}"
            version_dir = storage.join_path(self.path, version_name)
            merged_df = self._resolve(df).select(*self._columns)
            merged_df.write.partitionBy(*self._partition_by).parquet(version_dir)
            is_only_writer = (
                self._versions() == [*versions, version_name]
                and self._live(versions) == live_versions
            )
            if is_only_writer:
                storage.write_json(
                    self.spark, storage.join_path(version_dir, COMMIT_MARKER), {}
                )
            # Any writer that ran its conflict check before this commit has a directory by now.
            if not is_only_writer or self._versions() != [*versions, version_name]:
                raise ConcurrentMergeError(f"{self.path} takes one writer at a time")

    def superseded(self) -> list[str]:
        """Return directories older than the current snapshot, which a retention job may expire."""
        versions = self._versions()
        live_versions = self._live(versions)
        return [
            storage.join_path(self.path, name)
            for name in versions
            if live_versions and name < live_versions[0]
        ]

    def _versions(self) -> list[str]:
        return list(
            filter(
                VERSION_NAME_PATTERN.fullmatch,
                storage.list_names(self.spark, self.path),
            )
        )

    def _live(self, versions: list[str]) -> list[str]:
        """Return the latest committed snapshot, followed by all later committed deltas."""
        live_versions: list[str] = []
        for name in reversed(versions):
            if storage.exists(
                self.spark, storage.join_path(self.path, name, COMMIT_MARKER)
            ):
                live_versions.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return live_versions

    def _snapshot_is_due(self, live_versions: list[str]) -> bool:
        sizes = [
            storage.size_bytes(self.spark, storage.join_path(self.path, name))
            for name in live_versions
        ]
        snapshot_size, *delta_sizes = sizes or [0]
        return (
            snapshot_size <= max(sum(delta_sizes), SMALL_TABLE_BYTES)
            or len(delta_sizes) >= MAX_DELTAS
        )

    def _scan(self, live_versions: list[str]) -> DataFrame:
        if not live_versions:
            return create_small_dataframe(self.spark, [], self._schema)
        version_dirs = [storage.join_path(self.path, name) for name in live_versions]
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*version_dirs).select(*self._columns)


def open_keyed_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    newest_by: Sequence[str],
) -> MergedTable:
    """Open a table that keeps the latest row per key, based on the highest ``newest_by`` values.

    Merges are idempotent and order-independent. Duplicates are partially aggregated before the
    shuffle, so hot keys don't cause skew.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        other_columns = [name for name in df.columns if name not in (*key, *newest_by)]
        latest_df = df.groupBy(*key).agg(
            F.max(F.struct(*newest_by, *other_columns)).alias("newest")
        )
        return latest_df.select(*key, "newest.*")

    return MergedTable(spark, path, schema, get_latest_records)
