"""Stream readers and the base class shared by all streaming jobs."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from signalsieve.schema import TABLE_SCHEMAS
from signalsieve.sources import run_log, storage
from signalsieve.sources.merged import MergedTable
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import read_parquet, get_table_path

MAX_FILES_PER_TRIGGER = 1_000
MICRO_BATCH_COLUMN = "portion_no"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


def _create_stream_reader(
    spark: SparkSession, path: str, files_per_trigger: int
) -> DataStreamReader:
    storage.require_exists(spark, path, "streaming input")
    # The default maxFileAge would skip files moved in with a modification time over a week old.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )


def read_csv_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from the completed CSV files under ``folder``."""
    reader = _create_stream_reader(spark, folder, MAX_FILES_PER_TRIGGER)
    lines_df = reader.text(
        folder, pathGlobFilter="*.{csv,csv.gz}", recursiveFileLookup=True
    )
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files at ``path``, including those that already exist."""
    reader = _create_stream_reader(spark, path, files_per_trigger)
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.schema(schema).parquet(path)


def read_run_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream run log entries from either a plain table or the log written by trainers.

    Concurrent writers may store an entry twice, and the authoritative copy may arrive second.
    All copies are therefore emitted, with ``counts`` true on exactly one row per entry.
    """
    if not run_log.RunLog(spark, path).exists():
        entries_df = read_parquet_stream(spark, path, TABLE_SCHEMAS["run_log"])
        return entries_df.withColumn("counts", F.lit(True))
    reader = _create_stream_reader(spark, path, MAX_FILES_PER_TRIGGER).schema(
        run_log.STORED_SCHEMA
    )
    raw_df = reader.parquet(path, recursiveFileLookup=True)
    deduplicated_df = raw_df.dropDuplicates([run_log.ENTRY_KEY]).withColumn(
        "counts", F.lit(True)
    )
    return deduplicated_df.union(raw_df.withColumn("counts", F.lit(False))).drop(
        run_log.ENTRY_KEY
    )


def replay_table_as_stream(
    spark: SparkSession, path: str, schema: str, at_least: int
) -> DataFrame:
    """Replay a stored table in several micro-batches, copying it only if it has too few files."""
    df = read_parquet(spark, path, "streaming input")
    num_files = len(df.inputFiles())
    if num_files < at_least:
        # Write enough files for each micro-batch to match the read parallelism of the full table.
        path = scratch_folder(spark, "portions")
        num_files = at_least * df.rdd.getNumPartitions()
        df.repartition(num_files or 1).write.parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, schema, min(num_files // at_least or 1, MAX_FILES_PER_TRIGGER)
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their output and checkpoints under ``folder``.

    With an ``interval`` such as '1 minute', the job runs until stopped. Without one, it processes
    all available data and exits, to be restarted by a scheduler.
    """

    # Tables to stream from the data directory, in the order of the arguments to ``start``.
    STREAMS: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints if present."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def inputs(self, data_dir: str) -> list[DataFrame]:
        """Read the job's input DataFrames from ``data_dir``."""
        return [
            read_parquet_stream(
                self.spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name]
            )
            for name in self.STREAMS
        ]

    def run_on(self, data_dir: str) -> DataFrame:
        """Run the job on its inputs in ``data_dir``."""
        return self.run(*self.inputs(data_dir))

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Run the job to completion and return its output. If any query fails, stop the rest."""
        active_queries = self.start(*inputs)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.result()

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.folder, *parts)

    def _launch(
        self, writer: DataStreamWriter, name: str, growing_state: bool = False
    ) -> StreamingQuery:
        """Start a query, using RocksDB for unbounded state unless a provider is configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.trigger(**trigger).option(
            "checkpointLocation", self._path("progress", name)
        )
        with _start_lock:
            if not growing_state or self.spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
                return writer.start()
            # A query copies the session config on start, so the provider can be unset afterwards.
            self.spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
            try:
                return writer.start()
            finally:
                self.spark.conf.unset(STATE_STORE_PROVIDER_KEY)

    def _append(
        self, df: DataFrame, name: str, *partition_by: str, growing_state: bool = False
    ) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log ensures exactly-once output."""
        writer = df.writeStream.format("parquet").option("path", self._path(name))
        return self._launch(writer.partitionBy(*partition_by), name, growing_state)

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _upsert(
        self, aggregates_df: DataFrame, table: MergedTable, growing_state: bool = False
    ) -> StreamingQuery:
        """Upsert changed aggregates into a keyed table, keeping the latest micro-batch per key."""

        def upsert_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
            table.merge(
                updates_df.withColumn(
                    MICRO_BATCH_COLUMN, F.lit(micro_batch_id).cast("bigint")
                )
            )

        writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
            upsert_micro_batch
        )
        return self._launch(writer, "upsert", growing_state)
