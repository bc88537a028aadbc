"""Load CSV files into typed Parquet tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.concurrency import run_concurrently
from signalsieve.operators import lines
from signalsieve.operators.sampling import SAMPLE_ROWS
from signalsieve.schema import ID, LABEL, MEASUREMENT_COLUMNS
from signalsieve.sources import csv, storage
from signalsieve.sources.tables import (
    repartition_by_id,
    overwrite,
    create_small_dataframe,
)

TABLE_FILES = 64
PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loaded:
    """The output tables of a load, read back from storage, and its row counts."""

    table: DataFrame
    sample: DataFrame
    rows: int
    malformed_rows: int


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and rejected lines, read back from storage, and rejection counts by reason."""

    accepted: DataFrame
    rejected: DataFrame
    reasons: dict[str, int]


def check_csv(spark: SparkSession, source: str) -> DataFrame:
    """Summarize every file at ``source`` and report whether it looks loadable."""
    raw_lines = csv.read_lines(spark, source)
    summaries = lines.summarize_files(raw_lines)
    # A scan skips empty files, but Spark's file listing includes them.
    files_df = create_small_dataframe(
        spark, zip(raw_lines.inputFiles()), "file_name string"
    )
    path_columns = {"file_name": csv.uri_to_path("file_name")}
    return lines.with_file_status(
        files_df.withColumns(path_columns),
        summaries.withColumns(path_columns),
        "file_name",
    )


def read_completed_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of the files at ``source``, excluding partial downloads."""
    return csv.read_lines(spark, source).where(~lines.is_partial_download())


def _write_and_preview(sample_df: DataFrame, path: str) -> DataFrame:
    written_df = overwrite(sample_df, path)
    preview = (
        written_df.where(F.col(ID) <= PREVIEW_ROWS).toArrow().sort_by(ID).to_pandas()
    )
    log.info(
        "Schema and first rows:\n%s%s",
        written_df.schema.treeString(),
        preview.to_string(),
    )
    return written_df


def load_csv(
    spark: SparkSession,
    source: str,
    table_path: str,
    sample_path: str,
    files: int = TABLE_FILES,
    sample_rows: int = SAMPLE_ROWS,
) -> Loaded:
    """Load headerless CSV files into a full table and a sample of its first rows.

    Every non-blank line becomes a row, with null for unparseable values. The id is the row's
    position in the input, ``batch_id`` is its file's number and ``recorded_at`` is that file's
    timestamp. With ``files=0``, rows are written without a shuffle.
    """
    storage.require_disjoint_paths(spark, source, table_path, sample_path)
    parsed_df = csv.assign_line_ids(
        lines.drop_blank_lines(read_completed_files(spark, source)),
        lines.typed_leniently,
    )
    rows = parsed_df.select(ID, "batch_id", "recorded_at", *MEASUREMENT_COLUMNS)
    (row_count, malformed_count), sample, table = run_concurrently(
        spark,
        parsed_df.agg(F.count("*"), F.count_if("is_malformed")).first,
        lambda: _write_and_preview(rows.where(F.col(ID) <= sample_rows), sample_path),
        lambda: overwrite(repartition_by_id(rows, files), table_path),
    )
    log.info(
        "Loaded %d rows, of which %d came from malformed lines",
        row_count,
        malformed_count,
    )
    return Loaded(table, sample, row_count, malformed_count)


def validate_and_write_lines(
    raw_lines: DataFrame, path: str, keep: Sequence[str]
) -> ValidationResult:
    """Write valid lines as a typed table and quarantine the rest, in one pass and one commit.

    Output goes to the ``verdict=accepted`` and ``verdict=rejected`` partitions under ``path``.
    """
    written_df = overwrite(
        lines.validate_lines(raw_lines, keep), path, partition_by=["verdict"]
    )
    accepted_df = lines.accepted(written_df)
    rejected_df = lines.rejected(written_df)
    reason_counts = dict(sorted(rejected_df.groupBy("reason").count().collect()))
    log.info("Quarantined %d lines: %s", sum(reason_counts.values()), reason_counts)
    return ValidationResult(accepted_df, rejected_df, reason_counts)


def relayout(rows: DataFrame, path: str, files: int = TABLE_FILES) -> DataFrame:
    """Rewrite a table as ``files`` evenly sized files and return row counts per file.

    Uses round-robin partitioning, so skew in any column does not carry over to the files.
    """
    written_df = overwrite(rows.repartition(files), path)
    file_stats = sorted(
        written_df.groupBy("_metadata.file_name")
        .agg(F.count("*").alias("row_count"), F.count_if(F.col(LABEL) == 1))
        .collect()
    )
    actual = sum(file.row_count for file in file_stats)
    expected = rows.count()
    if actual != expected:
        raise RuntimeError(f"{path} holds {actual} rows, but the input has {expected}")
    return create_small_dataframe(
        rows.sparkSession,
        (
            (file_no, *counts)
            for file_no, (_, *counts) in enumerate(file_stats, start=1)
        ),
        "file_no int, row_count bigint, positive_rows bigint",
    )
