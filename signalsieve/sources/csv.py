"""CSV readers and writers for headerless measurement files and reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalsieve.functions.text import is_blank
from signalsieve.operators import sampling
from signalsieve.operators.joins import get_shuffle_partitions
from signalsieve.schema import ID, MEASUREMENT_COLUMNS, MEASUREMENT_SCHEMA
from signalsieve.sources import storage
from signalsieve.sources.scratch import materialize
from signalsieve.sources.tables import normalize_timestamps_to_utc, on_all_cores

PROVENANCE_COLUMNS = ("file_name", "split_start", "recorded_at")
# File extensions of compression formats that Spark can't split.
UNSPLITTABLE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"
BYTE_ORDER_MARK = "\ufeff"

REPORT_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Avoid reading quoted empty strings as null or carriage returns as line separators.
LOSSLESS_TEXT_OPTIONS = {"nullValue": "\0null\0", "lineSep": "\n"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from plain or compressed files as ``line_text``, with ``PROVENANCE_COLUMNS``.

    ``recorded_at`` is the source file's modification time.
    """
    storage.require_exists(spark, path, "CSV input")
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("recorded_at"),
        F.col("value").alias("line_text"),
    )


def uri_to_path(uri_column: str) -> Column:
    """Normalize a file URI in either of Spark's forms (``:/`` or ``:///``) to a decoded path."""
    return F.expr(
        f"url_decode(replace(replace(`{uri_column}`, ':///', ':/'), '+', '%2B'))"
    )


def assign_line_ids(
    lines_df: DataFrame,
    parse: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Assign 1-based line IDs by file name and position, with the file number as ``batch_id``.

    ``lines_df`` is the output of ``read_lines``, optionally filtered. ``parse`` converts lines to
    rows and must preserve the columns passed to it. Files are scanned once, and rows are
    materialized with their position in the file split. For a gzip file, only decompression runs
    in a single task.
    """
    position_column = {"_serial": F.monotonically_increasing_id()}
    is_unsplittable = F.col("file_name").rlike(UNSPLITTABLE_PATTERN)
    unsplittable_df = lines_df.filter(is_unsplittable).withColumns(position_column)
    repartitioned_df = unsplittable_df.repartition(
        get_shuffle_partitions(lines_df), F.shiftright("_serial", 8)
    )
    indexed_df = (
        lines_df.filter(~is_unsplittable)
        .withColumns(position_column)
        .union(repartitioned_df)
    )
    loaded_df = materialize(
        (
            parse(indexed_df, [*PROVENANCE_COLUMNS, *position_column])
            if parse
            else indexed_df
        ),
        "loaded-rows",
    )

    split_key = F.xxhash64("file_name", "split_start")
    cumulative_count = F.sum("size").over(Window.orderBy("file_name", "split_start"))
    splits_df = (
        loaded_df.groupBy("file_name", "split_start")
        .agg(F.min("_serial").alias("first"), F.count("*").alias("size"))
        .select(
            split_key.alias("_split"),
            (cumulative_count - F.col("size") - F.col("first") + 1).alias("_shift"),
            F.dense_rank()
            .over(Window.orderBy("file_name"))
            .cast("bigint")
            .alias("batch_id"),
        )
    )
    # Safe to broadcast: three numbers per file split is less than Spark keeps to plan the scan.
    offsets_df = F.broadcast(materialize(splits_df, "splits"))
    joined_df = normalize_timestamps_to_utc(loaded_df).join(
        offsets_df, split_key == F.col("_split")
    )
    other_columns = (
        name
        for name in loaded_df.columns
        if name not in ("split_start", *position_column)
    )
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias(ID), "batch_id", *other_columns
    )


def restore_files(
    raw_lines_df: DataFrame, path: str, head: int = sampling.SAMPLE_ROWS
) -> None:
    """Restore archived lines to CSV, with the earliest ``head`` lines in the first files by name.

    Lines are not sorted by arrival order, and blank lines don't count towards ``head``.
    """
    text = F.col("line_text")
    order = sampling.SortOrder(F.col("line_id"))
    in_head = sampling.first_rows_predicate(
        raw_lines_df.filter(~is_blank(text)), order, lambda total: head
    )
    # Readers strip a BOM from a file's first line, so prepend a blank line to preserve it.
    bom_safe_text = F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    for name, predicate in {"head": in_head, "rest": ~in_head}.items():
        raw_lines_df.filter(predicate).select(bom_safe_text).write.text(
            storage.join_path(path, name)
        )


def write_measurements(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the label and features as headerless gzip CSV at full precision."""
    storage.require_replaceable(path, by=rows)
    # Numeric text has little repetition, so gzip's default level is slower for little gain.
    writer = on_all_cores(rows).select(*MEASUREMENT_COLUMNS).write
    writer.option("zlib.compress.level", "BEST_SPEED").csv(
        path, "overwrite", compression="gzip"
    )


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``write_measurements``, failing on any malformed record."""
    storage.require_exists(spark, path, "CSV export")
    return spark.read.csv(path, schema=MEASUREMENT_SCHEMA, mode="FAILFAST")


def write_report(
    report_df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite the file at ``path`` with a sorted CSV report, including a header.

    Dashboards need a single file with a fixed name, so one task writes the report to a staging
    directory next to the target. The staged file then atomically replaces the target.
    """
    spark = report_df.sparkSession
    with storage.staging_beside(spark, path) as staging_dir:
        sorted_df = report_df.repartition(1).sortWithinPartitions(*order_by)
        sorted_df.write.options(**REPORT_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir, header=True
        )
        (part_file,) = (
            name
            for name in storage.list_names(spark, staging_dir)
            if name.startswith("part-")
        )
        storage.atomic_replace(spark, storage.join_path(staging_dir, part_file), path)


def read_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read ``write_report`` output losslessly or, without a schema, any CSV file as strings."""
    storage.require_exists(spark, path, "CSV sheet")
    reader = spark.read.options(
        **REPORT_CSV_OPTIONS, **(LOSSLESS_TEXT_OPTIONS if schema else {})
    )
    return reader.csv(path, schema, header=True, multiLine=True)
