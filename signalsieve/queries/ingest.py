"""Jobs that ingest raw CSV deliveries into typed tables and export the typed data."""

from pyspark.sql import DataFrame, SparkSession

from signalsieve.operators import lines
from signalsieve.plans import loading
from signalsieve.plans.upserts import DeliveredMeasurements, split_into_loads
from signalsieve.schema import MEASUREMENT_COLUMNS
from signalsieve.sources import csv
from signalsieve.sources.scratch import scratch_folder
from signalsieve.sources.tables import read_table


def raw_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery's file exists, is complete and has the expected column count."""
    return lines.check_deliveries(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "raw_lines"),
    )


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lines as CSV files and load them into a table and a head sample."""
    csv_dir, table_dir, sample_dir = (
        scratch_folder(spark, name) for name in ("csv", "table", "sample")
    )
    csv.restore_files(read_table(spark, data_dir, "raw_lines"), csv_dir)
    return loading.load_csv(spark, csv_dir, table_dir, sample_dir).table.select(
        *MEASUREMENT_COLUMNS
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each raw line to a typed table or to quarantine, and return the rejected rows."""
    raw_lines = read_table(spark, data_dir, "raw_lines")
    folder = scratch_folder(spark, "lines")
    result = loading.validate_and_write_lines(
        raw_lines, folder, ["line_id", "delivery_id"]
    )
    return result.rejected.drop("line_text")


def ingest_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid fields per delivery and column to trace errors to their source."""
    return lines.profile_fields(read_table(spark, data_dir, "raw_lines"), "delivery_id")


def delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the measurements table, keeping only the latest delivery of each file."""
    raw_lines = read_table(spark, data_dir, "raw_lines")
    deliveries = read_table(spark, data_dir, "deliveries")
    table = DeliveredMeasurements(spark, scratch_folder(spark, "delivered"))
    for load_df in split_into_loads(deliveries, "delivery_id").values():
        table.load(load_df, raw_lines)
    return table.read()


def parquet_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the collisions into 64 equally sized files, and count the rows in each."""
    collisions = read_table(spark, data_dir, "collisions")
    return loading.relayout(collisions, scratch_folder(spark, "relayout"))


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collisions in the source CSV format, and read them back."""
    folder = scratch_folder(spark, "export")
    csv.write_measurements(read_table(spark, data_dir, "collisions"), folder)
    return csv.read_measurements(spark, folder)
