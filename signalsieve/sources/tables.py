"""Parquet table I/O and DataFrame helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalsieve.schema import ID, require_columns
from signalsieve.sources import storage


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a Parquet file or directory."""
    return storage.join_path(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table, using ``description`` in the error message if it is missing."""
    storage.require_exists(spark, path, description)
    return normalize_timestamps_to_utc(spark.read.parquet(path))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *required_columns: str
) -> DataFrame:
    """Read a table from ``data_dir`` by name and validate that it has ``required_columns``."""
    df = read_parquet(spark, get_table_path(data_dir, name), f"{name} table")
    require_columns(df, required_columns)
    return df


def normalize_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert timestamp columns to UTC ``timestamp_ntz``, independent of the session time zone."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    if not timestamp_columns:
        return df
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return df.withColumns(
        {name: epoch + microsecond * F.unix_micros(name) for name in timestamp_columns}
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid a Python job on each use."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back."""
    storage.require_replaceable(path, by=df)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition ``df`` by ID, or return it unchanged if ``num_partitions`` is 0."""
    return df.repartition(num_partitions, ID) if num_partitions else df


def on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if at least half the cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, ID)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
