"""Broadcast and salted lookup joins for large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 64
SHARD = "_shard"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial shuffle partition count, or the default parallelism if that is higher."""
    spark = df.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes by scanning its rows.

    Supports numeric, string, binary and numeric array columns.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif data_type.startswith("array"):
            row_bytes += 8 * F.coalesce(F.array_size(name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def assign_shard(
    rows: DataFrame, spread_by: Column | str, num_shards: int
) -> DataFrame:
    """Assign each row to a shard by hashing its ``spread_by`` value."""
    return rows.withColumn(
        SHARD, F.pmod(F.xxhash64(spread_by), F.lit(num_shards)).cast("int")
    )


def replicate_across_shards(lookup: DataFrame, num_shards: int) -> DataFrame:
    """Replicate each row once per shard."""
    return lookup.withColumn(
        SHARD, F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup`` using an inner join or any left join type.

    The lookup's size is measured first. A small lookup is broadcast. A large one uses a salted
    sort-merge join to distribute hot keys across tasks. The salt is derived from ``spread_by``,
    which should vary among rows that share a join key.
    """
    if measure_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted = assign_shard(rows, spread_by, SALT_BUCKETS)
    return salted.join(
        replicate_across_shards(lookup, SALT_BUCKETS).hint("merge"), [*keys, SHARD], how
    ).drop(SHARD)
