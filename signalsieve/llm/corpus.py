"""Helpers for normalizing and sharding a corpus, and materializing intermediate results."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalsieve.llm.ragged import CHUNK_BYTES
from signalsieve.operators.joins import (
    BROADCAST_BYTES,
    measure_size_bytes,
    get_shuffle_partitions,
)
from signalsieve.sources.scratch import materialize, materialize_and_clean_up

BLOCK_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``order_by`` value for each key.

    The key column is checked first, so full rows are only shuffled if there are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(order_by, F.to_json(row_struct)))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to full-text rows in batches of about ``CHUNK_BYTES``.

    Default batches can reach 64 MB, and each task holds several copies off-heap. The limit is
    read at execution time, so it stays set on the session. An existing setting is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def shard_id(n_shards: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a zero-based shard id."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_shards)).cast("int")


def compute_shard_count(df: DataFrame, total_size: int, target_size: int) -> int:
    """Return the shard count for about ``target_size`` per shard, or more to improve parallelism."""
    return max(
        1,
        math.ceil(total_size / target_size),
        min(get_shuffle_partitions(df), 32 * total_size // target_size),
    )


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to a ``block`` of about ``block_bytes``, and also return the total bytes.

    Blocks are derived from the id hash, so they are stable across passes and task retries.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = compute_shard_count(docs, total_bytes, block_bytes)
    return docs.withColumn("block", shard_id(n_blocks, "doc_id")), total_bytes


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory with eager shuffle file cleanup."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join. Assumes unskewed keys."""
    return (
        F.broadcast(df)
        if measure_size_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def draw(key: str, seed: int) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) derived from the key and seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(1 << 53)


def with_group_minimum(
    df: DataFrame, key: str, value: Column | str, output_col: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` per ``key`` to each row as ``output_col``.

    The key is salted with ``spread_by`` to avoid skew from large groups. ``df`` is scanned
    twice, and its key must not be null.
    """
    salted_df = df.withColumn("salt", shard_id(get_shuffle_partitions(df), spread_by))
    partial_min_df = salted_df.groupBy(key, "salt").agg(F.min(value).alias(output_col))
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "salt"]).drop("salt")


def exclude_documents(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join the documents with the output of ``find_rejected`` on ``doc_id``, keeping all columns.

    Only the rejected ids remain in the shared scratch directory; intermediate tables are deleted.
    """
    rejected_ids_df = broadcast_if_small(
        materialize_and_clean_up(lambda: find_rejected().select("doc_id"), "ids")
    )
    docs = deduplicate_by_key(docs)
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )
