"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the data.

The sketch uses a blocked layout: 20 hash bits select a bucket within a shard, and 4 bits per row
select one of the bucket's 16 counters in each of 3 rows. Each document block emits a sparse partial
sketch of cells and counts. Each shard merges these and replies to each block with flags for cells
whose estimate is at least 2. Counts are never underestimated, so no duplicate key is missed; the
false positive rate for unique keys is about 1%. The sketch is never broadcast or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalsieve.llm import exchange, ragged

PARTIAL_SKETCH_SCHEMA = "block int, shard int, cells binary, counts binary"
SKETCH_DEPTH = 3
COLUMN_BITS = 4
KEYS_PER_LINE = 3


def build_partial_sketch(
    block: pa.Table, hashes: np.ndarray, n_shards: int
) -> pa.Table:
    """Build a sparse sketch of one block's hashes, capping counts at 2 (enough to find duplicates)."""
    cells, counts = np.unique(
        exchange.to_shard_keys(hashes, n_shards), return_counts=True
    )
    counts = np.minimum(counts, 2).astype(np.uint8)
    return exchange.build_requests(
        block, cells, cells=cells.astype(np.uint32), counts=counts
    )


def estimate_counts(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Accumulate counts into one shard's counters and return the minimum counter for each cell."""
    n_buckets = min(
        len(cells) // KEYS_PER_LINE + 1, 1 << (32 - SKETCH_DEPTH * COLUMN_BITS)
    )
    bucket_offsets = (
        (cells >> (SKETCH_DEPTH * COLUMN_BITS)) % n_buckets
    ) << COLUMN_BITS
    counts = counts.astype(np.uint32)
    estimates = np.full(len(cells), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        indices = bucket_offsets + (cells >> (row * COLUMN_BITS)) % (1 << COLUMN_BITS)
        counters = np.zeros(n_buckets << COLUMN_BITS, np.uint32)
        np.add.at(counters, indices, counts)
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def merge(partial_sketches_df: DataFrame) -> DataFrame:
    """Merge the per-block sketches and return the replies consumed by :func:`may_repeat`."""

    def merge_shard(sketches: pa.Table) -> pa.Table:
        cells, bounds = ragged.flatten(sketches["cells"], np.uint32)
        counts, _ = ragged.flatten(sketches["counts"])
        return exchange.build_flag_replies(
            sketches, estimate_counts(cells, counts) >= 2, bounds
        )

    return partial_sketches_df.groupBy("shard").applyInArrow(
        merge_shard, exchange.FLAG_SCHEMA
    )


def may_repeat(hashes: np.ndarray, n_shards: int, replies: pa.Table) -> np.ndarray:
    """Return a mask of a block's sketched hashes that may occur more than once in the corpus."""
    _, cell_indices = np.unique(
        exchange.to_shard_keys(hashes, n_shards), return_inverse=True
    )
    return exchange.unpack_flag_replies(replies)[cell_indices]
