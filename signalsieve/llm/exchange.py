"""Request/reply shuffle for corpus-wide lookups of the keys in a block of documents.

Each block hash-partitions its distinct keys and packs them into one request row per shard. The
shard replies to each request in the same key order. As a result, document ids and positions are
never shuffled, and even a heavily skewed key is sent at most once per block.
"""

import numpy as np
import pyarrow as pa

from signalsieve.llm import ragged

KEYS_PER_SHARD = 2_000_000
FLAG_SCHEMA = "block int, shard int, size bigint, flags binary"


def to_shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its shard id, which is monotonic in the hash."""
    shift = np.uint64(32)
    return (
        ((hashes >> shift) * np.uint64(num_shards) >> shift) << shift
    ) | hashes.astype(np.uint32)


def build_requests(
    block: pa.Table, shard_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per shard with its slice of each column. ``shard_keys`` must be sorted."""
    shard_ids = (shard_keys >> np.uint64(32)).astype(np.int32)
    bounds = ragged.run_bounds(shard_ids)
    packed = {
        name: ragged.to_binary_array(values, bounds) for name, values in columns.items()
    }
    block_ids = pa.repeat(block["block"][0], len(bounds) - 1)
    return pa.table({"block": block_ids, "shard": shard_ids[bounds[:-1]], **packed})


def build_flag_replies(
    requests: pa.Table, flags: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """Build a reply to each request, with the flags packed as one bit per key."""
    sizes = np.diff(bounds)
    byte_bounds = ragged.lengths_to_bounds((sizes + 7) // 8)
    bits = np.zeros(8 * byte_bounds[-1], dtype=bool)
    bits[ragged.concat_ranges(8 * byte_bounds[:-1], sizes)] = flags
    packed = ragged.to_binary_array(np.packbits(bits), byte_bounds)
    columns = [requests["block"], requests["shard"], sizes, packed]
    return pa.table(columns, ["block", "shard", "size", "flags"])


def unpack_flag_replies(replies: pa.Table) -> np.ndarray:
    """Unpack a block's replies into one boolean per key, in request order."""
    replies = replies.sort_by("shard")
    packed, bounds = ragged.flatten(replies["flags"])
    bit_indices = ragged.concat_ranges(8 * bounds[:-1], replies["size"].to_numpy())
    return np.unpackbits(packed).view(bool)[bit_indices]
