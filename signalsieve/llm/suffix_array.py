"""Build suffix arrays for a shard of bytes, and merge sorted runs from multiple shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from signalsieve.llm import ragged

INITIAL_SORT_DEPTH = 5


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offset of every suffix, sorted by at least its first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane (2007). A suffix's rank is the last slot of its
    group. Each round sorts the unsorted groups by the rank ``sorted_depth`` bytes ahead, which
    doubles ``sorted_depth``. Singleton groups are fully sorted and skipped in later rounds.
    """
    size = len(data)
    index_bits = size.bit_length()
    order = np.arange(size)
    # Ranks start at 1 so that 0 can mark the end of the text.
    rank = np.zeros(size + 1, np.int32)
    slots = np.arange(size, dtype=np.int32)
    starts = order.copy()
    keys = (
        sliding_uint64(data, ">")[:-1] >> np.uint64(64 - 8 * INITIAL_SORT_DEPTH)
    ).view(np.int64)
    keys = (keys << 3) | np.minimum(size - starts, INITIAL_SORT_DEPTH)
    key_bits = 8 * INITIAL_SORT_DEPTH + 3
    sorted_depth = INITIAL_SORT_DEPTH
    while len(slots):
        keys, starts = _sort_pairs(keys, key_bits, starts, index_bits)
        order[slots] = starts
        if sorted_depth >= depth:
            break
        is_group_start = ragged.run_start_mask(keys)
        is_group_end = np.append(is_group_start[1:], True)
        rank[starts] = (
            np.minimum.accumulate(np.where(is_group_end, slots, size)[::-1])[::-1] + 1
        )
        unsorted = np.flatnonzero(~(is_group_start & is_group_end))
        slots, starts = slots[unsorted], starts[unsorted]
        keys = (rank[starts].astype(np.int64) << index_bits) | rank.take(
            starts + sorted_depth, mode="clip"
        )
        key_bits = 2 * index_bits
        sorted_depth = 2 * sorted_depth
    return order


def _sort_pairs(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then value. Pairs that fit in 64 bits are packed, which is several times faster."""
    if key_bits + value_bits > 64:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    packed = ((keys << value_bits) | values).view(np.uint64)
    packed.sort()
    return packed >> np.uint64(value_bits), packed.view(np.int64) & (
        (1 << value_bits) - 1
    )


def compute_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    As in Kasai et al. (2001), suffixes are processed in text order and the previous match is reused:
    when a suffix and its predecessor both advance by one byte, the LCP shrinks by one. Only the
    remaining suffixes are compared directly, in one vectorized batch.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessor = np.empty(size, np.int64)
    predecessor[order] = np.append(size, order[:-1])
    is_reducible = np.zeros(size, dtype=bool)
    is_reducible[1:] = predecessor[1:] == predecessor[:-1] + 1
    is_reducible[1:] &= data[:-1] == data.take(predecessor[:-1], mode="clip")
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _match_lengths(
        data, irreducible, predecessor[irreducible]
    )
    permuted_lcp = np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(
        size
    )
    return permuted_lcp[order]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, comparing eight bytes at a time."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        equal_low_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] += equal_low_bits >> 3
        offset += 8
        active = active[(difference == 0) & (offset < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def extract_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` bytes of the given suffixes as bytewise-comparable numpy strings."""
    return sliding_window_view(data, length)[starts].view(f"S{length}").ravel()


def flag_cross_run_duplicates(strings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag the strings that occur in more than one run. Each run must be sorted and duplicate-free.

    Runs are merged pairwise, halving their number at each level. A binary search finds each
    string's insertion point in the other run, which shows whether it is already present.
    """
    is_duplicate = np.zeros(len(strings), dtype=bool)

    def merge_runs(start: int, end: int) -> np.ndarray:
        if end - start == 1:
            return np.arange(bounds[start], bounds[end])
        left = merge_runs(start, (start + end) // 2)
        right = merge_runs((start + end) // 2, end)
        right_strings = strings[right]
        insertion_points = np.searchsorted(strings[left], right_strings)
        candidates = left.take(insertion_points, mode="clip")
        is_match = strings[candidates] == right_strings
        is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
        return np.insert(left, insertion_points[~is_match], right[~is_match])

    merge_runs(0, len(bounds) - 1)
    return is_duplicate
