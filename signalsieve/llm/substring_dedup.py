"""Remove repeated word windows, using a count-min sketch to prefilter the exact comparison.

1. Each block of documents sketches its windows, and the sketches are merged (4 bytes per window).
2. Only the windows estimated to repeat are grouped exactly, by their 128-bit fingerprints.
3. Each block removes the words covered by confirmed duplicate windows.

Both rounds reply with one bit per distinct window in a block; see :mod:`.exchange`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus, count_min, exchange, ragged
from signalsieve.llm.words import Words, split_words, hash_windows

BYTES_PER_WORD = 6
CANDIDATE_SCHEMA = "block int, shard int, high binary, low binary, twice binary"
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept_text string"
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, block_bytes: int = corpus.BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, and repeats within one document count. Duplicates are detected
    on the original input.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed
    ranges as zero-based word offsets, end exclusive) and ``kept_text`` (the remaining words, joined
    by single spaces). Null or empty text has no words, and nothing is removed from text shorter
    than the window. See :mod:`signalsieve.llm` for the handling of null ids, duplicate ids, extra
    columns and empty tables.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks, total_bytes = corpus.assign_blocks(corpus.select_texts(docs), block_bytes)
    n_shards = corpus.compute_shard_count(
        blocks, total_bytes // BYTES_PER_WORD, exchange.KEYS_PER_SHARD
    )

    def build_sketch(block: pa.Table) -> pa.Table:
        words = split_words(block["text"])
        hashes = hash_windows(words.digests()[0][words.codes], window)
        starts = ragged.window_starts(words.bounds, window)
        return count_min.build_partial_sketch(block, hashes[starts], n_shards)

    def find_candidates(
        words: Words, block_estimates: pa.Table
    ) -> tuple[np.ndarray, ...]:
        starts = ragged.window_starts(words.bounds, window)
        high, low = (
            hash_windows(digest_half[words.codes], window)
            for digest_half in words.digests()
        )
        starts = starts[count_min.may_repeat(high[starts], n_shards, block_estimates)]
        return starts, high[starts], low[starts]

    def build_candidate_requests(
        block: pa.Table, block_estimates: pa.Table
    ) -> pa.Table:
        _, high, low = find_candidates(split_words(block["text"]), block_estimates)
        first_indices, group_ids = _group_fingerprints(high, low)
        high = high[first_indices]
        low = low[first_indices]
        repeats_in_block = np.bincount(group_ids) > 1
        shard_keys = exchange.to_shard_keys(high, n_shards)
        return exchange.build_requests(
            block, shard_keys, high=high, low=low, twice=repeats_in_block
        )

    def remove_duplicates(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = split_words(block["text"])
        starts, high, low = find_candidates(
            words, replies.filter(pc.invert(replies["exact"]))
        )
        is_duplicate = exchange.unpack_flag_replies(replies.filter(replies["exact"]))
        _, group_ids = _group_fingerprints(high, low)
        return _remove_windows(
            block["doc_id"], words, starts[is_duplicate[group_ids]], window
        )

    by_block = blocks.groupBy("block")
    merged = count_min.merge(
        by_block.applyInArrow(build_sketch, count_min.PARTIAL_SKETCH_SCHEMA)
    )
    estimates = corpus.stored(merged, "window-estimates")
    requests = by_block.cogroup(estimates.groupBy("block")).applyInArrow(
        build_candidate_requests, CANDIDATE_SCHEMA
    )
    confirmed = requests.groupBy("shard").applyInArrow(
        _confirm_duplicates, exchange.FLAG_SCHEMA
    )
    replies = estimates.withColumn("exact", F.lit(False)).unionByName(
        confirmed.withColumn("exact", F.lit(True))
    )
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct fingerprint, in fingerprint order, and each entry's group id."""
    order = np.lexsort((low, high))
    is_group_start = ragged.run_start_mask(high[order], low[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def _confirm_duplicates(asked: pa.Table) -> pa.Table:
    """Build per-block replies flagging which of a shard's candidates occur more than once."""
    high, bounds = ragged.flatten(asked["high"], np.uint64)
    low, _ = ragged.flatten(asked["low"], np.uint64)
    repeats_in_block, _ = ragged.flatten(asked["twice"], bool)
    _, group_ids = _group_fingerprints(high, low)
    return exchange.build_flag_replies(
        asked, repeats_in_block | (np.bincount(group_ids) > 1)[group_ids], bounds
    )


def _remove_windows(
    doc_ids: ragged.Values, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows at the ascending word offsets ``starts`` and return the block's results."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    gap_counts = np.cumsum(np.diff(starts, prepend=0) > window)
    runs = ragged.run_bounds(doc_indices, gap_counts)
    start = starts[runs[:-1]]
    end = starts[runs[1:] - 1] + window
    doc_indices = doc_indices[runs[:-1]]
    spans = ragged.to_struct_array(
        start=start - words.bounds[doc_indices], end=end - words.bounds[doc_indices]
    )

    keep_mask = np.ones(len(words.codes), dtype=bool)
    keep_mask[ragged.concat_ranges(start, end - start)] = False
    kept_bounds = ragged.lengths_to_bounds(keep_mask)[words.bounds]
    kept_words = pa.array(words.vocabulary, pa.binary()).take(words.codes[keep_mask])
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds - kept_bounds),
            "spans": ragged.to_list_array(spans, np.searchsorted(start, words.bounds)),
            "kept_text": pc.binary_join(
                ragged.to_list_array(kept_words, kept_bounds), b" "
            ).view(pa.string()),
        }
    )
