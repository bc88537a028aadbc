"""Remove repeated byte substrings using the suffix arrays of many small shards.

With arbitrary sharding, every shard would have to be merged with all the others. Instead, the text
is partitioned by content so that equal substrings are co-located:

1. A substring containing a unique short n-gram can't repeat. A sketch of one n-gram in 32 filters
   out most such substrings, leaving the candidate ranges to index.
2. A substring's anchor is its minimum n-gram hash (minimizer). Ranges are split into segments whose
   substrings share an anchor, and routed to its shard. Hot anchors are salted over several shards.
3. Each shard builds its suffix array and LCP array to find its local duplicates.
4. The sorted suffixes of salted anchors are merged across shards by binary search.

Hashes are used only for filtering and routing. Every removal is verified by comparing the bytes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from signalsieve.llm import corpus, count_min, exchange, ragged, suffix_array
from signalsieve.llm.words import combine_hashes, hash_windows
from signalsieve.operators.joins import join_lookup

SHARD_BYTES = 1 << 20
GRAM_BYTES = 32
GRAM_SAMPLING = 32
SEGMENT_STRINGS = 4096
# Bytes are hashed in stripes small enough to fit in the CPU cache.
STRIPE_BYTES = 1 << 15

SEGMENT_SCHEMA = "anchor bigint, doc_id bigint, start bigint, size bigint, piece binary"
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
# Each row is either a duplicate span (first three columns) or a sorted run of suffixes to merge.
SHARD_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int64(),
        "lane": pa.int64(),
        "text": pa.binary(),
        "suffixes": pa.list_(pa.int64()),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
    }
)
RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Duplicates are detected on the original input.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
    removed ranges as byte offsets, end exclusive) and ``kept`` (the remaining bytes). A span may
    split a multi-byte character. Null text is treated as empty, and text shorter than ``length`` is
    unchanged. See :mod:`signalsieve.llm` for the handling of null ids, duplicate ids, extra columns
    and empty tables.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    texts = corpus.select_texts(docs)
    segments = corpus.stored(_find_candidate_segments(texts, length), "pieces")

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, length)

    def merge_runs(runs: pa.Table) -> pa.Table:
        return _merge_runs(runs, length)

    by_shard = _assign_shards(segments, shard_bytes).groupBy("shard")
    results = corpus.stored(
        by_shard.applyInArrow(search_shard, from_arrow_schema(SHARD_RESULT_SCHEMA)),
        "repeats",
    )
    local_spans = results.where("anchor IS NULL").select("doc_id", "start", "end")
    runs = results.where("anchor IS NOT NULL").drop("doc_id", "start", "end")
    cross_shard_spans = runs.groupBy("anchor", "lane").applyInArrow(
        merge_runs, SPAN_SCHEMA
    )

    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end")))
    spans = (
        local_spans.unionByName(cross_shard_spans)
        .groupBy("doc_id")
        .agg(F.flatten(sorted_spans).alias("found"))
    )
    spans = corpus.broadcast_if_small(corpus.stored(spans, "repeated-spans"))
    return corpus.map_batches(
        texts.join(spans, "doc_id", "left"), _remove_spans, RESULT_SCHEMA
    )


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return text segments such that each candidate duplicate is fully contained in exactly one."""
    blocks, total_bytes = corpus.assign_blocks(texts, corpus.BLOCK_BYTES)
    n_shards = corpus.compute_shard_count(
        blocks, total_bytes // GRAM_SAMPLING, exchange.KEYS_PER_SHARD
    )
    gram_bytes = min(GRAM_BYTES, length)

    def build_sketch(block: pa.Table) -> pa.Table:
        _, hashes = _sample_grams(*ragged.flatten(block["text"]), gram_bytes)
        return count_min.build_partial_sketch(block, hashes, n_shards)

    def extract_segments(block: pa.Table, replies: pa.Table) -> pa.Table:
        data, bounds = ragged.flatten(block["text"])
        offsets, hashes = _sample_grams(data, bounds, gram_bytes)
        singleton_offsets = offsets[~count_min.may_repeat(hashes, n_shards, replies)]
        # A candidate range stays within one document and contains no full n-gram known to be unique.
        starts = np.sort(np.concatenate([bounds[:-1], singleton_offsets + 1]))
        sizes = (
            np.sort(np.concatenate([bounds[1:], singleton_offsets + gram_bytes - 1]))
            - starts
        )
        starts = starts[sizes >= length]
        sizes = sizes[sizes >= length]
        anchors, starts, sizes = _split_by_anchor(
            data, starts, sizes, length, gram_bytes
        )
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        segments = pa.array(_slice_bytes(data, starts, sizes), pa.binary())
        columns = [
            anchors,
            block["doc_id"].take(doc_indices),
            starts - bounds[doc_indices],
            sizes,
            segments,
        ]
        return pa.table(columns, ["anchor", "doc_id", "start", "size", "piece"])

    by_block = blocks.groupBy("block")
    replies = count_min.merge(
        by_block.applyInArrow(build_sketch, count_min.PARTIAL_SKETCH_SCHEMA)
    )
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(
        extract_segments, SEGMENT_SCHEMA
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    return [data[start:end].tobytes() for start, end in zip(starts, starts + sizes)]


def _iter_gram_hashes(
    data: np.ndarray, gram_bytes: int, window_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each stripe's offset and the n-gram hashes covering ``window_bytes`` from each position."""
    for offset in range(0, len(data) - window_bytes + 1, STRIPE_BYTES):
        words = suffix_array.sliding_uint64(
            data[offset : offset + STRIPE_BYTES + window_bytes - 1]
        )[:-8]
        yield offset, (
            hash_windows(words, gram_bytes, covered=8)
            if gram_bytes > 8
            else combine_hashes(words, 0)
        )


def _sample_grams(
    data: np.ndarray, bounds: np.ndarray, gram_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return offsets and hashes of n-grams sampled by content, so all copies are sampled or none."""
    offsets = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for stripe_start, stripe_hashes in _iter_gram_hashes(data, gram_bytes, gram_bytes):
        sampled = np.flatnonzero(stripe_hashes < np.uint64((1 << 64) // GRAM_SAMPLING))
        offsets.append(stripe_start + sampled)
        hashes.append(combine_hashes(stripe_hashes[sampled], 1))
    offsets = np.concatenate(offsets)
    hashes = np.concatenate(hashes)
    within_doc = (
        offsets + gram_bytes <= bounds[np.searchsorted(bounds, offsets, "right")]
    )
    return offsets[within_doc], hashes[within_doc]


def _split_by_anchor(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
    gram_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges where the anchor changes and return each segment's anchor, start and size."""
    concatenated = np.frombuffer(b"".join(_slice_bytes(data, starts, sizes)), np.uint8)
    bounds = ragged.lengths_to_bounds(sizes)
    anchors = np.zeros(len(concatenated), np.uint64)
    for stripe_start, min_hashes in _iter_gram_hashes(concatenated, gram_bytes, length):
        covered = 1
        while step := min(covered, length - gram_bytes + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[stripe_start : stripe_start + len(min_hashes)] = min_hashes
    is_split_point = ragged.run_start_mask(anchors)
    start_limits = bounds[1:] - length + 1
    is_split_point[bounds[:-1]] = is_split_point[start_limits] = True
    split_points = np.flatnonzero(is_split_point)
    # Cap the segment size. Only periodic text keeps the same anchor for this long.
    for run in np.flatnonzero(np.diff(split_points) > SEGMENT_STRINGS):
        is_split_point[split_points[run] : split_points[run + 1] : SEGMENT_STRINGS] = (
            True
        )
    split_points = np.flatnonzero(is_split_point)
    range_indices = np.searchsorted(bounds, split_points, "right") - 1
    is_valid = split_points < start_limits[range_indices]
    segment_sizes = np.diff(split_points, append=len(concatenated)) + length - 1
    segment_starts = starts[range_indices] + split_points - bounds[range_indices]
    return (
        anchors[split_points[is_valid]].view(np.int64),
        segment_starts[is_valid],
        segment_sizes[is_valid],
    )


def _assign_shards(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add each segment's ``shard`` and ``parts``, the number of salt buckets for its anchor."""
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    n_shards = corpus.compute_shard_count(segments, total_bytes, shard_bytes)
    # Buckets of half a shard keep the load balanced even though they are assigned at random.
    n_salts = F.ceil(F.sum("size") / (total_bytes // (2 * n_shards) + 1)).alias("parts")
    hot_anchors = corpus.stored(
        segments.groupBy("anchor").agg(n_salts).where("parts > 1"), "anchors"
    )
    position_hash = F.xxhash64("doc_id", "start")
    with_salt_counts = join_lookup(
        segments, hot_anchors, ["anchor"], position_hash, "left"
    ).fillna({"parts": 1})
    salt = corpus.shard_id(F.col("parts"), position_hash)
    return with_salt_counts.withColumn(
        "shard", corpus.shard_id(n_shards, "anchor", salt)
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the duplicate spans within a shard and the sorted suffixes of its salted anchors."""
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    row_to_segment = encoded.indices.to_numpy()
    _, segment_to_row, segment_counts = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )
    doc_id, start, size = (
        shard[name].to_numpy() for name in ("doc_id", "start", "size")
    )
    is_duplicate = segment_counts[row_to_segment] > 1
    duplicate_segments = pa.table(
        {"doc_id": doc_id, "start": start, "end": start + size}
    ).filter(is_duplicate)

    data, bounds = ragged.flatten(encoded.dictionary)
    order = suffix_array.sort_suffixes(data, length)
    substring_ids = np.cumsum(suffix_array.compute_lcp_array(data, order) < length)
    within_segment = np.zeros(len(data), dtype=bool)
    within_segment[ragged.window_starts(bounds, length)] = True
    valid = np.flatnonzero(within_segment[order])
    order = order[valid]
    is_group_start = ragged.run_start_mask(substring_ids[valid])

    def locate_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_ids = np.searchsorted(bounds, suffixes, "right") - 1
        return (
            segment_to_row[segment_ids],
            start[segment_to_row[segment_ids]] + suffixes - bounds[segment_ids],
        )

    rows, starts = locate_suffixes(
        np.sort(order[~(is_group_start & np.append(is_group_start[1:], True))])
    )
    results = [
        duplicate_segments,
        _build_spans(
            doc_id[rows[~is_duplicate[rows]]], starts[~is_duplicate[rows]], length
        ),
    ]

    anchor = shard["anchor"].to_numpy()
    n_salts = shard["parts"].to_numpy()
    is_salted = np.repeat(n_salts[segment_to_row] > 1, np.diff(bounds))
    suffixes = order[is_group_start & is_salted[order]]
    if len(suffixes):
        rows, starts = locate_suffixes(suffixes)
        hashes = np.concatenate(
            [
                stripe_hashes
                for _, stripe_hashes in _iter_gram_hashes(data, length, length)
            ]
        )
        lanes = hashes[suffixes].view(np.int64) % n_salts[rows]
        results.append(
            _build_sorted_runs(
                data, suffixes, anchor[rows], lanes, doc_id[rows], starts, length
            )
        )
    return pa.concat_tables(
        [SHARD_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
    )


def _build_spans(doc_ids: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    """Return the spans covered by the substrings, merging those at consecutive offsets."""
    runs = ragged.run_bounds(doc_ids, starts - np.arange(len(starts)))
    columns = [doc_ids[runs[:-1]], starts[runs[:-1]], starts[runs[1:] - 1] + length]
    return pa.table(columns, ["doc_id", "start", "end"])


def _build_sorted_runs(
    data: np.ndarray,
    suffixes: np.ndarray,
    anchors: np.ndarray,
    lanes: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> pa.Table:
    """Partition sorted suffixes into one run per anchor and lane, each with only the text it needs.

    A lane is a hash bucket, so equal substrings share one. Each anchor has as many lanes as salt
    buckets, so merging a lane is about one shard's work regardless of anchor skew.
    """
    order = np.lexsort((lanes, anchors))
    runs = []
    for start, end in pairwise(ragged.run_bounds(anchors[order], lanes[order])):
        run = order[start:end]
        offsets, rank = np.unique(suffixes[run], return_inverse=True)
        slice_lengths = np.minimum(np.diff(offsets, append=len(data)), length)
        runs.append(
            {
                "anchor": anchors[run[0]],
                "lane": lanes[run[0]],
                "text": data[ragged.concat_ranges(offsets, slice_lengths)].tobytes(),
                "suffixes": ragged.lengths_to_bounds(slice_lengths)[rank],
                "doc_ids": doc_ids[run],
                "starts": starts[run],
            }
        )
    return pa.Table.from_pylist(runs, SHARD_RESULT_SCHEMA)


def _merge_runs(runs: pa.Table, length: int) -> pa.Table:
    """Merge one lane's runs and return the spans of substrings found in two or more shards."""
    data, text_bounds = ragged.flatten(runs["text"])
    columns = [
        runs[name].combine_chunks() for name in ("suffixes", "doc_ids", "starts")
    ]
    suffixes, doc_ids, starts = (column.flatten().to_numpy() for column in columns)
    bounds = ragged.lengths_to_bounds(columns[0].value_lengths().to_numpy())
    strings = suffix_array.extract_prefixes(
        data, suffixes + text_bounds[ragged.parent_indices(bounds)], length
    )
    duplicates = np.flatnonzero(suffix_array.flag_cross_run_duplicates(strings, bounds))
    duplicates = duplicates[np.lexsort((starts[duplicates], doc_ids[duplicates]))]
    return _build_spans(doc_ids[duplicates], starts[duplicates], length)


def _merge_spans(flat_spans: list[int]) -> list[list[int]]:
    """Merge overlapping or adjacent spans, given as ``start, end, start, ...`` sorted by start."""
    spans: list[list[int]] = []
    for start, end in zip(flat_spans[::2], flat_spans[1::2]):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in ragged.chunk_batches(batches, "text"):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        removed_spans = [
            _merge_spans(flat_spans or []) for flat_spans in batch["found"].to_pylist()
        ]
        kept_texts = [
            b"".join(
                text[left[1] : right[0]]
                for left, right in pairwise([(0, 0), *spans, (len(text), 0)])
            )
            for text, spans in zip(texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(kept_text)
                    for text, kept_text in zip(texts, kept_texts)
                ],
                "spans": pa.array(
                    [list(map(tuple, spans)) for spans in removed_spans], span_type
                ),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )
