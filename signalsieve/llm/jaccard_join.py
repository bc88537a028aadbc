"""Exact Jaccard similarity join on word shingles, implemented as a metric-space join.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus do
not partition it usefully. The initial pivots are therefore nearby documents: each shingle maps to
the first document containing it, and a document is assigned to the pivot regions of its rarest
shingles. Similar documents must share one of these shingles (prefix filtering, Chaudhuri et al.,
2006), so there are no false negatives. Regions are then split and joined using distances to
pivots; see :mod:`.voronoi_join`.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus, exchange, ragged
from signalsieve.llm.components import connected_components
from signalsieve.llm.jaccard_space import JaccardSpace
from signalsieve.llm.voronoi_join import TASK_LOAD, join_regions
from signalsieve.llm.words import split_words, hash_windows
from signalsieve.operators.joins import join_lookup

BYTES_PER_WORD = 6
# A shingle's rank packs its document frequency, pivot block and pivot row index into one integer.
COUNT_BITS, BLOCK_BITS, PLACE_BITS = 17, 30, 16
COUNT_SCHEMA = "block int, shard int, keys binary, counts binary, places binary"
RANK_SCHEMA = f"{exchange.FLAG_SCHEMA}, ranks binary"
SHINGLE_SET_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, regions array<bigint>, shingles binary"


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets, and the mapping from documents to those sets.

    Each set is represented by its smallest ``doc_id``.
    ``pairs`` has ``left_id`` < ``right_id``, ``intersection`` and ``union``. ``membership`` has
    ``doc_id``, ``n_shingles`` and ``representative`` for every document.
    """

    pairs: DataFrame
    membership: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``membership`` with ``n_links``, the number of other documents each matches."""
        group_sizes = corpus.stored(
            self.membership.groupBy("representative").count(), "set-holders"
        )
        symmetric_edges = self.pairs.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (neighbour, representative)"
        )
        neighbour_sizes = symmetric_edges.join(group_sizes, "representative").select(
            "neighbour", "count"
        )
        n_links = (F.sum("count") - 1).alias("n_links")
        counts = (
            group_sizes.union(neighbour_sizes)
            .groupBy("representative")
            .agg(n_links)
            .filter("n_links > 0")
        )
        counts = corpus.stored(counts, "link-counts")
        with_counts = join_lookup(
            self.membership, counts, ["representative"], "doc_id", "left"
        )
        return with_counts.select(*self.membership.columns, "n_links").fillna(
            {"n_links": 0}
        )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains the
    distinct 64-bit hashes of its ``shingle_words``-word windows; shorter texts yield one shingle.
    Two documents match if the Jaccard similarity of their sets is greater than or equal to
    ``threshold``. A null text or one without words has an empty set and matches nothing. Null
    ids, duplicate ids, extra columns and empty tables follow the rules of :mod:`signalsieve.llm`.
    """
    shingle_sets, duplicates, edges = _run_similarity_join(
        docs, shingle_words, threshold, task_load, every_pair=False
    )
    components = connected_components(duplicates.union(edges)).toDF(
        "doc_id", "component_id"
    )
    return _join_with_doc_id_fallback(shingle_sets, components, "component_id")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = TASK_LOAD,
) -> SimilarPairs:
    """Return all matches as defined by :func:`cluster_near_duplicates`, collapsing identical sets.

    The number of pairs is quadratic in the size of a near-duplicate group; computing only the
    clusters is much cheaper.
    """
    shingle_sets, duplicates, pairs = _run_similarity_join(
        docs, shingle_words, threshold, task_load, every_pair=True
    )
    return SimilarPairs(
        pairs.distinct(),
        _join_with_doc_id_fallback(shingle_sets, duplicates, "representative"),
    )


def _join_with_doc_id_fallback(
    shingle_sets: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    joined = shingle_sets.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    return joined.withColumn(label_col, F.coalesce(label_col, "doc_id"))


def _run_similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    task_load: int,
    every_pair: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, a duplicate-to-representative mapping, and distinct-set matches."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    space = JaccardSpace(Fraction(threshold).limit_denominator(10**6))
    shingle_sets = corpus.stored(
        _build_sets_with_regions(docs, shingle_words, space), "shingle-sets"
    )
    candidates = shingle_sets.filter("digest IS NOT NULL")
    with_representative = corpus.with_group_minimum(
        candidates.select("doc_id", "digest"),
        "digest",
        "doc_id",
        "representative",
        spread_by="doc_id",
    )
    duplicates = with_representative.filter("doc_id != representative").select(
        "doc_id", "representative"
    )
    duplicates = corpus.stored(duplicates, "copies")
    distinct_sets = candidates.join(
        corpus.broadcast_if_small(duplicates), "doc_id", "left_anti"
    )
    region = F.explode("regions").alias("region")
    members = distinct_sets.select(region, "doc_id", "n_shingles", "shingles")
    return shingle_sets, duplicates, join_regions(members, space, every_pair, task_load)


def _build_sets_with_regions(
    docs: DataFrame, width: int, space: JaccardSpace
) -> DataFrame:
    """Return each document's shingle count, plus the set and initial regions of join candidates."""
    blocks, total_bytes = corpus.assign_blocks(
        corpus.select_texts(docs), corpus.BLOCK_BYTES
    )
    num_shards = corpus.compute_shard_count(
        blocks, total_bytes // BYTES_PER_WORD, exchange.KEYS_PER_SHARD
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, bounds = _build_shingle_sets(block.sort_by("doc_id")["text"], width)
        shard_keys = exchange.to_shard_keys(shingles, num_shards)
        keys, first_indices, counts = np.unique(
            shard_keys, return_index=True, return_counts=True
        )
        return exchange.build_requests(
            block,
            keys,
            keys=keys.astype(np.uint32),
            counts=np.minimum(counts, 255).astype(np.uint8),
            places=ragged.parent_indices(bounds)[first_indices].astype(np.uint16),
        )

    def assign_regions(block: pa.Table, replies: pa.Table) -> pa.Table:
        shingles, bounds = _build_shingle_sets(block["text"], width)
        is_shared = exchange.unpack_flag_replies(replies)
        ranks = np.zeros(len(is_shared), np.int64)
        ranks[is_shared], _ = ragged.flatten(
            replies.sort_by("shard")["ranks"], np.int64
        )
        _, key_indices = np.unique(
            exchange.to_shard_keys(shingles, num_shards), return_inverse=True
        )
        return _assign_initial_regions(
            block["doc_id"], shingles, bounds, ranks[key_indices], space
        )

    by_block = blocks.groupBy("block")
    replies = (
        by_block.applyInArrow(count_shingles, COUNT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_rank_shared_shingles, RANK_SCHEMA)
    )
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(
        assign_regions, SHINGLE_SET_SCHEMA
    )


def _build_shingle_sets(
    texts: ragged.Values, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    words = split_words(texts, lower=True)
    lengths = np.diff(words.bounds)
    # Zero-pad short, non-empty texts to the width of one shingle.
    padded_bounds = ragged.lengths_to_bounds(
        np.where(lengths > 0, np.maximum(lengths, width), 0)
    )
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    hashes[ragged.concat_ranges(padded_bounds[:-1], lengths)] = words.digests()[0][
        words.codes
    ]
    shingles = hash_windows(hashes, width)[ragged.window_starts(padded_bounds, width)]
    bounds = ragged.lengths_to_bounds(np.maximum(np.diff(padded_bounds) - width + 1, 0))
    for doc_shingles in np.split(shingles, bounds[1:-1]):
        doc_shingles.sort()
    distinct_mask = ragged.run_start_mask(ragged.parent_indices(bounds), shingles)
    return shingles[distinct_mask], ragged.lengths_to_bounds(distinct_mask)[bounds]


def _rank_shared_shingles(asked: pa.Table) -> pa.Table:
    """Build per-block replies that flag and rank the keys occurring in multiple documents.

    Shingles whose truncated keys collide share a rank. This only adds candidates, since prefix
    filtering works with any shingle ordering that is consistent across documents.
    """
    keys, bounds = ragged.flatten(asked["keys"], np.uint32)
    counts, _ = ragged.flatten(asked["counts"])
    row_indices, _ = ragged.flatten(asked["places"], np.uint16)
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_freqs = np.minimum(
        np.bincount(key_indices, counts), (1 << COUNT_BITS) - 1
    ).astype(np.int64)
    is_shared = (doc_freqs > 1)[key_indices]
    key_indices = key_indices[is_shared]
    block_ids = np.repeat(asked["block"].to_numpy(), np.diff(bounds))[is_shared]
    candidate_ranks = (
        ((doc_freqs[key_indices] << BLOCK_BITS) | block_ids) << PLACE_BITS
    ) | row_indices[is_shared]
    ranks = np.full(len(doc_freqs), np.iinfo(np.int64).max)
    np.minimum.at(ranks, key_indices, candidate_ranks)
    packed_ranks = ragged.to_binary_array(
        ranks[key_indices], ragged.lengths_to_bounds(is_shared)[bounds]
    )
    return exchange.build_flag_replies(asked, is_shared, bounds).append_column(
        "ranks", packed_ranks
    )


def _assign_initial_regions(
    doc_ids: ragged.Values,
    shingles: np.ndarray,
    bounds: np.ndarray,
    ranks: np.ndarray,
    space: JaccardSpace,
) -> pa.Table:
    """Build a block's :data:`SHINGLE_SET_SCHEMA` rows. Single-document shingles have rank 0."""
    sizes = np.diff(bounds)
    singleton_counts = np.diff(ragged.lengths_to_bounds(ranks == 0)[bounds])
    digests, regions, shingle_sets = ([None] * len(sizes) for _ in range(3))
    for doc_idx, size in enumerate(sizes.tolist()):
        # Prefix filter: a match must contain at least one of the prefix_length rarest shingles.
        prefix_length = size - math.ceil(size * space.threshold) + 1
        if singleton_counts[doc_idx] < prefix_length <= size:
            doc_slice = slice(bounds[doc_idx], bounds[doc_idx + 1])
            pivot_ids = np.sort(ranks[doc_slice])[
                singleton_counts[doc_idx] : prefix_length
            ] % (1 << (BLOCK_BITS + PLACE_BITS))
            regions[doc_idx], shingle_sets[doc_idx] = (
                np.unique(pivot_ids),
                shingles[doc_slice].tobytes(),
            )
            digests[doc_idx] = xxhash.xxh3_128_digest(shingle_sets[doc_idx])
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "regions": pa.array(regions, pa.list_(pa.int64())),
            "shingles": pa.array(shingle_sets, pa.binary()),
        }
    )
