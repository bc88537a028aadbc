"""Train MLlib-compatible gradient-boosted trees on large tables, using blocks of binned rows.

MLlib caches several objects per row, recreates them in every iteration, and adds each row to the
histograms at every level. This module caches rows as arrays with one byte per feature and uses
histogram subtraction: each pass aggregates only the smaller child of a split and derives its
sibling from the parent. Bin edges, loss and splits follow MLlib, and the result is an MLlib model.
It can differ from MLlib's own fit by floating-point error, and when two splits have equal gain,
since rounding decides such ties in MLlib.

Histograms use integer sums, so the model doesn't depend on how blocks are partitioned across tasks.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.models.binning import compute_bin_edges
from signalsieve.models.boosted_model import TreeNode, build_boosted_model
from signalsieve.models.catalog import ModelSpec
from signalsieve.operators.scaling import VECTOR_COLUMN
from signalsieve.schema import LABEL
from signalsieve.sources.scratch import has_scratch_space

# A block of rows: bin indices by feature, labels as -1 or 1, and current margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps node id to (feature, last bin of the left child), with parents before children.
Splits = Mapping[int, tuple[int, int]]

# Below this row count, Python task startup takes longer than MLlib's passes.
MIN_ROWS = 500_000
# Node ids must fit in a byte, and each iteration extends the RDD lineage of the blocks.
MAX_SETTINGS = {"maxDepth": 7, "maxIter": 50, "stepSize": 1.0}

ROWS_PER_PIECE = 1 << 14
CHUNKS_PER_BLOCK = 8
ROWS_PER_TASK = 1 << 22
HISTOGRAMS_PER_MERGE = 128

register_pickle_by_value(__name__)


def is_applicable(spec: ModelSpec, vectors: DataFrame, rows: int) -> bool:
    """Return whether ``fit`` supports this classifier and is faster than MLlib at this size."""
    if spec.family is not GBTClassifier or rows < MIN_ROWS:
        return False
    is_supported = all(
        name in MAX_SETTINGS and 0 < value <= MAX_SETTINGS[name]
        for name, value in spec.settings.items()
    )
    attrs = vectors.schema[VECTOR_COLUMN].metadata.get("ml_attr", {}).get("attrs", {})
    return (
        is_supported
        and set(attrs) <= {"numeric"}
        and has_scratch_space(vectors.sparkSession)
    )


def fit(
    estimator: GBTClassifier, vectors: DataFrame, rows: int
) -> GBTClassificationModel:
    """Train the equivalent of ``estimator.fit`` on labelled vectors of continuous features.

    ``rows`` is the row count of ``vectors``.
    """
    edges = compute_bin_edges(
        vectors, rows, estimator.getMaxBins(), estimator.getSeed()
    )
    # Squared targets are at most 16. At this fixed-point scale, per-block sums fit in a double
    # and global sums in a bigint.
    unit = 2.0 ** -min(32, 58 - rows.bit_length())
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    blocks = _build_blocks(vectors, rows, edges)
    cached_rdds = []
    trees = []
    try:
        for weight in weights:
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            # The first tree fits the labels, which equal half the negative gradient at margin 0.
            tree, cuts = _grow_tree(
                blocks, edges, estimator.getMaxDepth(), 1.0 if trees else 0.5, unit
            )
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            margin_updates = np.zeros(max(tree) + 1)
            margin_updates[list(tree)] = [weight * node.mean for node in tree.values()]
            blocks = blocks.map(partial(_add_tree, cuts=cuts, terms=margin_updates))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return build_boosted_model(
        vectors.sparkSession, estimator, trees, weights, len(edges)
    )


def _build_blocks(
    vectors: DataFrame, rows: int, edges: Sequence[np.ndarray]
) -> RDD[Block]:
    """Bin rows into zero-margin blocks, partitioned evenly over a multiple of the core count."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_PIECE):
                labels, features = batch.slice(start, ROWS_PER_PIECE).columns
                values = (
                    np.asarray(features.flatten()).reshape(len(labels), len(edges)).T
                )
                if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
                    raise ValueError(
                        "Boosting needs labels of 0 or 1 and finite features"
                    )
                bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
                signs = (2 * np.asarray(labels) - 1).astype(np.int8)
                yield pa.record_batch(
                    {"bins": [bins.tobytes()], "signs": [signs.tobytes()]}
                )

    def merge_chunks(chunks: Iterator[Row]) -> Iterator[Block]:
        while group := list(islice(chunks, CHUNKS_PER_BLOCK)):
            bins = [
                np.frombuffer(chunk.bins, np.uint8).reshape(len(edges), -1)
                for chunk in group
            ]
            signs = np.frombuffer(b"".join(chunk.signs for chunk in group), np.int8)
            yield np.hstack(bins), signs, np.zeros(len(signs))

    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return (
        vectors.select(LABEL, vector_to_array(VECTOR_COLUMN))
        .mapInArrow(bin_batches, "bins binary, signs binary")
        .repartition(num_cores * math.ceil(rows / (num_cores * ROWS_PER_TASK)))
        .rdd.mapPartitions(merge_chunks)
    )


def _assign_nodes(bins: np.ndarray, cuts: Splits) -> np.ndarray:
    """Return the leaf node id for each row."""
    nodes = np.ones(bins.shape[1], np.uint8)
    for node_id, (feature, split_bin) in cuts.items():
        nodes += (nodes == node_id) * (nodes + (bins[feature] > split_bin))
    return nodes


def _add_tree(block: Block, cuts: Splits, terms: np.ndarray) -> Block:
    bins, signs, margins = block
    return bins, signs, margins + terms.take(_assign_nodes(bins, cuts))


def _compute_histograms(
    block: Block,
    cuts: Splits,
    nodes: Sequence[int],
    width: int,
    share: float,
    unit: float,
) -> np.ndarray:
    """Compute the row count, target sum and sum of squares per node, feature and bin.

    Sums are fixed-point integers in steps of ``unit``. A row's target is the negative gradient of
    its log loss, scaled by ``share``.
    """
    bins, signs, margins = block
    offsets = np.full(256, -1)
    offsets[nodes] = width * np.arange(len(nodes))
    offsets = offsets.take(_assign_nodes(bins, cuts))
    row_indices = np.flatnonzero(offsets >= 0)
    offsets, bins, signs, margins = (
        arr.take(row_indices, axis=-1) for arr in (offsets, *block)
    )
    targets = share * 4 * signs / (1 + np.exp(2 * signs * margins))
    stat_weights = None, np.rint(targets / unit), np.rint(targets * targets / unit)

    sums = np.empty((len(bins), len(stat_weights), len(nodes) * width), np.int64)
    for feature, column in enumerate(bins):
        flat_indices = offsets + column
        for index, weights in enumerate(stat_weights):
            sums[feature, index] = np.bincount(flat_indices, weights, sums.shape[-1])
    return sums.reshape(len(bins), len(stat_weights), len(nodes), width).transpose(
        2, 0, 3, 1
    )


def _find_best_split(left: np.ndarray, unit: float) -> tuple[int, int, float]:
    """Return the best (feature, last left bin, variance reduction) from a cumulative histogram."""
    right = left[0, -1] - left
    left_mean, right_mean = (
        side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
    )
    left_fraction = left[..., 0] / left[0, -1, 0]
    gains = left_fraction * (1 - left_fraction) * (unit * (left_mean - right_mean)) ** 2
    return *divmod(int(gains.argmax()), gains.shape[1]), float(gains.max())


def _grow_tree(
    blocks: RDD[Block],
    edges: Sequence[np.ndarray],
    max_depth: int,
    share: float,
    unit: float,
) -> tuple[dict[int, TreeNode], Splits]:
    """Fit a regression tree in one pass per level, returning its nodes and binned splits by id."""

    def make_leaf(sums: np.ndarray) -> TreeNode:
        return TreeNode(int(sums[0]), *(unit * sums[1:]).tolist())

    histogram_fn = partial(
        _compute_histograms, width=1 + max(map(len, edges)), share=share, unit=unit
    )
    reduce_depth = 1 + int(math.log(blocks.getNumPartitions(), HISTOGRAMS_PER_MERGE))
    tree, cuts, parent_hists, smaller_nodes = {}, {}, {}, [1]
    while smaller_nodes and smaller_nodes[0].bit_length() <= max_depth:
        hists = blocks.map(
            partial(histogram_fn, cuts=cuts, nodes=smaller_nodes)
        ).treeReduce(np.add, reduce_depth)
        level_hists = dict(zip(smaller_nodes, hists))
        level_hists |= {
            i ^ 1: parent_hists[i // 2] - level_hists[i] for i in smaller_nodes if i > 1
        }
        parent_hists, smaller_nodes = level_hists, []
        for node_id, histogram in level_hists.items():
            left = histogram.cumsum(axis=1)
            node = tree[node_id] = make_leaf(left[0, -1])
            feature, split_bin, gain = _find_best_split(left, unit)
            if gain > unit * unit:
                cuts[node_id] = feature, split_bin
                node.feature, node.threshold = feature, float(edges[feature][split_bin])
                node.gain = gain
                tree[2 * node_id] = make_leaf(left[feature, split_bin])
                tree[2 * node_id + 1] = make_leaf(
                    left[0, -1] - left[feature, split_bin]
                )
                smaller_nodes.append(
                    2 * node_id + (2 * tree[2 * node_id].rows > node.rows)
                )
    return tree, cuts
