"""Exact curves for multiple scores of the same rows, e.g. per feature, model or boosting round.

``curves.compute_class_curve`` would need one row per input row and score. Here each task counts its
distinct scores in arrays and splits them into slices of the score range. Spark shuffles each
slice's arrays to one task, which merges them. Each task also emits, for every slice, its number of
rows with higher scores. Their sum is the slice's cumulative offset, so only one shuffle is needed,
with no window or join.

Equal scores are pre-aggregated before the shuffle, so a frequent score does not become a hot key.
Slice boundaries come from a sample and affect only load balancing, not the result. Regardless of
partition size, a task holds about SCORES_PER_TALLY scores before the shuffle and ROWS_PER_SLICE
after it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.operators.joins import get_shuffle_partitions
from signalsieve.schema import LABEL, SEED

# Returns named arrays with one score per row. Non-finite scores are excluded from their curve.
Scorer = Callable[[pa.RecordBatch | pa.Table], Mapping[str, np.ndarray]]

ROWS_PER_DRAW = 1 << 12
MAX_SAMPLE_ROWS = 1 << 20
MIN_SAMPLES_PER_SLICE = 4
ROWS_PER_SLICE = 1 << 19
SLICES_PER_TASK = 16
BATCHES_PER_TALLY = 100
SCORES_PER_TALLY = 1 << 22

CLASSES = {"positives": 1, "negatives": 0}
PARTIAL_COUNTS_SCHEMA = (
    "name string, slice bigint, label bigint, higher bigint, total bigint, "
    "scores array<double>, counts array<int>"
)
CURVE_SCHEMA = "name string, score double, " + ", ".join(
    f"{count}{suffix} bigint"
    for count in CLASSES
    for suffix in ("", "_before", "_total")
)

register_pickle_by_value(__name__)


def own_columns(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Return every column except the label as a score. This is the default scorer."""
    return {
        name: np.asarray(batch[name]) for name in batch.column_names if name != LABEL
    }


def _choose_slice_boundaries(rows: DataFrame, scorer: Scorer) -> dict[str, np.ndarray]:
    """Return quantiles of each score from a sample of at most MAX_SAMPLE_ROWS rows.

    Uses enough quantiles to keep the cluster busy and slice sizes near ROWS_PER_SLICE; an empty
    sample yields none. Executors score and sort the sample, so only the quantiles are collected.
    """
    target_slices = SLICES_PER_TASK * get_shuffle_partitions(rows)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer(pa.RecordBatch.from_struct_array(batch["row"]))
            sizes = {
                "draws": [np.asarray(batch["draws"]).sum()],
                "curves": [len(scores)],
            }
            for name, values in scores.items():
                yield pa.record_batch(
                    {"name": [name], **sizes, "scores": [values.astype(float)]}
                )

    def compute_quantiles(sample: pa.Table) -> pa.Table:
        values = np.asarray(sample["scores"].combine_chunks().flatten())
        slices_by_size = (
            np.asarray(sample["draws"]).sum() * ROWS_PER_DRAW / ROWS_PER_SLICE
        )
        slices_by_tasks = target_slices / sample["curves"][0].as_py()
        step = max(
            MIN_SAMPLES_PER_SLICE,
            math.ceil(len(values) / max(slices_by_size, slices_by_tasks)),
        )
        cuts = np.unique(np.sort(values[np.isfinite(values)])[step::step])
        return pa.table({"name": sample["name"][:1], "cuts": [cuts]})

    boundaries = (
        rows.sample(1 / ROWS_PER_DRAW, SEED)
        .groupBy(F.floor(F.rand(SEED) * MAX_SAMPLE_ROWS).alias("slot"))
        .agg(F.count("*").alias("draws"), F.first(F.struct(*rows.columns)).alias("row"))
        .mapInArrow(
            score_batches,
            "name string, draws bigint, curves bigint, scores array<double>",
        )
        .groupBy("name")
        .applyInArrow(compute_quantiles, "name string, cuts array<double>")
        .toArrow()
    )
    return {
        name.as_py(): np.array(cuts.values) for name, cuts in zip(*boundaries.columns)
    }


def _iter_score_chunks(
    batches: Iterator[pa.RecordBatch], scorer: Scorer
) -> Iterator[tuple[str, int, np.ndarray]]:
    """Buffer finite scores by name and label, and yield them at the score or batch limit."""
    buffers, buffered_count = defaultdict(list), 0

    def flush() -> Iterator[tuple[str, int, np.ndarray]]:
        for name, label in list(buffers):
            yield name, label, np.concatenate(buffers.pop((name, label)))

    for batch_no, batch in enumerate(batches, start=1):
        labels = np.asarray(batch[LABEL])
        indices_by_label = {
            label: np.flatnonzero(labels == label) for label in CLASSES.values()
        }
        for name, scores in scorer(batch).items():
            for label, indices in indices_by_label.items():
                # Buffer copies only. A view of one column would keep the whole batch in memory.
                class_scores = scores[indices]
                buffers[name, label].append(class_scores[np.isfinite(class_scores)])
            buffered_count += len(scores)
        if buffered_count >= SCORES_PER_TALLY or batch_no % BATCHES_PER_TALLY == 0:
            yield from flush()
            buffered_count = 0
    yield from flush()


def _build_slice_batch(
    name: str, label: int, slices: np.ndarray, **overrides
) -> pa.RecordBatch:
    """Build one row per slice. Value columns not in ``overrides`` default to zero or empty."""
    size = len(slices)
    empty_offsets = np.zeros(len(slices) + 1, np.int32)
    columns = {
        "name": pa.repeat(name, size),
        "slice": slices,
        "label": np.full(size, label),
        "higher": np.zeros(size, np.int64),
        "total": np.zeros(size, np.int64),
        "scores": pa.ListArray.from_arrays(empty_offsets, np.empty(0)),
        "counts": pa.ListArray.from_arrays(empty_offsets, np.empty(0, np.int32)),
    }
    return pa.record_batch(columns | overrides)


def _iter_partial_counts(
    batches: Iterator[pa.RecordBatch], scorer: Scorer, cuts: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct scores and their counts, for non-empty slices only.

    Finally, yield a row for every slice with the task's row count in higher slices and in total.
    """
    counts_below = {}
    for name, label, values in _iter_score_chunks(batches, scorer):
        scores, counts = np.unique(values, return_counts=True)
        offsets = np.concatenate(
            [[0], np.searchsorted(scores, cuts.get(name, [])), [len(scores)]]
        )
        counts_below[name, label] = (
            counts_below.get((name, label), 0)
            + np.append(0, np.cumsum(counts))[offsets]
        )
        if len(scores):
            yield _build_slice_batch(
                name,
                label,
                np.flatnonzero(np.diff(offsets)),
                scores=pa.ListArray.from_arrays(np.unique(offsets), scores),
                counts=pa.ListArray.from_arrays(
                    np.unique(offsets), counts.astype(np.int32)
                ),
            )
    for (name, label), cumulative in counts_below.items():
        total = np.full(len(cumulative) - 1, cumulative[-1])
        yield _build_slice_batch(
            name,
            label,
            np.arange(len(total)),
            higher=total - cumulative[1:],
            total=total,
        )


def _merge_partial_counts(partials: pa.Table) -> pa.Table:
    """Merge all tasks' partial counts for one slice into curve points, by ascending score."""
    score_arrays = partials["scores"].combine_chunks()
    labels = np.asarray(partials["label"])
    # return_index makes NumPy use a stable sort, which only has to merge the presorted arrays.
    scores, _, inverse = np.unique(
        score_arrays.flatten(), return_index=True, return_inverse=True
    )
    bins = 2 * inverse + np.repeat(labels, score_arrays.value_lengths())
    class_counts = np.bincount(
        bins, partials["counts"].combine_chunks().flatten(), 2 * len(scores)
    )

    # Adding zero normalizes -0.0 to 0.0, matching Spark's grouping behavior.
    points = {
        "name": pa.repeat(partials["name"][0], len(scores)),
        "score": scores + 0.0,
    }
    for name, label in CLASSES.items():
        counts, mask = class_counts[label::2].astype(np.int64), labels == label
        higher, total = (
            np.asarray(partials[column])[mask].sum() for column in ("higher", "total")
        )
        points[name] = counts
        points[f"{name}_before"] = higher + counts.sum() - np.cumsum(counts)
        points[f"{name}_total"] = np.full(len(scores), total)
    return pa.table(points)


def compute_wide_curves(
    rows: DataFrame,
    name: str,
    scorer: Scorer = own_columns,
    shortlist: Callable[[pa.Table], pa.Table] = lambda points: points,
) -> DataFrame:
    """Return the ``compute_class_curve`` points for each score, identified by column ``name``.

    Only rows with label 0 or 1 are counted. All columns of ``rows`` are passed to the scorer, and
    ``rows`` is scanned twice. When searching for the best point, use ``shortlist`` to filter each
    slice down to its candidates.
    """
    cuts = rows.sparkSession.sparkContext.broadcast(
        _choose_slice_boundaries(rows, scorer)
    )
    return (
        rows.mapInArrow(
            lambda batches: _iter_partial_counts(batches, scorer, cuts.value),
            PARTIAL_COUNTS_SCHEMA,
        )
        .groupBy("name", "slice")
        .applyInArrow(
            lambda partials: shortlist(_merge_partial_counts(partials)), CURVE_SCHEMA
        )
        .withColumnRenamed("name", name)
    )
