"""A metric space over sets using the Jaccard distance (1 - Jaccard similarity)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from signalsieve.llm import ragged

Sets = Sequence[np.ndarray]

SAMPLE_SIZE = 16
LEAF_SIZE = 8
# Split only if the resulting regions together contain at most this fraction of the pairs.
MAX_USEFUL_SPLIT_RATIO = 0.9
MAX_MATRIX_CELLS = 1 << 21
# Widen windows by this margin so that floating-point rounding cannot drop a pair.
ROUNDING_TOLERANCE = 1e-9


def compute_overlap_sizes(
    sets: Sets, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection and union sizes between the sets indexed by ``rows`` and all sets."""
    sizes = np.array([len(members) for members in sets], np.int32)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_idx = ragged.parent_indices(ragged.lengths_to_bounds(sizes))[order]
    col_idx = np.cumsum(ragged.run_start_mask(elements[order])) - 1
    # Keep only elements that a set in ``rows`` shares with another set.
    is_shared = (
        (np.bincount(col_idx) > 1) & (np.bincount(col_idx, np.isin(set_idx, rows)) > 0)
    )[col_idx]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(ragged.run_start_mask(col_idx[is_shared])) - 1

    intersection = np.zeros((len(rows), len(sets)), np.int32)
    block_width = max(MAX_MATRIX_CELLS // len(sets), 1)
    for start, end in pairwise(ragged.run_bounds(col_idx // block_width)):
        incidence = np.zeros(
            (len(sets), col_idx[end - 1] % block_width + 1), np.float32
        )
        incidence[set_idx[start:end], col_idx[start:end] % block_width] = 1
        intersection += (incidence[rows] @ incidence.T).astype(np.int32)
    intersection[np.arange(len(rows)), rows] = sizes[rows]
    return intersection, sizes[rows, None] + sizes - intersection


@dataclass(frozen=True)
class JaccardSpace:
    """A space of non-empty sets. Two sets are linked if their similarity meets the threshold."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.threshold)

    def linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check which pairs meet the similarity threshold, using exact integer arithmetic."""
        numerator, denominator = map(np.int64, self.threshold.as_integer_ratio())
        return denominator * intersection >= numerator * union

    def split(
        self, sample: Sets, sets: Sets
    ) -> tuple[np.ndarray, list[int], np.ndarray]:
        """Partition ``sets`` into overlapping Voronoi regions around pivots from ``sample``.

        Pivots are chosen most central first and are more than two radii apart. A final outer
        region holds the sets more than two radii from every pivot, as if its own pivot were two
        radii from every set. By the triangle inequality, a set can link into another region only
        if that region's pivot is at most two radii further away than its own (one radius for sets
        in the outer region). Each set is replicated to every earlier region within this window,
        so every linked pair shares a region.

        Returns a region-by-set membership mask, the pivot indices in the sample, and a
        pivot-by-set mask of the pairs connected by links through the sample.
        """
        n_samples = len(sample)
        intersection, union = compute_overlap_sizes(
            [*sample, *sets], np.arange(n_samples)
        )
        distance = 1 - intersection / union
        linked = self.linked(intersection, union)
        pivots: list[int] = []
        for candidate in np.argsort(distance[:, :n_samples].sum(axis=1), kind="stable"):
            if (distance[candidate, pivots] > 2 * self.radius).all():
                pivots.append(candidate)

        pivot_distance = np.vstack(
            [distance[pivots, n_samples:], np.full(len(sets), 2 * self.radius)]
        )
        nearest = pivot_distance.argmin(axis=0)
        region = np.arange(len(pivot_distance))[:, None]
        window = (
            np.where(nearest == len(pivots), 1, 2) * self.radius + ROUNDING_TOLERANCE
        )
        membership = (region <= nearest) & (
            pivot_distance - pivot_distance.min(axis=0) <= window
        )
        reachable = np.linalg.matrix_power(linked[:, :n_samples], n_samples)[pivots]
        return membership, pivots, reachable @ linked[:, n_samples:]

    def join(self, sets: Sets, is_resolved: np.ndarray) -> Iterator[np.ndarray]:
        """Run a similarity self-join on ``sets``, skipping pairs in which both sets are resolved.

        Regions are split recursively while that prunes enough pairs. Yields arrays with four rows:
        the two set indices, the intersection size and the union size. A pair may be yielded more
        than once.
        """
        pending = [np.arange(len(sets))]
        while pending:
            members = pending.pop()
            rows = np.flatnonzero(~is_resolved[members])
            if len(members) < 2 or not len(rows):
                continue
            member_sets = [sets[member] for member in members]
            if len(rows) > LEAF_SIZE:
                membership, _, _ = self.split(
                    member_sets[:: len(member_sets) // SAMPLE_SIZE + 2], member_sets
                )
                if (membership.sum(axis=1) ** 2).sum() <= MAX_USEFUL_SPLIT_RATIO * len(
                    member_sets
                ) ** 2:
                    pending += [members[region] for region in membership]
                    continue
            intersection, union = compute_overlap_sizes(member_sets, rows)
            dedup_mask = (rows[:, None] < np.arange(len(member_sets))) | is_resolved[
                members
            ]
            row, col = np.nonzero(self.linked(intersection, union) & dedup_mask)
            links = [
                members[rows[row]],
                members[col],
                intersection[row, col],
                union[row, col],
            ]
            yield np.array(links, np.int32)
