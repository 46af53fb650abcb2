"""Voronoi partitioning for the Jaccard similarity join: pivot distances, cells and their boundary windows.

Based on Jacox and Samet, "Metric space similarity joins" (2008). The same partitioning is used for
regions that span multiple tasks and for regions within a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tablewarden.llm.arrays import counts_to_offsets, concat_ranges

PIVOTS = 12
LEAF_SIZE = 4
# A cell is split again only if that keeps the pair count below this fraction of its parent's.
SPLIT_PROGRESS_RATIO = 0.9
# Widens the windows to absorb floating-point error in distances. Links use exact integer arithmetic.
DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Sets:
    """Non-empty sets whose elements are encoded as dense integer ids."""

    elements: np.ndarray
    bounds: np.ndarray
    marked: np.ndarray

    @classmethod
    def of(cls, packed_sets: list[bytes]) -> "Sets":
        universe, elements = np.unique(
            np.frombuffer(b"".join(packed_sets), np.uint64), return_inverse=True
        )
        return cls(
            elements,
            counts_to_offsets([len(packed_set) // 8 for packed_set in packed_sets]),
            np.zeros(len(universe), np.int32),
        )

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Sets(
            self.elements[concat_ranges(self.bounds[indices], sizes)],
            counts_to_offsets(sizes),
            self.marked,
        )

    def compare(self, pivot: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's Jaccard distance to ``pivot``, and whether they are linked (similarity >= ``threshold``)."""
        pivot_elements = self.elements[self.bounds[pivot] : self.bounds[pivot + 1]]
        self.marked[pivot_elements] = 1
        intersection = np.add.reduceat(
            self.marked[self.elements], self.bounds[:-1], dtype=np.int32
        ).astype(np.int64)
        self.marked[pivot_elements] = 0
        union = np.diff(self.bounds) + len(pivot_elements) - intersection
        return (
            1 - intersection / union,
            intersection * threshold.denominator >= union * threshold.numerator,
        )


def select_separated_pivots(
    pivot_distances: np.ndarray, threshold: Fraction
) -> list[int]:
    """Select pivots as cell centres, skipping any so close to an earlier centre that it would duplicate its cell."""
    centres: list[int] = []
    for pivot, distances in enumerate(pivot_distances):
        if np.all(distances[centres] > 2 * float(1 - threshold)):
            centres.append(pivot)
    return centres


def compute_cell_membership(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Convert distances (centre x set) to a membership mask (cell x set) in which every linked pair shares a cell.

    Let ``r`` be the maximum distance of a link. A set's primary cell is that of its nearest centre, or
    a final outer cell if no centre is within ``2r``. By the triangle inequality, a set linked to one
    with a different primary cell must lie in that cell's window. A pair only needs to be compared once,
    so sets are replicated only into later cells, and the many sets far from all centres are never replicated.
    """
    radius = float(1 - threshold)
    min_distances = distances.min(axis=0)
    primary_cells = np.where(
        min_distances <= 2 * radius, distances.argmin(axis=0), len(distances)
    )
    in_centre_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, 3 * radius) + DISTANCE_TOLERANCE
    )
    in_outer_window = min_distances >= radius - DISTANCE_TOLERANCE
    cell_ids = np.arange(len(distances) + 1)[:, None]
    return (cell_ids == primary_cells) | (
        (cell_ids > primary_cells) & np.vstack([in_centre_window, in_outer_window])
    )


def merge_components(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the connected components of ``members`` in place, keeping the lowest label."""
    member_labels = labels[members]
    if len(member_labels) and member_labels.min() != member_labels.max():
        labels[np.isin(labels, member_labels)] = member_labels.min()


def find_region_links(
    sets: Sets, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, linked set indices) pairs that cover every link between sets with different ``labels``.

    The region is split recursively while that reduces comparisons. A caller that only needs connected
    components can merge ``labels`` while iterating, which skips searching sets that are already connected.
    """
    pending = [(np.arange(len(labels)), True)]
    while pending:
        members, should_split = pending.pop()
        if len(members) < 2 or labels[members].min() == labels[members].max():
            continue
        region = sets.take(members)
        if not should_split or len(members) <= LEAF_SIZE:
            yield from _find_leaf_links(region, members, labels, threshold)
            continue
        pivots = np.linspace(
            0, len(members) - 1, min(PIVOTS, len(members) // 2)
        ).astype(int)
        distances = np.empty((len(pivots), len(members)))
        for row, pivot in enumerate(pivots):
            distances[row], is_linked = region.compare(pivot, threshold)
            yield members[pivot], members[is_linked]
        membership = compute_cell_membership(
            distances[select_separated_pivots(distances[:, pivots], threshold)],
            threshold,
        )
        max_split_size = SPLIT_PROGRESS_RATIO * len(members) ** 2 / membership.sum()
        pending += [
            (members[cell_mask], cell_mask.sum() <= max_split_size)
            for cell_mask in membership
        ]


def _find_leaf_links(
    region: Sets, members: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Find links by brute force, probing only from sets outside the largest component.

    This is sufficient because every link between two components has an endpoint outside the largest one.
    """
    _, first_indices, sizes = np.unique(
        labels[members], return_index=True, return_counts=True
    )
    largest_component_member = members[first_indices[sizes.argmax()]]
    for index, member in enumerate(members):
        if labels[member] != labels[largest_component_member]:
            yield member, members[region.compare(index, threshold)[1]]
