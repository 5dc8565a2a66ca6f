"""A vantage-point tree over 64-bit fingerprints using Hamming distance (Yianilos, 1993).

Distances between unrelated fingerprints have a standard deviation of only four bits, so a search radius of that
size would prune few branches. Each tree therefore measures distance within a single `Band` of bits, where the search
radius is at most one bit. Together, a few such trees find every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BITS = 64
_VANTAGE_CANDIDATES = 8
# A split with less than this fraction of the points on either side is too unbalanced to be useful.
_MIN_SPLIT_FRACTION = 0.2


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


@dataclass(frozen=True)
class Band:
    """The bits selected by ``mask``. A band's tree covers pairs that differ in at most ``reach`` of those bits."""

    mask: np.uint64
    reach: int

    def distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        return hamming_distance(points & self.mask, others & self.mask)


ALL_BITS = Band(np.uint64(2**_BITS - 1), _BITS)


def build_covering_bands(max_distance: int) -> list[Band]:
    """Build disjoint bands such that any pair within ``max_distance`` bits is within at least one band's ``reach``."""
    num_bands = max_distance // 2 + 1
    return [
        Band(
            np.uint64(sum(1 << bit for bit in range(index, _BITS, num_bands))),
            (max_distance - index) // num_bands,
        )
        for index in range(num_bands)
    ]


@dataclass(frozen=True)
class Leaf:
    """A leaf node. ``members`` holds the indices of its points, and ``number`` is its unique ID within the tree."""

    number: int
    members: np.ndarray


@dataclass(frozen=True)
class Split:
    """An internal node. Points within ``radius`` of ``vantage`` in ``band`` go ``inside``, the rest ``outside``."""

    band: Band
    vantage: np.uint64
    radius: int
    inside: Split | Leaf
    outside: Split | Leaf


Tree = Split | Leaf


def build_tree(points: np.ndarray, max_leaves: int, band: Band = ALL_BITS) -> Tree:
    """Partition distinct ``points`` into at most ``max_leaves`` leaves of roughly equal size.

    Falls back to splitting on all bits when most points agree in ``band``, as in a large cluster of near-duplicates.
    """

    def build_subtree(indices: np.ndarray, leaf_ids: range) -> Tree:
        if len(leaf_ids) < 2 or len(indices) < 2:
            return Leaf(leaf_ids.start, indices)
        for split_band in (band, ALL_BITS):
            vantage, radius, inside = _choose_vantage_split(
                points[indices], split_band, len(leaf_ids) // 2 / len(leaf_ids)
            )
            if _MIN_SPLIT_FRACTION <= inside.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
        split_at = min(max(round(inside.mean() * len(leaf_ids)), 1), len(leaf_ids) - 1)
        children = build_subtree(indices[inside], leaf_ids[:split_at]), build_subtree(
            indices[~inside], leaf_ids[split_at:]
        )
        return Split(split_band, vantage, radius, *children)

    return build_subtree(np.arange(len(points)), range(max_leaves))


def find_candidate_leaves(
    tree: Tree, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each leaf with the indices of queries that may be within ``max_distance`` bits of a point in its region.

    By the triangle inequality, such a point's distance to a vantage point differs from the query's by at most
    ``max_distance``, or the band's ``reach`` if smaller. Branches outside that bound are pruned. With a
    ``max_distance`` of 0, each query is routed to exactly one leaf.
    """
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, Leaf):
            yield node, indices
        else:
            distances = node.band.distances(queries[indices], node.vantage)
            margin = min(max_distance, node.band.reach)
            stack.append((node.inside, indices[distances <= node.radius + margin]))
            stack.append((node.outside, indices[distances > node.radius - margin]))


def _choose_vantage_split(
    points: np.ndarray, band: Band, target_fraction: float
) -> tuple[np.uint64, int, np.ndarray]:
    """Return a vantage point, a radius enclosing about ``target_fraction`` of the points, and a mask of those points."""
    candidates = points[:: max(len(points) // _VANTAGE_CANDIDATES, 1)]
    distances = band.distances(points, candidates[:, None])
    # Higher distance variance leaves fewer points near the boundary, where both branches must be searched.
    best = distances.var(axis=1, dtype=np.float32).argmax()
    inside_fractions = np.bincount(distances[best], minlength=2).cumsum()[:-1] / len(
        points
    )
    radius = int(np.abs(inside_fractions - target_fraction).argmin())
    return candidates[best], radius, distances[best] <= radius
