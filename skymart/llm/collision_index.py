"""Per-shard collision-counting LSH index for maximum inner product search.

Based on query-aware hashing (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search", 2015). An extra coordinate maps all vectors onto the unit sphere, where the nearest neighbour has the
largest inner product (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
This makes vectors with relatively small norms hard to distinguish, so each norm band is indexed separately (Yan et al.,
"Norm-Ranging LSH for Maximum Inner Product Search", 2018).
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Window half-width per unit of radius. Roughly optimal for separating near vectors from slightly farther ones.
_HALF_WINDOW = 1.5
_SMALLEST_RADIUS = 1 / 64
_PILOT_ROWS = 16
# A band covers norms down to this fraction of its maximum, and is extended if needed to reach this many rows.
_BAND_SHARE = 0.8
_BAND_ROWS = 256


@dataclass(frozen=True)
class CollisionSettings:
    """Index parameters. More ``projections`` make collision counting costlier but leave fewer candidates to verify.

    ``miss_probability`` is the approximate false negative rate at the edge of the search radius; it is lower for
    nearer vectors. The radius expands by at most a factor of ``growth`` per iteration.
    """

    projections: int = 128
    miss_probability: float = 0.1
    growth: float = 1.5
    seed: int = 0

    def threshold(self) -> int:
        """Return the minimum number of collisions with the query for a vector to become a candidate."""
        p_collide = 2 * NormalDist().cdf(_HALF_WINDOW) - 1
        count_dist = NormalDist(
            self.projections * p_collide,
            math.sqrt(self.projections * p_collide * (1 - p_collide)),
        )
        return min(round(count_dist.inv_cdf(self.miss_probability)), self.projections)


class SearchResult(NamedTuple):
    """One query's neighbour ids (best first), their exact inner products and the number of candidates verified."""

    ids: np.ndarray
    scores: np.ndarray
    verified: int


class CollisionIndex:
    """Index of non-zero vectors, partitioned into bands by descending norm."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        norms = np.linalg.norm(vectors, axis=1)
        rest, self._bands = np.lexsort((ids, -norms)), []
        while len(rest):
            rows, rest = np.split(
                rest,
                [max((norms[rest] >= _BAND_SHARE * norms[rest[0]]).sum(), _BAND_ROWS)],
            )
            self._bands.append(_NormBand(ids[rows], vectors[rows], settings))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[SearchResult]:
        """Return each query's approximate top ``k`` neighbours, excluding its own id."""
        results = [SearchResult(np.empty(0, np.int64), np.empty(0), 0)] * len(queries)
        for band in self._bands:
            results = band.improve(results, query_ids, queries, k)
        return results


class _NormBand:
    """Index of one norm band, storing the sorted projections and each vector's rank per random direction."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(unit_vectors.shape[1], settings)
        projected = self._directions @ unit_vectors.T
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def improve(
        self,
        prior: list[SearchResult],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> list[SearchResult]:
        """Search this band and merge the matches with the ``prior`` results, keeping the top ``k`` per query.

        Query-centred windows expand over the same arrays instead of rehashing with wider buckets (virtual
        rehashing). A query finishes when its radius reaches its k-th best vector or all vectors are verified.
        """
        norms = np.linalg.norm(queries, axis=1)
        results = list(prior)
        threshold = self._settings.threshold()
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T

        def get_kth_distance(i: int) -> float:
            scores = results[i].scores
            return (
                self._distance(scores[-1] / norms[i]) if len(scores) == k else math.inf
            )

        radii = np.minimum(
            [get_kth_distance(i) for i in range(len(queries))], self._first_radius(k)
        )
        pending = list(range(len(queries)))
        while pending:
            starts, widths = self._windows(
                centres[:, pending], np.maximum(radii[pending], _SMALLEST_RADIUS)
            )
            next_pending = []
            for i, start, width in zip(pending, starts, widths):
                candidates = np.flatnonzero(self._collisions(start, width) >= threshold)
                results[i] = self._verify(
                    candidates, prior[i], query_ids[i], queries[i], k
                )
                if get_kth_distance(i) > radii[i] and len(candidates) < len(self._ids):
                    radii[i] = min(
                        get_kth_distance(i),
                        max(radii[i], _SMALLEST_RADIUS) * self._settings.growth,
                    )
                    next_pending.append(i)
            pending = next_pending
        return results

    def _first_radius(self, k: int) -> float:
        """Estimate the initial radius as a sample's median k-th neighbour distance; narrower windows stay empty."""
        sample = self._vectors[:: math.ceil(len(self._ids) / _PILOT_ROWS)]
        products = (
            sample / np.linalg.norm(sample, axis=1, keepdims=True) @ self._vectors.T
        )
        kth = max(len(self._ids) - 1 - k, 0)
        return self._distance(np.median(np.partition(products, kth)[:, kth]))

    def _distance(self, inner_product: float) -> float:
        """Convert an inner product with a unit query to the Euclidean distance between points on the unit sphere."""
        return math.sqrt(max(2 - 2 * inner_product / self._scale, 0))

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's start rank and size for each query and projection."""
        margin = _HALF_WINDOW * radii
        starts = np.array(
            [
                row.searchsorted(centre - margin)
                for row, centre in zip(self._sorted, centres)
            ]
        )
        stops = np.array(
            [
                row.searchsorted(centre + margin, "right")
                for row, centre in zip(self._sorted, centres)
            ]
        )
        return starts.T.astype(self._places.dtype), (stops - starts).T.astype(
            self._places.dtype
        )

    def _collisions(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Count the windows containing each vector. Unsigned wraparound excludes ranks before a window's start."""
        in_window = self._places - starts[:, None] < widths[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(in_window))
        )

    def _verify(
        self,
        rows: np.ndarray,
        prior: SearchResult,
        query_id: int,
        query: np.ndarray,
        k: int,
    ) -> SearchResult:
        rows = rows[self._ids[rows] != query_id]
        # Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
        scores = np.concatenate(
            [prior.scores, (self._vectors[rows] * query).sum(axis=1)]
        )
        ids = np.concatenate([prior.ids, self._ids[rows]])
        top_k = np.lexsort((ids, -scores))[:k]
        return SearchResult(ids[top_k], scores[top_k], prior.verified + len(rows))


def _directions(dimensions: int, settings: CollisionSettings) -> np.ndarray:
    """Generate random directions scaled to Gaussian norms. Orthogonal blocks reduce collision count variance."""
    rng = np.random.default_rng(settings.seed)
    rows = min(dimensions, settings.projections)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimensions, rows))).Q.T
        for _ in range(0, settings.projections, rows)
    ]
    return np.vstack(blocks)[: settings.projections] * math.sqrt(dimensions)
