"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_ITERATIONS = 10
# A bin's maximum inner product is estimated as this many standard deviations above its centroid's.
OPTIMISM = 2.5


class Branch(NamedTuple):
    """An internal node whose children are branches or leaf ids.

    ``spreads`` holds each child's standard deviation around its centroid, pooled over dimensions.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list["Branch | int"]


class KMeansTree:
    """Partitions the vector space into leaves of at most ``leaf_rows`` distinct sample vectors.

    The leaves under any branch have consecutive ids.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ):
        self.leaves = 0
        rng = np.random.default_rng(seed)
        self._root = self._grow(np.unique(sample, axis=0), branching, leaf_rows, rng)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            else:
                nearest = _nearest_centres(vectors[rows], node.centres)
                for child in np.unique(nearest):
                    stack.append((node.children[child], rows[nearest == child]))
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, prioritising nodes by their estimated maximum
        inner product with the query. Branches are expanded lazily."""
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        queue, push_count = [(0.0, 0, self._root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            scores = node.centres @ direction + OPTIMISM * node.spreads
            for score, child in zip(scores.tolist(), node.children):
                push_count += 1
                heapq.heappush(queue, (-score, push_count, child))

    def _grow(
        self,
        vectors: np.ndarray,
        branching: int,
        leaf_rows: int,
        rng: np.random.Generator,
    ) -> Branch | int:
        n_clusters = min(branching, -(-len(vectors) // leaf_rows))
        centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
        for _ in range(LLOYD_ITERATIONS if n_clusters > 1 else 0):
            nearest = _nearest_centres(vectors, centroids)
            clusters = [vectors[nearest == cluster] for cluster in np.unique(nearest)]
            centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        if len(centroids) < 2:
            self.leaves += 1
            return self.leaves - 1
        std_devs = np.sqrt([cluster.var(axis=0).mean() for cluster in clusters])
        children = [
            self._grow(cluster, branching, leaf_rows, rng) for cluster in clusters
        ]
        return Branch(centroids, std_devs, children)


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(axis=1)
