"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from root 0. Leaves have no `children`.

    A node's margin is the expected maximum offset of its vectors from the centroid along any one
    direction. It prioritizes large, high-variance bins so that high-norm vectors are not missed.
    """

    centres: np.ndarray
    margins: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> "KMeansTree":
        """Recursively cluster a sample until each leaf has about `leaf_size` sample rows."""
        rng = np.random.default_rng(seed)
        centroids, margins, children = [], [], []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            centroids.append(vectors.mean(axis=0))
            margins.append(
                np.sqrt(vectors.var(axis=0).mean() * 2 * np.log(len(vectors)))
            )
            clusters = _split_into_clusters(
                vectors, min(branching, round(len(vectors) / leaf_size)), rng
            )
            first_child = len(centroids) + len(queue)
            children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(margins), children)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if (children := self.children[node]) and len(indices):
                nearest = children.start + _find_nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack += [(child, indices[nearest == child]) for child in children]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Unexplored branches are kept in a priority queue, ranked by their expected maximum inner
        product with the query.
        """
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.margins[child_slice]
                )
                for branch in zip((-scores).tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _split_into_clusters(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return 2 to `max_clusters` clusters from Lloyd's algorithm, or [] if there is no split."""
    if max_clusters < 2:
        return []
    centroids = vectors[rng.choice(len(vectors), max_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )
