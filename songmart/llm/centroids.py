"""The in-memory part of a vector index: balanced cluster centroids and their neighbour graph.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from songmart.llm.tasks import concat_ranges

# Approximate upper bound on the number of elements in a distance or difference matrix.
_CELLS_PER_BATCH = 2_000_000

_BRANCHING_FACTOR = 16
_KMEANS_STEPS = 12
_GRAPH_DEGREE = 16


@dataclass(frozen=True)
class CentroidGraph:
    """A graph over `centroids` in CSR form: `starts` holds each node's offset into `neighbours`."""

    centroids: np.ndarray
    starts: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int = 0) -> "CentroidGraph":
        """Fit up to `num_lists` balanced clusters to `sample` and build their undirected k-NN graph.

        A ring through all centroids keeps the graph connected.
        """
        centroids = np.array(
            list(_balanced_kmeans(sample, num_lists, np.random.default_rng(seed)))
        )
        centroids = centroids[np.unique(_find_nearest_centroids(sample, centroids, 1))]
        nodes = np.arange(len(centroids))
        nearest = _find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)
        adjacency = np.column_stack([nearest, np.roll(nodes, 1)])
        edges = np.column_stack([nodes.repeat(adjacency.shape[1]), adjacency.ravel()])
        edges = np.unique(np.vstack([edges, edges[:, ::-1]]), axis=0)
        return cls(
            centroids,
            np.searchsorted(edges[:, 0], np.arange(len(nodes) + 1)),
            edges[:, 1],
        )

    def assign(self, vectors: np.ndarray, replicas: int, slack: float) -> np.ndarray:
        """Return each vector's posting list IDs, nearest first, padded with -1 to width `replicas`.

        A boundary vector is replicated to lists whose centroid is at most `slack` times as far as
        its nearest one. A candidate is skipped if it is closer to an already assigned centroid than
        to the vector, since a query would tend to probe both lists.
        """
        assignments = np.full((len(vectors), replicas), -1)
        for block in blocks(len(vectors), replicas * vectors.shape[1]):
            batch = vectors[block]
            assigned = assignments[block]
            nearest, *candidates = _find_nearest_centroids(
                batch, self.centroids, 2 * replicas
            ).T
            assigned[:, 0] = nearest
            max_dist = slack * euclidean_distances(batch, self.centroids[nearest])
            for candidate in candidates:
                dist = euclidean_distances(batch, self.centroids[candidate])
                centroid_dists = euclidean_distances(
                    self.centroids[assigned], self.centroids[candidate, None]
                )
                redundant = ((centroid_dists < dist[:, None]) & (assigned >= 0)).any(
                    axis=1
                )
                rows = np.flatnonzero(
                    (dist <= max_dist) & ~redundant & (assigned[:, -1] < 0)
                )
                assigned[rows, (assigned[rows] >= 0).sum(axis=1)] = candidate[rows]
        return assignments

    def select(self, queries: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Return a (query, list) boolean mask of the posting lists to probe.

        Selects centroids within `ratio` times the nearest distance, and always the nearest
        `min_lists`. The search traverses the graph from a few entry points, expanding each centroid
        that qualifies among those visited so far.
        """
        num_centroids = len(self.centroids)
        dists = np.full((len(queries), num_centroids), np.inf)
        expanded = np.zeros(dists.shape, bool)
        visited = np.zeros(dists.shape, bool)
        visited[:, :: max(num_centroids // _GRAPH_DEGREE, 1)] = True
        kth = min(min_lists, num_centroids) - 1
        while True:
            rows, nodes = np.nonzero(visited & np.isinf(dists))
            dists[rows, nodes] = paired_distances(queries, rows, self.centroids, nodes)
            max_dist = np.maximum(
                ratio * dists.min(axis=1), np.partition(dists, kth, axis=1)[:, kth]
            )
            selected = visited & (dists <= max_dist[:, None])
            rows, nodes = np.nonzero(selected & ~expanded)
            if not len(rows):
                return selected
            expanded[rows, nodes] = True
            for block in blocks(len(rows), 2 * _GRAPH_DEGREE):
                starts = self.starts[nodes[block]]
                degrees = self.starts[nodes[block] + 1] - starts
                visited[
                    rows[block].repeat(degrees),
                    self.neighbours[concat_ranges(starts, degrees)],
                ] = True


def blocks(num_rows: int, width: int) -> Iterator[slice]:
    """Split `num_rows` rows of the given `width` into slices of about `_CELLS_PER_BATCH` elements."""
    batch_size = max(_CELLS_PER_BATCH // max(width, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between corresponding vectors directly from their differences."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def paired_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute `euclidean_distances` from `left[left_indices]` to `right[right_indices]` in batches."""
    slices = blocks(len(left_indices), left.shape[1])
    dists = [
        euclidean_distances(left[left_indices[block]], right[right_indices[block]])
        for block in slices
    ]
    return np.concatenate([np.empty(0), *dists])


def approx_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances by matrix product, trading some precision for speed."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return squared_norms - 2 * left @ right.T


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, nearest first."""
    k, results = min(k, len(centroids)), []
    for block in blocks(len(vectors), len(centroids)):
        squared_dists = approx_squared_distances(vectors[block], centroids)
        top_k = np.argpartition(squared_dists, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(squared_dists, top_k, axis=1).argsort(
            axis=1, kind="stable"
        )
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def _balanced_kmeans(
    points: np.ndarray, num_lists: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the centroids of up to `num_lists` equal-sized clusters using hierarchical k-means."""
    num_lists = min(num_lists, len(points))
    if num_lists == 1:
        yield points.mean(axis=0)
        return
    leaf_counts = np.bincount(np.arange(num_lists) % _BRANCHING_FACTOR)
    capacity = np.diff(np.append(0, np.cumsum(leaf_counts)) * len(points) // num_lists)
    centroids = points[rng.choice(len(points), len(leaf_counts), replace=False)]
    for _ in range(_KMEANS_STEPS):
        labels = _assign_with_capacity(
            approx_squared_distances(points, centroids), capacity
        )
        centroids = np.array(
            [points[labels == b].mean(axis=0) for b in range(len(leaf_counts))]
        )
    for branch, leaf_count in enumerate(leaf_counts):
        yield from _balanced_kmeans(points[labels == branch], leaf_count, rng)


def _assign_with_capacity(
    squared_dists: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Assign each point to its nearest cluster with spare `capacity`; closer points take priority."""
    labels = np.full(len(squared_dists), -1)
    capacity = capacity.copy()
    while len(unassigned := np.flatnonzero(labels < 0)):
        nearest = np.where(capacity > 0, squared_dists[unassigned], np.inf).argmin(
            axis=1
        )
        for cluster in np.unique(nearest):
            candidates = unassigned[nearest == cluster]
            accepted = candidates[
                squared_dists[candidates, cluster].argsort(kind="stable")[
                    : capacity[cluster]
                ]
            ]
            labels[accepted] = cluster
            capacity[cluster] -= len(accepted)
    return labels
