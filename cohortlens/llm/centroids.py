"""In-memory part of the vector index: balanced centroids and their nearest-neighbour graph.

All points are unit vectors, so the nearest centroid is the one with the largest inner product.
"""

import numpy as np

SPLIT_PASSES = 4
REFINEMENT_PASSES = 2
GRAPH_DEGREE = 24
ENTRY_POINTS = 32
POINTS_PER_BATCH = 256
# Added to every distance so that ratios stay finite when a point coincides with a centroid.
DISTANCE_FLOOR = 0.01


def fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit up to ``n_lists`` centroids that split the sample into balanced, non-empty clusters."""
    centroids = _l2_normalize(np.array(_bisect(sample, min(n_lists, len(sample)))))
    for _ in range(REFINEMENT_PASSES):
        assignments = _find_nearest_centroids(sample, centroids)
        sums = [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        centroids = _l2_normalize(np.column_stack(sums) + centroids)
    return centroids[np.unique(_find_nearest_centroids(sample, centroids))]


class CentroidGraph:
    """A k-NN graph of centroids. Each also links to the next by index to keep the graph connected."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        neighbours = [
            _smallest_k_indices(self.distances(batch), GRAPH_DEGREE + 1)
            for batch in _split_batches(centroids)
        ]
        self._links = np.column_stack(
            [np.concatenate(neighbours), (np.arange(n) + 1) % n]
        )
        self._entries = np.unique(np.linspace(0, n - 1, ENTRY_POINTS).astype(int))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to every centroid."""
        return _distance(points @ self.centroids.T)

    def postings(self, points: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Return each point's posting list IDs, nearest first, with -1 for unused replicas.

        A boundary point is replicated to lists within ``ratio`` times its minimum distance. A list
        is skipped if its centroid is closer to an already selected centroid than to the point,
        because the same queries probe both lists.
        """
        distances = self.distances(points)
        list_ids = _smallest_k_indices(distances, replicas)
        distances = np.take_along_axis(distances, list_ids, axis=1)
        selected = distances <= ratio * distances[:, :1]
        pairwise_distances = _distance(
            self.centroids[list_ids] @ self.centroids[list_ids].transpose(0, 2, 1)
        )
        for rank in range(1, list_ids.shape[1]):
            redundant = selected[:, :rank] & (
                pairwise_distances[:, rank, :rank] < distances[:, [rank]]
            )
            selected[:, rank] &= ~redundant.any(axis=1)
        return np.where(selected, list_ids, -1)

    def search(self, points: np.ndarray, ratio: float, beam_width: int) -> np.ndarray:
        """Run a beam search per point and return its centroid distances (infinite if unvisited).

        The search expands the ``beam_width`` nearest centroids found so far, plus all those within
        ``ratio`` times the minimum distance, until none are left to expand.
        """
        distances = np.full((len(points), len(self.centroids)), np.inf)
        distances[:, self._entries] = _distance(
            points @ self.centroids[self._entries].T
        )
        expanded = np.zeros(distances.shape, bool)
        kth = min(beam_width, len(self.centroids)) - 1
        while True:
            radius = np.maximum(
                np.partition(distances, kth)[:, kth], ratio * distances.min(axis=1)
            )
            rows, frontier = np.nonzero(
                np.isfinite(distances) & (distances <= radius[:, None]) & ~expanded
            )
            if not len(rows):
                return distances
            expanded[rows, frontier] = True
            to_visit = np.zeros(distances.shape, bool)
            to_visit[rows[:, None], self._links[frontier]] = True
            to_visit &= np.isinf(distances)
            for row in np.flatnonzero(to_visit.any(axis=1)):
                distances[row, to_visit[row]] = _distance(
                    self.centroids[to_visit[row]] @ points[row]
                )


def _bisect(points: np.ndarray, n_lists: int) -> list[np.ndarray]:
    """Compute ``n_lists`` centroids by recursive 2-means bisection with fixed cluster sizes."""
    if n_lists == 1:
        return [points.mean(axis=0)]
    n_left = n_lists // 2
    split_index = len(points) * n_left // n_lists
    direction = points[0] - points[np.argmin(points @ points[0])]
    for _ in range(SPLIT_PASSES):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, n_left) + _bisect(right, n_lists - n_left)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_batches(points)]
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, smallest value first."""
    k = min(k, values.shape[1])
    indices = np.sort(np.argpartition(values, k - 1)[:, :k])
    order = np.argsort(np.take_along_axis(values, indices, axis=1), kind="stable")
    return np.take_along_axis(indices, order, axis=1)


def _split_batches(points: np.ndarray) -> list[np.ndarray]:
    return [
        points[start : start + POINTS_PER_BATCH]
        for start in range(0, len(points), POINTS_PER_BATCH)
    ]


def _distance(inner_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0)) + DISTANCE_FLOOR


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
