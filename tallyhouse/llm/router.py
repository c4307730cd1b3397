"""Learned routing of vectors to the partitions containing their nearest neighbours (Dong et al., 2020)."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.learning import optimize_adam, softmax

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 0.1
_REFINING_PASSES = 40
_TRAINING_STEPS = 400
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> "Router":
        """Split the sample's k-NN graph into balanced partitions and train on the neighbours' partition labels."""
        weights = np.zeros((sample.shape[1], num_partitions))
        bias = np.zeros(num_partitions)
        if num_partitions == 1:
            return cls(weights, bias)
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        scale = np.median(np.abs(sample - centre).mean(axis=1)) or 1.0
        points = (sample - centre) / scale
        graph = build_knn_graph(points)
        labels = partition_graph(points, graph, num_partitions, rng)
        neighbourhood_labels = np.column_stack([labels, labels[graph]])

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(points), size=_ROWS_PER_BATCH)
            errors = softmax(points[batch] @ weights + bias)
            np.subtract.at(
                errors,
                (np.arange(len(batch))[:, None], neighbourhood_labels[batch]),
                1 / neighbourhood_labels.shape[1],
            )
            return [points[batch].T @ errors / len(batch), errors.mean(axis=0)]

        optimize_adam([weights, bias], compute_gradients, _TRAINING_STEPS, rate=0.03)
        return cls(weights / scale, bias - centre @ weights / scale)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logit (unnormalised log probability) of each partition for each vector."""
        return vectors @ self.weights + self.bias

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partitions in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(_GRAPH_DEGREE, len(points) - 1)
    half_squared_norms = (points**2).sum(axis=1) / 2
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distance_scores = (
            half_squared_norms - points[start : start + _ROWS_PER_BATCH] @ points.T
        )
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        graph[start : start + _ROWS_PER_BATCH] = np.argpartition(
            distance_scores, degree - 1, axis=1
        )[:, :degree]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition, keeping the edge cut small and partition sizes within 10% of the mean.

    Partitions are initialised by recursive bisection along principal axes. Each refinement pass then moves points to
    the partition they share the most edges with, highest gain first, subject to the balance constraint. Only a random
    half of the points may move in each pass; otherwise neighbours would swap partitions indefinitely.
    """
    labels = _bisect_points(points, num_partitions)
    point_ids = np.arange(len(points))
    sources = np.repeat(point_ids, graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate(
        [targets, sources]
    )
    mean_size = len(points) / num_partitions
    for _ in range(_REFINING_PASSES):
        edge_counts = np.bincount(
            sources * num_partitions + labels[targets],
            minlength=len(points) * num_partitions,
        ).reshape(-1, num_partitions)
        best_labels = edge_counts.argmax(axis=1)
        gains = (
            edge_counts[point_ids, best_labels] - edge_counts[point_ids, labels]
        ) * rng.integers(2, size=len(points))
        sizes = np.bincount(labels, minlength=num_partitions)
        for point_id in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
            old, new = labels[point_id], best_labels[point_id]
            if (
                sizes[old] - 1 >= (1 - _MAX_IMBALANCE) * mean_size
                and sizes[new] + 1 <= (1 + _MAX_IMBALANCE) * mean_size
            ):
                labels[point_id], sizes[old], sizes[new] = (
                    new,
                    sizes[old] - 1,
                    sizes[new] + 1,
                )
    return labels


def _bisect_points(points: np.ndarray, num_partitions: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
        low, high = np.split(
            order, [len(points) * (num_partitions // 2) // num_partitions]
        )
        labels[low] = _bisect_points(points[low], num_partitions // 2)
        labels[high] = (
            _bisect_points(points[high], num_partitions - num_partitions // 2)
            + num_partitions // 2
        )
    return labels
