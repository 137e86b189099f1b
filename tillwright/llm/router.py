"""Learned space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier then learns which
partitions contain a point's neighbours, which extends the partitioning to all vectors and ranks partitions for a query.
"""

from dataclasses import dataclass

import numpy as np

from tillwright.llm.vectors import l2_normalise

_NUM_NEIGHBOURS = 10
_ROWS_PER_BATCH = 256
_SMOOTHING_STEPS = 100
_TRAINING_STEPS = 150
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps L2-normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights)

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        return l2_normalise(matrix) @ self.weights + self.bias

    def ranked_parts(self, matrix: np.ndarray) -> np.ndarray:
        """Return all partition ids for each row, in descending order of probability."""
        return np.argsort(-self.logits(matrix), axis=1, kind="stable")


def train_router(sample: np.ndarray, levels: int) -> Router:
    """Deterministically learn ``2 ** levels`` partitions, or fewer if the sample has too few distinct directions."""
    points = np.unique(l2_normalise(sample).astype(np.float32), axis=0)
    if len(points) < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    levels = min(levels, len(points).bit_length() - 1)
    neighbours = build_knn_graph(points)
    labels = partition_graph(neighbours, levels)
    soft_labels = np.zeros((len(points), 2**levels), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], labels[neighbours]),
        1 / neighbours.shape[1],
    )
    return _fit_softmax(points, soft_labels)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(_NUM_NEIGHBOURS + 1, len(points))
    blocks = (
        points[start : start + _ROWS_PER_BATCH] @ points.T
        for start in range(0, len(points), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [np.argpartition(block, -k, axis=1)[:, -k:].copy() for block in blocks]
    )


def partition_graph(neighbours: np.ndarray, levels: int) -> np.ndarray:
    """Assign each point a partition by recursive spectral bisection. Partition sizes differ by at most one.

    Repeatedly averaging random values over neighbours approximates a partition's Fiedler vector, split at its median.
    """
    n_points = len(neighbours)
    point_ids = np.repeat(np.arange(n_points), neighbours.shape[1])
    src = np.concatenate([point_ids, neighbours.ravel()])
    dst = np.concatenate([neighbours.ravel(), point_ids])
    labels = np.zeros(n_points, int)
    rng = np.random.default_rng(0)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        src = src[is_internal]
        dst = dst[is_internal]
        sizes = np.bincount(labels)
        degree = np.bincount(src, minlength=n_points) + 1
        fiedler = rng.standard_normal(n_points)
        for _ in range(_SMOOTHING_STEPS):
            fiedler = (fiedler + np.bincount(src, fiedler[dst], n_points)) / degree
            fiedler -= (np.bincount(labels, fiedler) / sizes)[labels]
        ranks = (
            np.argsort(np.lexsort((fiedler, labels)))
            - (np.cumsum(sizes) - sizes)[labels]
        )
        labels = 2 * labels + (ranks >= sizes[labels] // 2)
    return labels


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy by gradient descent with momentum, scaling inputs so a learning rate of 1 is stable."""
    mean = points.mean(axis=0)
    scale = np.linalg.norm(points - mean, 2) / len(points) ** 0.5
    inputs = np.column_stack(
        [(points - mean) / scale, np.ones(len(points), np.float32)]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], targets.shape[1]), np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = _MOMENTUM * velocity + inputs.T @ (
            targets - exps / exps.sum(axis=1, keepdims=True)
        ) / len(points)
        weights += velocity
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
