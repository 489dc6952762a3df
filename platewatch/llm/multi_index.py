"""Inverted multi-index over unit vectors (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantized with its own codebook, and each pair of codewords defines a cell.
The squared distance from a vector to a cell is the sum of the squared distances of its halves, so
cells can be enumerated nearest first from two short sorted lists.
"""

from typing import NamedTuple

import numpy as np

_KMEANS_STEPS = 10
_BATCH_ROWS = 1024


def _squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared point-to-codeword distances, omitting each point's squared norm."""
    return (codebook * codebook).sum(axis=1) - 2 * points @ codebook.T


def _nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [_squared_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a codebook with k-means++, which avoids wasting codewords on a cluster of duplicates."""
    centroids = []
    sq_dists = np.full(len(points), 4.0)
    while len(centroids) < size and sq_dists.sum() > 1e-12:
        centroids.append(points[rng.choice(len(points), p=sq_dists / sq_dists.sum())])
        sq_dists = np.minimum(sq_dists, ((points - centroids[-1]) ** 2).sum(axis=1))
    codebook = np.array(centroids)
    for _ in range(_KMEANS_STEPS):
        nearest = _nearest_codewords(points, codebook)
        np.add.at(codebook, nearest, points)
        codebook /= np.bincount(nearest, minlength=len(codebook))[:, None] + 1
    return codebook


class MultiIndex(NamedTuple):
    """Codebooks for the two vector halves, plus a search margin.

    ``reach`` is how far a search extends beyond the query's nearest cell, in squared distance.
    """

    front: np.ndarray
    back: np.ndarray
    reach: float = 0.0

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors in two, padded or truncated to the index dimension for indexing only."""
        front_dim = self.front.shape[1]
        dim = self.front.shape[1] + self.back.shape[1]
        resized = np.pad(
            vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))]
        )
        return np.hsplit(resized, [front_dim])

    def centers(self, vectors: np.ndarray) -> np.ndarray:
        """Return the centroid of each vector's nearest cell."""
        halves = zip(self._halves(vectors), (self.front, self.back))
        return np.hstack(
            [codebook[_nearest_codewords(half, codebook)] for half, codebook in halves]
        )

    def traverse(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's cells within ``reach``, nearest first (multi-sequence algorithm)."""
        batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        return [cells for batch in batches for cells in self._traverse_in_step(batch)]

    def _traverse_in_step(self, vectors: np.ndarray) -> list[np.ndarray]:
        distances = list(
            map(_squared_distances, self._halves(vectors), (self.front, self.back))
        )
        front_ids, back_ids = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        front_dists, back_dists = (np.sort(half, axis=1) for half in distances)
        limits = front_dists[:, 0] + back_dists[:, 0] + self.reach
        back_dists = np.pad(back_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        # For each front codeword rank, the frontier holds the next back codeword rank to visit.
        frontier = np.zeros(front_dists.shape, np.int64)
        rows = np.arange(len(vectors))
        query_ids = []
        cells = []
        while len(rows):
            active = slice(len(cells) + 1)
            totals = (
                front_dists[rows, active]
                + back_dists[rows[:, None], frontier[rows, active]]
            )
            in_range = totals.min(axis=1) <= limits[rows]
            rows = rows[in_range]
            rank = totals.argmin(axis=1)[in_range]
            query_ids.append(rows)
            cells.append(
                front_ids[rows, rank] * len(self.back)
                + back_ids[rows, frontier[rows, rank]]
            )
            frontier[rows, rank] += 1
        query_ids = np.concatenate(query_ids)
        sorted_cells = np.concatenate(cells)[np.argsort(query_ids, kind="stable")]
        return np.split(sorted_cells, np.cumsum(np.bincount(query_ids))[:-1])


def fit_multi_index(
    sample: np.ndarray, codewords: int, cosine: float, recall: float
) -> MultiIndex:
    """Fit an index that achieves ``recall`` for neighbors with a similarity of exactly ``cosine``.

    ``reach`` is calibrated by generating one such neighbor in a random direction for each unit
    vector in ``sample``. Recall is higher for closer neighbors, and a pair can be found by querying
    either vector.
    """
    rng = np.random.default_rng(0)
    halves = np.hsplit(sample, [sample.shape[1] // 2])
    index = MultiIndex(*(_fit_codebook(half, codewords, rng) for half in halves))

    orthogonal = rng.normal(size=sample.shape)
    orthogonal -= (orthogonal * sample).sum(axis=1, keepdims=True) * sample
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    queries = cosine * sample + np.sqrt(1 - cosine**2) * orthogonal
    neighbor_dists, own_dists = (
        ((queries - index.centers(vectors)) ** 2).sum(axis=1)
        for vectors in (sample, queries)
    )
    return index._replace(
        reach=max(float(np.quantile(neighbor_dists - own_dists, recall)), 1e-9)
    )
