"""Centroid-based routing of queries to the shards most likely to contain their nearest neighbours."""

from dataclasses import dataclass

import numpy as np

from cohortloom.llm.kernels import expand_lengths, lengths_to_offsets

_ITERATIONS = 12
_VECTOR_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class Router:
    """Routes queries using each cell's centroid, vector count and shard count. Shards are numbered consecutively."""

    centroids: np.ndarray
    sizes: np.ndarray
    n_shards: np.ndarray

    def vectors_before(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, count the vectors in the cells ranked higher by centroid similarity."""
        order = np.argsort(
            -normalise_vectors(queries) @ self.centroids.T, axis=1, kind="stable"
        )
        sizes = self.sizes[order]
        preceding_counts = np.empty_like(sizes)
        np.put_along_axis(
            preceding_counts, order, np.cumsum(sizes, axis=1) - sizes, axis=1
        )
        return preceding_counts

    def cell_of(self, shard: int) -> int:
        """Return the cell that a shard belongs to."""
        return (
            int(np.searchsorted(lengths_to_offsets(self.n_shards), shard, side="right"))
            - 1
        )

    def visits(
        self, queries: np.ndarray, min_vectors: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, shard) pairs. Each query probes its nearest cells until they cover `min_vectors`."""
        query_idx, cells = np.nonzero(self.vectors_before(queries) < min_vectors)
        probe_idx, shard_idx = expand_lengths(self.n_shards[cells])
        return (
            query_idx[probe_idx],
            lengths_to_offsets(self.n_shards)[cells[probe_idx]] + shard_idx,
        )


def fit_centroids(samples: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit up to `n_cells` unit-length centroids by spherical k-means. `samples` must be in random order."""
    samples = normalise_vectors(samples)
    centroids = samples[:n_cells].copy()
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(centroids, samples), samples)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalise_vectors(sums[is_nonzero])
    return centroids


def nearest_cells(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to the cell whose centroid has the highest cosine similarity."""
    batches = (
        vectors[start : start + _VECTOR_BATCH_SIZE]
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
    )
    return np.concatenate(
        [(normalise_vectors(batch) @ centroids.T).argmax(axis=1) for batch in batches]
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors as float32. They are rescaled first to avoid overflow when squaring."""
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
