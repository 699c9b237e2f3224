"""File-backed shard of a nearest-neighbour index: node ids, their original vectors and a small-world graph."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cohortloom.llm.shared import map_arrays, write_arrays
from cohortloom.llm.small_world import SEARCH_BATCH_SIZE, SmallWorld

MIN_BEAM_WIDTH = 32
# Relative to the vector norms. Well above the error that summation order can introduce in an inner product.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class GraphShard:
    """A shard of `length`-dimensional vectors stored at `path`. Each node added to its graph gets `degree` edges."""

    path: str
    length: int
    degree: int

    def build(self, nodes: np.ndarray, vectors: np.ndarray, beam: int) -> None:
        """Build the graph and write the shard. `vectors` are identified by `nodes` and must be in random order."""
        layers = SmallWorld.build(
            _to_scaled_float32(vectors, axis=None), self.degree, beam
        ).layers
        adjacency = {
            "layer_ends": np.cumsum([len(layer) for layer in layers]),
            "neighbours": np.concatenate(layers),
        }
        write_arrays(self.path, {"nodes": nodes, "vectors": vectors, **adjacency})

    def search(
        self, queries: np.ndarray, top_k: int, beam: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, node and exact score of each query's `top_k` hits. Uses brute force without `beam`."""
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(
            0, len(queries) if len(self._vectors) else 0, SEARCH_BATCH_SIZE
        ):
            batch = queries[start : start + SEARCH_BATCH_SIZE].astype(float)
            candidates = (
                self._walk(batch, top_k, beam)
                if beam
                else self._compare_all(batch, top_k)
            )
            nodes = self._arrays["nodes"][candidates]
            # Sum the products in order so that scores are bit-identical to those of a plain loop.
            scores = sum(
                self._vectors[:, axis][candidates] * batch[:, axis, None]
                for axis in range(self.length)
            )
            order = np.lexsort((nodes, -scores, candidates < 0))[:, :top_k]
            rows, ranks = np.nonzero(np.take_along_axis(candidates, order, axis=1) >= 0)
            top_indices = rows, order[rows, ranks]
            hits.append((start + rows, nodes[top_indices], scores[top_indices]))
        return tuple(map(np.concatenate, zip(*hits, strict=True)))

    def least_beams(
        self, queries: np.ndarray, targets: np.ndarray, top_k: int
    ) -> np.ndarray:
        """Return the smallest beam width that finds each query's target node, doubling the width on each attempt."""
        unique_queries, query_ids = np.unique(queries, axis=0, return_inverse=True)
        beams, pending, beam = (
            np.empty(len(targets), np.int64),
            np.arange(len(targets)),
            max(MIN_BEAM_WIDTH, top_k),
        )
        while len(pending):
            beams[pending] = beam
            if beam >= len(self._vectors):
                break
            pending_query_ids = np.unique(query_ids[pending])
            query_indices, nodes, _ = self.search(
                unique_queries[pending_query_ids], top_k, beam
            )
            hits = set(zip(pending_query_ids[query_indices], nodes, strict=True))
            pending = pending[
                [
                    pair not in hits
                    for pair in zip(query_ids[pending], targets[pending], strict=True)
                ]
            ]
            beam *= 2
        return beams

    @cached_property
    def _arrays(self) -> dict[str, np.ndarray]:
        return map_arrays(self.path)

    @property
    def _vectors(self) -> np.ndarray:
        return self._arrays["vectors"].reshape(-1, self.length)

    @cached_property
    def _graph(self) -> SmallWorld:
        adjacency = self._arrays["neighbours"].reshape(-1, 2 * self.degree + 1)
        return SmallWorld(
            _to_scaled_float32(self._vectors, axis=None),
            np.split(adjacency, self._arrays["layer_ends"][:-1]),
        )

    def _walk(self, queries: np.ndarray, top_k: int, beam: int) -> np.ndarray:
        """Search the graph, returning extra candidates for exact rescoring because the graph ranks in float32."""
        return self._graph.search(
            _to_scaled_float32(queries, axis=1), max(beam, top_k)
        )[:, : top_k + MIN_BEAM_WIDTH]

    def _compare_all(self, queries: np.ndarray, top_k: int) -> np.ndarray:
        """Find candidate indices by brute force, covering each query's `top_k` regardless of ties and rounding error."""
        vectors = self._vectors.astype(float)
        neg_scores = -queries @ vectors.T
        kth = min(top_k, len(vectors)) - 1
        margins = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        is_pruned = (
            neg_scores
            > (np.partition(neg_scores, kth, axis=1)[:, kth] + margins)[:, None]
        )
        n_candidates = len(vectors) - is_pruned.sum(axis=1).min()
        return np.argpartition(neg_scores, n_candidates - 1, axis=1)[:, :n_candidates]


def _to_scaled_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaling them globally or per vector to avoid overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True, initial=0)).astype(
        np.float32
    )
