"""Per-shard hierarchical navigable small world (HNSW) index for inner-product search (Malkov and Yashunin, 2018).

Each layer is an adjacency array with a fixed number of neighbour slots per node; -1 marks an empty slot.
Vectors must be in random order, so that each layer can be a prefix of the nodes, with node 0 as the
entry point. Searches and insertions are batched so that NumPy can vectorise them.
"""

from dataclasses import dataclass

import numpy as np

from cohortloom.llm.kernels import expand_lengths

SEARCH_BATCH_SIZE = 128
_NODES_EXPANDED_PER_STEP = 4
_UPPER_BEAM = 4
_EXPANDED_BIT = 1
# Sentinel key that sorts last in a beam and decodes to node -1 with the expanded bit set.
_EMPTY_SLOT = np.int64(2**63 - 1)


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index over float32 `vectors`. `layers` holds one adjacency array per layer, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the index, linking each vector to `degree` neighbours selected from `beam` candidates.

        Each node has capacity for `2 * degree` links.
        """
        links = np.full((len(vectors), 2 * degree), -1, np.int32)
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        layers, n_inserted = [], 1
        for size in layer_sizes:
            while n_inserted < size:
                batch = np.arange(
                    n_inserted,
                    min(n_inserted + min(n_inserted, SEARCH_BATCH_SIZE), size),
                )
                candidates = cls(vectors, [*layers, links]).search(vectors[batch], beam)
                _insert_nodes(vectors, links, batch, candidates, degree)
                n_inserted += len(batch)
            # An extra slot links all nodes in a ring so that pruning cannot disconnect the graph.
            layers.append(
                np.column_stack(
                    [links[:size], np.roll(np.arange(size, dtype=np.int32), -1)]
                )
            )
            layers[-1][(layers[-1][:, :-1] == layers[-1][:, -1:]).any(axis=1), -1] = -1
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, best first and padded with -1."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            nodes = self._search_layer(links, queries, nodes, _UPPER_BEAM)
        return self._search_layer(
            self.layers[-1], queries, nodes, max(beam, _UPPER_BEAM)
        )[:, :beam]

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer until every node in each beam has been expanded.

        Each step expands the best pending nodes and merges their unvisited neighbours into the beam.
        """
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, : entry_points.shape[1]] = _pack_sort_keys(
            self.vectors, queries, entry_points
        )
        # Each query has its own slice of visited flags, preceded by a sentinel that marks node -1 as visited.
        is_visited = np.zeros(len(queries) * (len(links) + 1), bool)
        query_offsets = np.arange(1, len(is_visited), len(links) + 1)[:, None]
        is_visited[query_offsets - 1] = is_visited[query_offsets + entry_points] = True
        while len(
            active := np.flatnonzero(
                (is_pending := beams.astype(np.uint8) & _EXPANDED_BIT == 0).any(axis=1)
            )
        ):
            is_pending = is_pending[active]
            active_offsets = query_offsets[active]
            discovered = []
            for _ in range(_NODES_EXPANDED_PER_STEP):
                best_slots = is_pending.argmax(axis=1)
                is_pending[np.arange(len(active)), best_slots] = False
                beams[active, best_slots] = expanded_keys = (
                    beams[active, best_slots] | _EXPANDED_BIT
                )
                neighbours = links.take(_unpack_node_ids(expanded_keys), axis=0)
                flag_indices = active_offsets + neighbours
                discovered.append(
                    neighbours | -is_visited.take(flag_indices).view(np.int8)
                )
                is_visited[flag_indices.ravel()] = True
            candidate_keys = _pack_sort_keys(
                self.vectors, queries[active], _compact_rows(np.hstack(discovered))
            )
            beams[active] = np.sort(np.hstack([beams[active], candidate_keys]), axis=1)[
                :, :beam
            ]
        return _unpack_node_ids(beams)


def _pack_sort_keys(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Pack each node's score, id and `_EXPANDED_BIT` into one integer key. Higher scores give smaller keys.

    A beam can then be maintained with `sort`, which is several times faster than `argsort`.
    """
    score_bits = (vectors.take(nodes, axis=0) @ -queries[:, :, None])[:, :, 0].view(
        np.int32
    )
    # Negative floats sort in reverse order when reinterpreted as integers.
    sortable_bits = score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)
    return np.where(
        nodes >= 0, sortable_bits.astype(np.int64) << 32 | nodes << 1, _EMPTY_SLOT
    )


def _unpack_node_ids(sort_keys: np.ndarray) -> np.ndarray:
    return sort_keys.astype(np.int32) >> 1


def _insert_nodes(
    vectors: np.ndarray,
    links: np.ndarray,
    batch: np.ndarray,
    nearest: np.ndarray,
    degree: int,
) -> None:
    """Link each new node to neighbours selected from `nearest` and earlier nodes in `batch`, and add backlinks."""
    predecessors = np.where(batch < batch[:, None], batch, -1)
    neighbours = _select_neighbours(
        vectors, batch, np.hstack([nearest, predecessors]), degree, nearest.shape[1]
    )
    links[batch, : neighbours.shape[1]] = neighbours

    # Order edges by rank so that a target with too many backlinks keeps the sources that ranked it highest.
    ranks, rows = np.nonzero(neighbours.T >= 0)
    edge_targets = neighbours[rows, ranks]
    targets, counts = np.unique(edge_targets, return_counts=True)
    backlinks = np.full((len(targets), counts.max()), -1)
    backlinks[expand_lengths(counts)] = batch[
        rows[np.argsort(edge_targets, kind="stable")]
    ]
    n_slots = links.shape[1]
    merged = -np.sort(-np.hstack([links[targets], backlinks[:, :degree]]), axis=1)
    links[targets] = merged[:, :n_slots]
    overfull = np.flatnonzero(merged[:, n_slots] >= 0)
    links[targets[overfull]] = _select_neighbours(
        vectors, targets[overfull], merged[overfull], n_slots, merged.shape[1]
    )


def _select_neighbours(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    limit: int,
    beam: int,
) -> np.ndarray:
    """Select up to `limit` neighbours per node from its top `beam` candidates.

    A candidate that is closer to an already selected neighbour than to the node is used only if slots remain.
    This diversity heuristic spreads links across directions and between clusters.
    """
    scores = _scores(vectors, vectors[nodes], candidates)
    top_k = np.argsort(-scores, axis=1)[:, :beam]
    candidates = np.take_along_axis(candidates, top_k, axis=1)
    scores = np.take_along_axis(scores, top_k, axis=1)
    candidate_vectors = vectors.take(candidates, axis=0)
    is_diverse = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) <= scores[:, None, :]
    )
    is_selected = candidates >= 0
    for rank in range(candidates.shape[1] - 1):
        is_selected[:, rank + 1 :] &= (
            is_diverse[:, rank, rank + 1 :] | ~is_selected[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(~is_selected, axis=1, kind="stable")[:, :limit], axis=1
    )


def _scores(vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the inner products of each query with its row of nodes, using -inf for padding (-1)."""
    products = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, products, -np.inf)


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Move valid node ids to the front of each row and drop columns that contain only padding."""
    return -np.sort(-nodes, axis=1)[:, : (nodes >= 0).sum(axis=1).max()]
