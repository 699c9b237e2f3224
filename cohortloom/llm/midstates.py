"""In-memory Merkle tree tiles that cache the SHA-256 midstate before each child of every parent node.

A digest is 64 hex digits, which is exactly one SHA-256 block. Resuming from a cached midstate avoids rehashing
the left siblings, so replacing a leaf only hashes the changed node and its right siblings at each level.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa

DIGEST_LENGTH = 64
PROOF_TYPE = "array<struct<slot:int, siblings:string>>"
_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.string()})


class ParentNode:
    """An internal node, holding the `digest` of its concatenated child digests and the midstate before each child."""

    def __init__(self, children: bytes):
        self._children, self._states = children, []
        state = sha256()
        for start in range(0, len(children), DIGEST_LENGTH):
            self._states.append(state.copy())
            state.update(children[start : start + DIGEST_LENGTH])
        self.digest = state.hexdigest().encode()

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        """Compute the digest with the child at `slot` replaced, without modifying the node."""
        state = self._states[slot].copy()
        state.update(replacement + self._children[DIGEST_LENGTH * (slot + 1) :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated digests of all children except the one at `slot`, left to right."""
        return (
            self._children[: DIGEST_LENGTH * slot]
            + self._children[DIGEST_LENGTH * (slot + 1) :]
        )


class Tile:
    """A subtree over consecutive leaves, with root digest `top` and a height of at least `min_height`."""

    def __init__(self, leaves: Sequence[bytes], fan_out: int, min_height: int = 0):
        # Each step is a node's (parent, slot) pair. `_routes` holds one row of step indices per leaf.
        self._steps: list[tuple[ParentNode, int]] = []
        self._routes = np.empty((len(leaves), 0), np.int64)
        nodes, ancestors = leaves, np.arange(len(leaves))
        while len(nodes) > 1 or self._routes.shape[1] < min_height:
            parents = [
                ParentNode(b"".join(nodes[start : start + fan_out]))
                for start in range(0, len(nodes), fan_out)
            ]
            self._add_level(
                ancestors,
                [(parents[i // fan_out], i % fan_out) for i in range(len(nodes))],
            )
            nodes, ancestors = [
                parent.digest for parent in parents
            ], ancestors // fan_out
        (self.top,) = nodes

    def climb(self, path: Iterable[tuple[int, bytes]]) -> None:
        """Extend the tile upwards along a proof path of (slot, siblings) pairs, updating `top`."""
        for slot, siblings in path:
            parent = ParentNode(
                siblings[: DIGEST_LENGTH * slot]
                + self.top
                + siblings[DIGEST_LENGTH * slot :]
            )
            self._add_level(np.zeros(len(self._routes), np.int64), [(parent, slot)])
            self.top = parent.digest

    def fold(self, leaf_index: int, digest: bytes) -> bytes:
        """Compute the root with the leaf at `leaf_index` replaced by `digest`, without modifying the tile."""
        for step_index in self._routes[leaf_index].tolist():
            parent, slot = self._steps[step_index]
            digest = parent.digest_with(slot, digest)
        return digest

    def proofs(self) -> pa.ListArray:
        """Return each leaf's inclusion proof: the slot and siblings at every level, from leaf to root."""
        steps = pa.array(
            [(slot, parent.siblings(slot)) for parent, slot in self._steps],
            _PROOF_STEP_TYPE,
        )
        n_leaves, height = self._routes.shape
        return pa.ListArray.from_arrays(
            height * np.arange(n_leaves + 1), steps.take(self._routes.ravel())
        )

    def _add_level(
        self, ancestors: np.ndarray, steps: list[tuple[ParentNode, int]]
    ) -> None:
        self._routes = np.column_stack([self._routes, len(self._steps) + ancestors])
        self._steps += steps
