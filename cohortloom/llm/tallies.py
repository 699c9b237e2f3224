"""Counts aggregated by integer keys, serialisable as `blocks`."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from cohortloom.llm.blocks import Block, concat_block_arrays
from cohortloom.llm.kernels import group_hashes, hash_rows, downcast_unsigned


@dataclass(frozen=True)
class Tally:
    """Unsigned `keys` columns and their `counts` columns, with one row per distinct key, sorted by `hashes`."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, keys: list[np.ndarray], counts: Iterable[np.ndarray]) -> "Tally":
        """Group by `keys` and sum `counts`."""
        hashes, order, group_starts = group_hashes(hash_rows(keys))
        group_ends = np.roll(group_starts, -1) - 1
        key_indices = order[group_starts]
        sums = [
            downcast_unsigned(
                np.diff(np.cumsum(col[order], dtype=np.int64)[group_ends], prepend=0)
            )
            for col in counts
        ]
        return cls(hashes, [downcast_unsigned(col[key_indices]) for col in keys], sums)

    @classmethod
    def of_blocks(cls, n_keys: int, n_counts: int, blocks: Sequence[Block]) -> "Tally":
        """Decode blocks with `n_keys` key columns and `n_counts` count columns, and sum the counts by key."""
        first_key = np.concatenate(
            [
                np.empty(0, np.uint8),
                *[downcast_unsigned(np.cumsum(block[0])) for block in blocks],
            ]
        )
        keys = [
            first_key,
            *[concat_block_arrays(blocks, col_idx) for col_idx in range(1, n_keys)],
        ]
        return cls.of(
            keys,
            (
                concat_block_arrays(blocks, n_keys + col_idx)
                for col_idx in range(n_counts)
            ),
        )

    def block(self, start: int, end: int) -> list[np.ndarray]:
        """Return the key and count columns of rows `start:end`, sorted by the first key, which is delta-encoded."""
        order = start + np.argsort(self.keys[0][start:end])
        columns = [col[order] for col in (*self.keys, *self.counts)]
        columns[0][1:] = np.diff(columns[0])
        return columns
