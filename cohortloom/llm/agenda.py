"""SentencePiece-compatible byte-pair encoding: adjacent symbols are merged in order of the merged piece's score.

A segment's merge candidates are the adjacent pairs that form a vocabulary piece, ordered by highest score and then
leftmost position. Each step merges the best candidate and adds its two new neighbouring pairs, until none remain.
Short segments use a linear scan, vectorised across segments. Long segments use a heap. Both give the same order.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from cohortloom.llm.kernels import lengths_to_offsets

# Tombstone for a symbol that has been merged into its predecessor.
MERGED_AWAY = -1
MAX_SCAN_LENGTH = 64
_NO_RANK = 2**31 - 1


class BpeMerger:
    """Applies a vocabulary's BPE merges. `ids` maps each piece to its id, and `scores` is indexed by id."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self._merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: (ranks[piece_id], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Looking up an unmergeable pair returns -1, which indexes the sentinel entry appended at the end.
        self._pairs = pd.Index(list(self._merges), dtype="int64")
        self._ranks, self._pieces = np.array(
            [*self._merges.values(), (_NO_RANK, MERGED_AWAY)]
        ).T.copy()

    def merge(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        max_scan_length: int = MAX_SCAN_LENGTH,
    ) -> np.ndarray:
        """Merge symbols within consecutive, non-empty segments. Each piece's id overwrites its first symbol."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= max_scan_length
        self._merge_in_step(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        return symbols

    def _merge_in_step(
        self, symbols: np.ndarray, indices: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge segments in lockstep. `indices` locates the active symbols; `candidates` holds the pair each starts."""
        candidates = np.empty(len(indices), np.int64)
        changed = np.arange(len(indices))
        while len(indices):
            offsets = lengths_to_offsets(lengths)
            pairs = (
                symbols[indices[changed]] << 32
                | symbols[indices.take(changed + 1, mode="clip")]
            )
            candidates[changed] = self._pairs.get_indexer(pairs)
            candidates[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self._ranks[candidates] << 32 | np.arange(len(indices)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            left_idx = best[has_merge] & 0xFFFFFFFF
            symbols[indices[left_idx]], symbols[indices[left_idx + 1]] = (
                self._pieces[candidates[left_idx]],
                MERGED_AWAY,
            )

            is_active = np.repeat(has_merge, lengths)
            is_active[left_idx + 1] = False
            indices = indices[is_active]
            candidates = candidates[is_active]
            lengths = lengths[has_merge] - 1
            left_idx += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            changed = np.concatenate([left_idx - 1, left_idx])

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one segment using a heap. Entries invalidated by an earlier merge are skipped when popped."""
        length, heap = len(symbols), []
        next_idx = list(range(1, length + 1))
        prev_idx = list(range(-1, length))

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < length
                and (merge := self._merges.get(symbols[left] << 32 | symbols[right]))
            ):
                heappush(heap, (merge[0], left, right, next_idx[right], merge[1]))

        for i in range(length):
            push_candidate(i, i + 1)
        while heap:
            _, left, right, end, piece_id = heappop(heap)
            if (
                symbols[left] != MERGED_AWAY
                and next_idx[left] == right
                and next_idx[right] == end
            ):
                symbols[left], symbols[right], next_idx[left], prev_idx[end] = (
                    piece_id,
                    MERGED_AWAY,
                    end,
                    left,
                )
                push_candidate(prev_idx[left], left)
                push_candidate(left, end)
        return symbols
