"""Re-Pair (Larsson and Moffat, 2000), vectorised over the word ids of a batch of texts within a task.

Re-Pair replaces the most frequent pair of adjacent symbols with a new nonterminal until no pair repeats. A
replacement never makes a neighbouring pair more frequent, so a pair that outranks every pair it overlaps is
unaffected by earlier replacements. Each pass therefore replaces all such pairs at once, which produces the
same grammar as replacing them sequentially. Each text has its own rules.
"""

from typing import NamedTuple

import numpy as np

from cohortloom.llm.kernels import expand_lengths, hash_rows, factorize_hashes


class Derivation(NamedTuple):
    """All nonterminal occurrences, each with its rule id and the word span (`starts` to `ends`) that it derives.

    `middles` holds the split point between the rule's two symbols.
    """

    rules: np.ndarray
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Derivation":
        """Return the occurrences selected by `indices`."""
        return Derivation(*[column[indices] for column in self])


def re_pair(ids: np.ndarray, bounds: np.ndarray) -> Derivation:
    """Return each text's derivation from a single nonterminal. Text `i` is `ids[bounds[i] : bounds[i + 1]]`."""
    text_indices, _ = expand_lengths(np.diff(bounds))
    symbols = hash_rows([text_indices, ids])
    starts = np.arange(len(ids))
    ends = np.arange(1, len(ids) + 1)
    # Whether the pair starting at each symbol can still be replaced. A unique pair never becomes part of a repeat.
    is_active = np.append(text_indices[1:] == text_indices[:-1], False)[: len(ids)]
    occurrences = [np.empty((4, 0), np.int64)]
    n_rules = 0
    while len(lefts := np.flatnonzero(is_active)):
        pair_hashes, pair_ids = factorize_hashes(
            hash_rows([symbols[lefts], symbols[lefts + 1]])
        )
        is_repeated, should_replace = _select_pairs_to_replace(
            pair_ids, len(pair_hashes), touches_next=np.diff(lefts) == 1
        )
        is_active[lefts[~is_repeated]] = False
        lefts = lefts[should_replace]
        pair_ids = pair_ids[should_replace]
        occurrences.append(
            np.stack([n_rules + pair_ids, starts[lefts], ends[lefts], ends[lefts + 1]])
        )
        n_rules += len(pair_hashes)

        symbols[lefts], ends[lefts], is_active[lefts] = (
            pair_hashes[pair_ids],
            ends[lefts + 1],
            is_active[lefts + 1],
        )
        keep_mask = is_active | np.roll(is_active, 1)
        keep_mask[lefts + 1] = False
        symbols = symbols[keep_mask]
        starts = starts[keep_mask]
        ends = ends[keep_mask]
        is_active = is_active[keep_mask]

    replaced = Derivation(*np.hstack(occurrences))
    balanced_rules = _build_balanced_rules(
        np.delete(np.arange(len(ids)), replaced.middles), bounds
    )
    return Derivation(
        *np.hstack(
            [replaced, [n_rules + np.arange(balanced_rules.shape[1]), *balanced_rules]]
        )
    )


def _select_pairs_to_replace(
    pair_ids: np.ndarray, n_pairs: int, touches_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over pair occurrences: whether the pair repeats, and whether to replace it in this pass."""
    # Adjacent pairs overlap in a run of identical symbols, so count only every second one.
    positions = np.arange(len(pair_ids))
    overlaps_same_pair = np.append(
        False, touches_next & (pair_ids[1:] == pair_ids[:-1])
    )
    is_counted = (
        positions - np.maximum.accumulate(np.where(overlaps_same_pair, 0, positions))
    ) & 1 == 0
    counts = np.bincount(pair_ids[is_counted], minlength=n_pairs)[pair_ids]

    # Pair ids follow hash order, so ties break randomly and a long repeat shrinks by about a third per pass.
    priority_diffs = np.diff(counts * n_pairs + pair_ids)
    is_deferred = np.zeros(n_pairs, bool)
    is_deferred[pair_ids[:-1][touches_next & (priority_diffs > 0)]] = True
    is_deferred[pair_ids[1:][touches_next & (priority_diffs < 0)]] = True
    return counts > 1, (counts > 1) & is_counted & ~is_deferred[pair_ids]


def _build_balanced_rules(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start, middle and end of each rule in a balanced binary tree over each text's remaining symbols."""
    counts = np.diff(np.searchsorted(starts, bounds))
    text_indices, positions = expand_lengths(counts)
    splits = np.flatnonzero(positions)
    left_sizes = positions[splits] & -positions[splits]
    remaining = (counts[text_indices] - positions)[splits]
    return np.append(starts, bounds[-1])[
        np.stack(
            [splits - left_sizes, splits, splits + np.minimum(left_sizes, remaining)]
        )
    ]
