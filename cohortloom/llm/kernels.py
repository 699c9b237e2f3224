"""Small NumPy building blocks for code that runs inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np

# For each count up to eight, the mask that keeps so many bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to random-looking unsigned 64-bit ones."""
    mixed = values.astype(np.uint64)
    mixed += _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash per row of unsigned columns. A further column extends it as `scramble(hashes + column)`."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column)
    return hashes


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, the order that sorts all of them, and where in it each begins."""
    # Sorting values is several times faster than sorting positions, so each position rides in its hash's low bits.
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    ascending = hashes[order]
    if (ascending[1:] < ascending[:-1]).any():
        mended = np.argsort(ascending, kind="stable")
        order = order[mended]
        ascending = ascending[mended]
    firsts = np.flatnonzero(is_run_start(ascending))
    return ascending[firsts], order, firsts


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and the place of each given one among them."""
    distinct, order, firsts = group_hashes(hashes)
    places = np.empty(len(hashes), np.int64)
    places[order] = np.repeat(
        np.arange(len(distinct)), np.diff(firsts, append=len(hashes))
    )
    return distinct, places


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends, ascending, of the intervals that remain when those that overlap or touch are joined."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True at the first value and wherever a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def iter_run_spans(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, start, end) for each run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return zip(
        values[starts].tolist(), starts, [*starts[1:], len(values)], strict=False
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive pieces begins, followed by where the last one ends."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive pieces: the number of its piece, and its place within it."""
    pieces = np.repeat(np.arange(len(lengths)), lengths)
    return pieces, np.arange(len(pieces)) - lengths_to_offsets(lengths)[pieces]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
