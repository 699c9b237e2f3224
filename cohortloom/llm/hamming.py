"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments whose radii are chosen so that two close fingerprints must be within
the radius in at least one segment. Each segment has a lookup table. A fingerprint probes every value in the
Hamming ball around its segment value, and candidates are verified on all 64 bits. There are no false negatives.

Each table is partitioned into cells by the segment's leading bits. Spark shuffles a fingerprint to the cells its
ball intersects, and the task enumerates the rest of the ball. Skewed cells are split into tiles of bounded size.
Tasks emit a spanning forest of their matches, so a cluster of near duplicates never expands into all its pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    ceil,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortloom.llm.components import union_sets
from cohortloom.llm.frames import join_lookup
from cohortloom.llm.kernels import expand_lengths, is_run_start
from cohortloom.scratch import checkpoint

TILE_ROWS = 16_384
# Average cell size as a fraction of a tile, kept low so that only skewed cells are split.
_CELL_FILL = 1 / 32
_MATCH_BATCH_SIZE = 2**20
_MAX_RADIUS = 2
# Cost of one lookup relative to verifying one candidate.
_LOOKUP_COST = 8


class Segment(NamedTuple):
    """A range of `width` fingerprint bits starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int


def split_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Split 64 bits into segments with sum(radius + 1) > `max_distance`, so a close pair matches in at least one."""
    if not 2 <= n_segments <= max(2, max_distance + 1):
        raise ValueError(
            "There must be at least 2 segments, and at most one more than the distance."
        )
    widths = [len(range(i, 64, n_segments)) for i in range(n_segments)]
    radii = [len(range(i, max_distance + 1, n_segments)) - 1 for i in range(n_segments)]
    return [
        Segment(sum(widths[:i]), widths[i], radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]


def choose_segments(max_distance: int, n_rows: int) -> list[Segment]:
    """Return the lowest-cost segmentation among those with Hamming balls of radius 1 or 2.

    Wider segments need more lookups but produce fewer false-positive candidates.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            len(hamming_ball_masks(width, radius)) * (_LOOKUP_COST + n_rows / 2**width)
            for _, width, radius in segments
        )

    candidates = [
        split_segments(max_distance, count)
        for count in range(2, max(2, max_distance // 2 + 1) + 1)
    ]
    return min(
        (segments for segments in candidates if segments[0].radius <= _MAX_RADIUS),
        key=estimate_cost,
    )


def hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the lowest `n_bits` bits."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(n_bits), count)
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a checkpointed DataFrame of distinct `fingerprint` values. `n_segments` and
    `tile_rows` affect only cost and load balancing.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31.")
    n_rows = fingerprints.count()
    segments = (
        split_segments(max_distance, n_segments)
        if n_segments
        else choose_segments(max_distance, n_rows)
    )
    cell_bits = min(
        math.ceil(n_rows / (tile_rows * _CELL_FILL)).bit_length(), segments[-1].width
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_forest(
            tile, segments[tile["segment"][0].as_py()], cell_bits, max_distance
        )

    entry_array = concat(
        *[_cell_entries(i, segment, cell_bits) for i, segment in enumerate(segments)]
    )
    entries = _tile_skewed_cells(
        fingerprints.select("fingerprint", inline(entry_array)), tile_rows
    )
    tiles = entries.groupBy("segment", "cell", "table_tile", "probe_tile")
    return tiles.applyInArrow(find_tile_edges, "left long, right long")


def _cell_entries(segment_id: int, segment: Segment, cell_bits: int) -> Column:
    """Build an array of a fingerprint's entries: a table entry for its own cell and a probe per cell to search.

    `slack` is the number of bits a probe may still flip within the cell, and is null for a table entry. Hamming
    distance is symmetric, so each pair of cells is probed in only one direction, chosen by hash.
    """
    own_cell = shiftrightunsigned(
        "fingerprint", segment.shift + segment.width - cell_bits
    ).bitwiseAND(2**cell_bits - 1)

    def make_entry(cell: Column, slack: Column) -> Column:
        return struct(
            lit(segment_id).alias("segment"),
            cell.alias("cell"),
            slack.cast("int").alias("slack"),
        )

    masks = array(
        *[
            lit(mask).cast("long")
            for mask in hamming_ball_masks(cell_bits, segment.radius)
        ]
    )
    masks = F.filter(
        masks,
        lambda mask: xxhash64(own_cell, mask)
        <= xxhash64(own_cell.bitwiseXOR(mask), mask),
    )
    probes = transform(
        masks,
        lambda mask: make_entry(
            own_cell.bitwiseXOR(mask), segment.radius - bit_count(mask)
        ),
    )
    return array_append(probes, make_entry(own_cell, lit(None)))


def _tile_skewed_cells(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt both sides of each skewed cell into tiles, replicating rows so each (table, probe) tile pair occurs once."""
    sides = {"table": isnull("slack"), "probe": isnotnull("slack")}
    tile_counts = [
        ceil(count_if(is_side) / tile_rows).alias(f"n_{side}")
        for side, is_side in sides.items()
    ]
    skewed_cells = checkpoint(
        entries.groupBy("segment", "cell")
        .agg(*tile_counts)
        .filter("n_table > 1 OR n_probe > 1")
    )
    entries = join_lookup(entries, skewed_cells, ["segment", "cell"])
    for side, is_side in sides.items():
        n_tiles = greatest(f"n_{side}", lit(1))
        own_tile = array(pmod(xxhash64("fingerprint"), n_tiles))
        tiles = when(is_side, own_tile).otherwise(sequence(lit(0), n_tiles - 1))
        entries = entries.withColumn(f"{side}_tile", explode(tiles)).drop(f"n_{side}")
    return entries


def _spanning_forest(
    tile: pa.Table, segment: Segment, cell_bits: int, max_distance: int
) -> pa.Table:
    """Verify a tile's candidate pairs and link each matched fingerprint to the minimum of its connected component."""
    suffix_bits = segment.width - cell_bits
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    keys = fingerprints >> segment.shift & (2**suffix_bits - 1)
    for left, right in _iter_matches(
        keys,
        tile["slack"].fill_null(-1).to_numpy(),
        hamming_ball_masks(suffix_bits, segment.radius),
    ):
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_sets(roots, node_ids[left[is_close]], node_ids[right[is_close]])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"left": nodes[non_roots], "right": nodes[roots[non_roots]]})


def _iter_matches(
    keys: np.ndarray, slack: np.ndarray, masks: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices pairing each probe with the table entries (slack -1) in its Hamming ball."""
    table_rows = np.flatnonzero(slack < 0)
    table_rows = table_rows[np.argsort(keys[table_rows])]
    sorted_keys = keys[table_rows]
    for mask in masks:
        probe_rows = np.flatnonzero(slack >= mask.bit_count())
        probe_keys = keys[probe_rows] ^ mask
        match_starts = np.searchsorted(sorted_keys, probe_keys)
        match_counts = (
            np.searchsorted(sorted_keys, probe_keys, side="right") - match_starts
        )
        batch_bounds = [
            *np.flatnonzero(is_run_start(np.cumsum(match_counts) // _MATCH_BATCH_SIZE)),
            len(probe_rows),
        ]
        for start, end in pairwise(batch_bounds):
            probe_indices, offsets = expand_lengths(match_counts[start:end])
            yield probe_rows[start + probe_indices], table_rows[
                match_starts[start + probe_indices] + offsets
            ]
