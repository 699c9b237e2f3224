"""Read-only maps keyed by 64-bit hashes, stored as sorted arrays that workers memory-map.

Hashes are sorted within and across shards. A bucket directory on their leading bits replaces binary search,
so only the low-order bytes (the tail) of each hash need to be stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.llm.kernels import (
    hash_rows,
    downcast_unsigned,
    factorize_hashes,
    lengths_to_offsets,
)
from cohortloom.llm.shard_files import PackedFile, ShardFiles

HASHES_PER_BUCKET = 4


class LookupHits(NamedTuple):
    """Hashes found in one file: their indices in the query (`asked`) and positions (`places`) within `shards`."""

    file: PackedFile
    asked: np.ndarray
    shards: np.ndarray
    places: np.ndarray

    def take(self, name: str, offset: int = 0) -> np.ndarray:
        """Read the value at each hit's position plus `offset` from an unsigned array aligned with the hashes."""
        return self.file.take(name, self.shards, self.places + offset)


@dataclass(frozen=True)
class HashIndex(ShardFiles):
    """A sharded index of distinct hashes, with optional value arrays.

    With `tail_bytes=4`, the false-positive rate is about one in a billion. With `tail_bytes=8`, lookups are exact.
    """

    tail_bytes: int = field(default=8, kw_only=True)

    def index_arrays(self, sorted_hashes: np.ndarray) -> dict[str, np.ndarray]:
        """Build the directory and tail arrays from all of one shard's sorted hashes."""
        n_buckets = len(sorted_hashes) // HASHES_PER_BUCKET + 1
        directory = lengths_to_offsets(
            np.bincount(self._buckets(sorted_hashes, n_buckets), minlength=n_buckets)
        )
        return {
            "directory": downcast_unsigned(directory),
            "tails": sorted_hashes.astype(f"<u{self.tail_bytes}"),
        }

    def locate(self, hashes: np.ndarray) -> Iterator[LookupHits]:
        """Look up `hashes` and yield the hits, grouped by file."""
        for file, query_indices, shards in self.by_file(hashes):
            tails, shard_starts = file.flat("tails", shards, f"<u{self.tail_bytes}")
            buckets = self._buckets(
                hashes[query_indices], file.lengths["directory"][shards] - 1
            )
            positions, ends = shard_starts + file.take(
                "directory", shards, buckets + np.arange(2)[:, None]
            )
            query_tails = hashes[query_indices].astype(tails.dtype)
            pending = np.flatnonzero(positions < ends)
            while len(pending):
                pending = pending[tails[positions[pending]] != query_tails[pending]]
                positions[pending] = next_positions = positions[pending] + 1
                pending = pending[next_positions < ends[pending]]
            if len(hits := np.flatnonzero(positions < ends)):
                yield LookupHits(
                    file,
                    query_indices[hits],
                    shards[hits],
                    (positions - shard_starts)[hits],
                )

    def _buckets(self, hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
        within_shard = (hashes * self.n_shards >> 32).view(np.int64)
        return within_shard * n_buckets >> 32


@dataclass(frozen=True)
class HashArrays(HashIndex):
    """A map from hashes to rows of `width` counts. Rows have low cardinality, so they are dictionary-encoded."""

    width: int

    def shard_arrays(
        self, sorted_hashes: np.ndarray, counts: list[np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Build one shard's arrays from all of its sorted, distinct hashes and their count columns."""
        encoded = pa.array(hash_rows(counts)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        rows = np.zeros((len(encoded.dictionary), self.width), np.int64)
        for i, column in enumerate(counts):
            rows[codes, i] = column
        return self.index_arrays(sorted_hashes) | {
            "numbers": downcast_unsigned(codes),
            "rows": downcast_unsigned(rows),
        }

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as a matrix of shape `(width, len(hashes))`, with zeros for missing hashes."""
        distinct, inverse = factorize_hashes(hashes)
        counts = np.zeros((self.width, len(distinct)), np.int64)
        column_offsets = np.arange(self.width)[:, None]
        for hits in self.locate(distinct):
            positions = hits.take("numbers") * self.width + column_offsets
            counts[:, hits.asked] = hits.file.take("rows", hits.shards, positions)
        return counts.take(inverse, axis=1)

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first count of each distinct row in a shard, and the number of hashes that map to that row."""
        file_index, shard = divmod(shard, self.shards_per_file)
        counts = self.file(file_index).array("rows", shard)[:: self.width]
        return counts.astype(np.int64), np.bincount(
            self.file(file_index).array("numbers", shard), minlength=len(counts)
        )
