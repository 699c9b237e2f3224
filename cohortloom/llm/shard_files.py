"""Storage for sharded named arrays, packed into a bounded number of files that workers memory-map.

A shard is a range of 64-bit hashes small enough to fit in one task's memory. Each file stores the arrays of
consecutive shards contiguously, followed by an offset table. A single vectorised read can therefore cover every
shard in a file, so the memory maps per worker and the reads per lookup stay bounded as the shard count grows.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np

from cohortloom.llm.kernels import LOW_BYTE_MASKS, iter_run_spans
from cohortloom.llm.shared import memory_map_file, publishing

FAN_OUT = 256
_ALIGNMENT = 8

ShardWriter = Callable[[Mapping[str, np.ndarray]], None]


class PackedFile:
    """A memory-mapped shard file. Shard indices are relative to the first shard in the file."""

    def __init__(self, path: str):
        self.content = np.frombuffer(memory_map_file(path), np.uint8)
        self._eights = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        table_start, names_start = self.content[-16:].view("<i8")
        names = json.loads(self.content[names_start:-16].tobytes())
        table = (
            self.content[table_start:names_start].view("<i8").reshape(3, len(names), -1)
        )
        self._starts, self.lengths, self._sizes = (
            dict(zip(names, rows, strict=True)) for rows in table
        )

    def array(self, name: str, shard: int) -> np.ndarray:
        """Return a shard's full array as unsigned integers of the stored width."""
        offset = self._starts[name][shard]
        itemsize = self._sizes[name][shard]
        return np.frombuffer(
            self.content, f"<u{itemsize}", self.lengths[name][shard], offset
        )

    def take(self, name: str, shards: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Gather elements of unsigned arrays as 64-bit integers. The stored width may vary by shard."""
        widths = self._sizes[name][shards]
        return (
            self._eights[self._starts[name][shards] + indices * widths]
            & LOW_BYTE_MASKS[widths]
        ).view(np.int64)

    def flat(
        self, name: str, shards: np.ndarray, dtype: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a `dtype` view of the file and the offset of each shard's array within that view.

        The named array must have the same dtype in every shard.
        """
        width = np.dtype(dtype).itemsize
        return (
            np.frombuffer(self.content, dtype, len(self.content) // width),
            self._starts[name][shards] // width,
        )


@dataclass(frozen=True)
class ShardFiles:
    """A set of `n_shards` shards stored in at most `fan_out` files under `folder`."""

    folder: str
    n_shards: int
    fan_out: int = field(default=FAN_OUT, kw_only=True)
    _mapped: dict = field(default_factory=dict, init=False, compare=False, repr=False)

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_mapped": {}}

    @property
    def shards_per_file(self) -> int:
        """The number of shards per file. The last file may have fewer."""
        return math.ceil(self.n_shards / self.fan_out)

    @property
    def n_files(self) -> int:
        """The number of files, which is also the maximum number of memory maps per worker."""
        return math.ceil(self.n_shards / self.shards_per_file)

    def path(self, file_id: int) -> str:
        """Return the path of the given file."""
        return f"{self.folder}/{file_id:06d}.shards"

    def shards_in(self, file_id: int) -> range:
        """Return the range of shards stored in the given file."""
        return range(self.n_shards)[file_id * self.shards_per_file :][
            : self.shards_per_file
        ]

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """The shard of each hash: what its product with `n_shards` has beyond 64 bits."""
        carry = (hashes & 0xFFFFFFFF) * self.n_shards >> 32
        return (((hashes >> 32) * self.n_shards + carry) >> 32).view(np.int64)

    @contextmanager
    def writing(self, file_id: int) -> Iterator[ShardWriter]:
        """Yield a writer to call with each shard's arrays, in shard order. Arrays are not retained in memory."""
        entries: dict[str, list[tuple[int, int, int]]] = {}
        with publishing(self.path(file_id)) as stream:

            def write_shard(arrays: Mapping[str, np.ndarray]) -> None:
                for name, array in arrays.items():
                    entries.setdefault(name, []).append(
                        (stream.tell(), array.size, array.itemsize)
                    )
                    stream.write(array.tobytes() + bytes(-array.nbytes % _ALIGNMENT))

            yield write_shard
            table_start = stream.tell()
            names_start = table_start + stream.write(
                np.moveaxis(np.array([*entries.values()], "<i8"), 2, 0).tobytes()
            )
            stream.write(
                json.dumps([*entries]).encode()
                + np.array([table_start, names_start], "<i8").tobytes()
            )

    def file(self, file_id: int) -> PackedFile:
        """Return the given file, memory-mapping it on first access."""
        if file_id not in self._mapped:
            self._mapped[file_id] = PackedFile(self.path(file_id))
        return self._mapped[file_id]

    def by_file(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[PackedFile, np.ndarray, np.ndarray]]:
        """Group hashes by file, yielding (file, indices into `hashes`, file-relative shard indices)."""
        shards = self.shards_of(hashes)
        file_ids = (shards // self.shards_per_file).astype(
            np.min_scalar_type(self.n_files)
        )
        order = np.argsort(file_ids, kind="stable")
        for file_id, start, end in iter_run_spans(file_ids[order]):
            yield self.file(file_id), order[start:end], shards[
                order[start:end]
            ] - file_id * self.shards_per_file
