"""Shuffle partial aggregates to their target shards as compressed columnar blocks.

One Spark row per n-gram or token would be several times the size of the corpus. Instead, each task pre-aggregates
a chunk of text and splits the resulting summary, sorted by hash, into blocks. Keys are unique within a block, so
a hot key cannot overload a task.

A summary is split into at most about `fan_out` blocks; otherwise the blocks of a large corpus would shrink to
single entries. With more shards than that, a block covers `span` shards and is routed to one of `span` relays.
A relay is an intermediate reducer that merges its input and splits it into narrower spans. Each shuffle divides
the span by the fan-out until it is a single shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cohortloom.llm.kernels import downcast_unsigned, iter_run_spans
from cohortloom.llm.shard_files import ShardFiles, ShardWriter

BLOCK_SCHEMA = "address long, columns array<array<binary>>"
# Compressed bytes that a relay buffers before merging.
RELAY_BYTES = 32 * 2**20
_SCHEMA = pa.schema({"address": pa.int64(), "columns": pa.list_(pa.list_(pa.binary()))})


class Summary(Protocol):
    """Aggregated entries, sorted by `hashes`."""

    hashes: np.ndarray

    def block(self, start: int, end: int) -> list[np.ndarray]:
        """Return entries [start, end) as unsigned arrays, which the receiver reads back as a `Block`."""


S = TypeVar("S", bound=Summary)


class Block(Sequence):
    """A sequence of arrays, each decompressed on access into the smallest unsigned dtype that fits its values."""

    def __init__(self, columns: list[list[bytes]]):
        self._columns = columns
        self.n_bytes = sum(len(plane) for planes in columns for plane in planes)

    def __len__(self) -> int:
        return len(self._columns)

    def __getitem__(self, number: int) -> np.ndarray:
        planes = [
            np.frombuffer(zstandard.decompress(plane), np.uint8)
            for plane in self._columns[number]
        ]
        return np.stack(planes, axis=1).view(f"<u{len(planes)}").ravel()


def concat_block_arrays(blocks: Sequence[Block], column_idx: int) -> np.ndarray:
    """Concatenate one column across all blocks. Return an empty array if there are no blocks."""
    return np.concatenate(
        [np.empty(0, np.uint8), *[block[column_idx] for block in blocks]]
    )


def cut(
    summary: Summary,
    files: ShardFiles,
    span: int | None = None,
    sender: int | None = None,
) -> pa.RecordBatch:
    """Split a summary into one block per `span` shards. Defaults to the first shuffle, sent by the current task.

    `sender` selects the relay. It must not depend on row order, which can change when a task is retried.
    """
    span = span or files.shards_per_file
    relay = (TaskContext.get().partitionId() if sender is None else sender) % span
    compress = partial(_compress_byte_planes, zstandard.ZstdCompressor(level=1))
    rows = [
        {
            "address": group * span + relay,
            "columns": list(map(compress, summary.block(start, end))),
        }
        for group, start, end in iter_run_spans(files.shards_of(summary.hashes) // span)
    ]
    return pa.RecordBatch.from_pylist(rows, _SCHEMA)


def store_shards(
    blocks_df: DataFrame,
    files: ShardFiles,
    merge: Callable[[Sequence[Block]], S],
    finish: Callable[[int, S, ShardWriter], Iterable[Summary] | None],
) -> DataFrame:
    """Call `finish` for every shard, including empty ones, with its id, its merged summary and a shard writer.

    `finish` may yield further summaries, whose blocks form the returned DataFrame. Evaluation is lazy: nothing is
    written until an action runs on that DataFrame.
    """
    spark = blocks_df.sparkSession
    span = files.shards_per_file
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while span > 1:
        span = math.ceil(span / files.fan_out)
        shuffled_df = _shuffle_blocks(
            blocks_df, n_partitions, col("address") % n_partitions
        )
        blocks_df = shuffled_df.mapInArrow(
            partial(_merge_and_forward, files, span, merge), BLOCK_SCHEMA
        )
    all_shards_df = spark.range(files.n_shards, numPartitions=1).toDF("address")
    blocks_df = blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
    by_file_df = _shuffle_blocks(
        blocks_df, files.n_files, expr(f"address div {files.shards_per_file}")
    )
    return by_file_df.mapInArrow(
        partial(_write_files, files, merge, finish), BLOCK_SCHEMA
    )


def execute_plan(df: DataFrame) -> None:
    """Evaluate a DataFrame with the noop sink, so its tasks write their files as a side effect."""
    df.write.format("noop").mode("append").save()


def _compress_byte_planes(
    compressor: zstandard.ZstdCompressor, array: np.ndarray
) -> list[bytes]:
    """Compress each byte plane separately, least significant first. High-order planes compress very well."""
    array = np.ascontiguousarray(downcast_unsigned(array))
    return [
        compressor.compress(plane.tobytes())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T
    ]


def _shuffle_blocks(
    blocks_df: DataFrame, n_partitions: int, partition: Column
) -> DataFrame:
    return blocks_df.repartitionById(
        n_partitions, partition.cast("int")
    ).sortWithinPartitions("address")


def _group_blocks_by_address(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Block]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["address"].to_pylist(), batch["columns"], strict=True)
    )
    for address, group in groupby(rows, itemgetter(0)):
        yield address, (
            Block(columns.as_py()) for _, columns in group if columns.is_valid
        )


def _merge_and_forward(
    files: ShardFiles, span: int, merge: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for address, blocks in _group_blocks_by_address(batches):
        buffer, n_bytes = [], 0
        for block in blocks:
            if n_bytes >= RELAY_BYTES:
                yield cut(merge(buffer), files, span, address)
                buffer, n_bytes = [], 0
            buffer.append(block)
            n_bytes += block.n_bytes
        yield cut(merge(buffer), files, span, address)


def _write_files(
    files: ShardFiles,
    merge: Callable,
    finish: Callable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_idx, shards in groupby(
        _group_blocks_by_address(batches),
        lambda group: group[0] // files.shards_per_file,
    ):
        with files.writing(file_idx) as write:
            for shard, blocks in shards:
                for summary in finish(shard, merge(list(blocks)), write) or ():
                    yield cut(summary, files, sender=shard)
