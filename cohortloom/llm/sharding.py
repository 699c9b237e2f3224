"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

Rows belong to atomic groups, and shards are cut only at group boundaries. A capacity is feasible if greedily
filling the shards assigns every group; binary search finds the minimum feasible capacity. A group that exceeds
the capacity gets its own shard. That group is a lower bound on the largest shard anyway, and isolating it spreads
the remaining groups over the other shards instead of filling some to its size and leaving others empty. Whenever
the remaining groups fit a smaller capacity, the search is repeated on them to balance the remaining shards.

Group sizes are never collected to the driver. The search runs on buckets of group end offsets, each summarised by
its minimum and maximum, and assumes it can cut anywhere inside a bucket. If every cut lands on a known boundary,
both at the chosen capacity and at one less, that capacity is optimal. Otherwise Spark refines only the cut buckets.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
)

from cohortloom.functions.columns import ColumnLike, as_column, nulls_last, sort_key
from cohortloom.llm.arrays import search_sorted_floor
from cohortloom.llm.frames import join_lookup, pack_rows, unpack_rows, with_prefix_sums
from cohortloom.scratch import checkpoint

# A bucket splits into at most 2 ** RESOLUTION_BITS sub-buckets, bounding the rows collected per shard and iteration.
RESOLUTION_BITS = 8


class _Bucket(NamedTuple):
    """Group end offsets from `first` to `last` that differ only in their lowest `shift` bits."""

    first: int
    last: int
    shift: int


def assign_shards(
    df: DataFrame, n_shards: int, size: ColumnLike, group: ColumnLike, order: ColumnLike
) -> DataFrame:
    """Add a zero-based `shard` column and a `slot` column with the zero-based row number within that shard.

    Rows with the same `group`, including null, stay together. The group key is shuffled, so pass a digest rather
    than raw text. Groups are sorted by their minimum `order`, and rows within a group by `order`, nulls last.
    A `size` that is null or below 1 counts as 1. An oversized group gets its own shard. Trailing shards
    are empty only if there are fewer groups than shards. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = pack_rows(
        df,
        size=greatest(as_column(size).cast("long"), lit(1)),
        group=sort_key([group]),
        place=sort_key(nulls_last(order)),
        # Break ties by input partition id so that identical rows need not all be numbered by one task.
        origin=spark_partition_id(),
    )
    packed = checkpoint(packed)
    group_stats = packed.groupBy("group").agg(
        F.min("place").alias("group_place"), count("*").alias("n_rows")
    )
    joined = join_lookup(
        packed, checkpoint(group_stats.filter("n_rows > 1").drop("n_rows")), ["group"]
    )
    sort_cols = [coalesce("group_place", "place"), "group", "place", "origin"]
    with_offsets = checkpoint(
        with_prefix_sums(joined, sort_cols, start=col("size"), number=lit(1))
    )

    group_ends = (
        with_offsets.groupBy("group")
        .agg(F.max(col("start") + col("size")).alias("end"))
        .select("end")
    )
    shard_starts = [0, *minimax_cuts(checkpoint(group_ends), n_shards)[:-1]]
    sharded = with_offsets.withColumn(
        "shard", search_sorted_floor(_long_array_literal(shard_starts), col("start"))
    )
    first_row_nums = sharded.groupBy("shard").agg(F.min("number").alias("first_number"))
    slot = col("number") - col("first_number")
    return unpack_rows(
        sharded.join(broadcast(first_row_nums), "shard").withColumn("slot", slot),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by `shard` and sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def minimax_cuts(
    group_ends: DataFrame, n_shards: int, resolution_bits: int = RESOLUTION_BITS
) -> list[int]:
    """Return each shard's end offset, given the cumulative size at the `end` of every group."""
    total = group_ends.agg(F.max("end")).first()[0] or 0
    zero_bucket = _Bucket(0, 0, 0)
    root_bucket = _Bucket(0, total, total.bit_length())
    buckets = sorted(
        [zero_bucket, *_refine_buckets(group_ends, {root_bucket}, resolution_bits)]
    )
    while True:
        cuts, probed_cuts = _even_cuts(buckets, n_shards)
        unresolved = {
            bucket
            for cut in probed_cuts
            if (bucket := _find_bucket(buckets, cut)).first < cut < bucket.last
        }
        if not unresolved:
            return cuts
        buckets = sorted(
            {*buckets, *_refine_buckets(group_ends, unresolved, resolution_bits)}
            - unresolved
        )


def _even_cuts(buckets: list[_Bucket], n_shards: int) -> tuple[list[int], set[int]]:
    """Return balanced shard end offsets and all the probed cuts that the result depends on."""
    total, cuts, probed_cuts = buckets[-1].last, [0], set()

    def fill(capacity: int, fixed_cuts: list[int]) -> list[int]:
        return fixed_cuts + _greedy_cuts(
            buckets, capacity, n_shards + 1 - len(fixed_cuts), fixed_cuts[-1]
        )

    while len(cuts) <= n_shards:
        capacity = bisect_left(
            range(total + 1), total, lo=1, key=lambda cap: fill(cap, cuts)[-1]
        )
        new_cuts, lower_cap = fill(capacity, cuts), max(capacity - 1, 1)
        n_fixed = len(new_cuts)
        if capacity > 1:
            n_fixed = bisect_left(
                range(n_fixed),
                total,
                len(cuts) + 1,
                key=lambda n: fill(lower_cap, new_cuts[:n])[-1],
            )
        probed_cuts.update(
            new_cuts, fill(lower_cap, cuts), fill(lower_cap, new_cuts[: n_fixed - 1])
        )
        cuts = new_cuts[:n_fixed]
    return cuts[1:], probed_cuts


def _find_bucket(buckets: list[_Bucket], offset: int) -> _Bucket:
    """Return the last bucket that starts at or before `offset`."""
    return buckets[_count_started_buckets(buckets, offset) - 1]


def _count_started_buckets(buckets: list[_Bucket], offset: int) -> int:
    return bisect_right(buckets, offset, key=lambda bucket: bucket.first)


def _greedy_cuts(
    buckets: list[_Bucket], capacity: int, n_shards: int, start_offset: int
) -> list[int]:
    """Greedily fill shards from `start_offset` and return their end offsets.

    Each shard takes as much as `capacity` allows, and at least one group if any remain.
    """

    def find_shard_end(start: int, max_size: int) -> int:
        end = min(start + max_size, _find_bucket(buckets, start + max_size).last)
        is_oversized_group = start == end < buckets[-1].last
        return (
            buckets[_count_started_buckets(buckets, start)].first
            if is_oversized_group
            else end
        )

    return list(
        accumulate([capacity] * n_shards, find_shard_end, initial=start_offset)
    )[1:]


def _refine_buckets(
    group_ends: DataFrame, buckets: set[_Bucket], resolution_bits: int
) -> list[_Bucket]:
    """Split the given buckets into finer-grained child buckets."""
    children = []
    for shift in {bucket.shift for bucket in buckets}:
        prefixes = [
            bucket.first >> shift for bucket in buckets if bucket.shift == shift
        ]
        child_shift = max(shift - resolution_bits, 0)
        grouped = group_ends.filter(shiftright("end", shift).isin(prefixes)).groupBy(
            shiftright("end", child_shift)
        )
        children += [
            _Bucket(lo, hi, child_shift)
            for _, lo, hi in grouped.agg(F.min("end"), F.max("end")).collect()
        ]
    return children


def _long_array_literal(values: list[int]) -> Column:
    return array(*[lit(value).cast("long") for value in values])
