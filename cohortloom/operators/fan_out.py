"""Skew handling for many-to-many joins, where duplicate keys on both sides cause fan-out.

A key with two thousand rows per side is cheap to shuffle, so Spark, which measures skew in input bytes, assigns
it to one task. That task then outputs four million rows. This module detects hot keys by the product of their
row counts instead. Salting both sides splits a hot key's row pairs into a grid of independently joined tiles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortloom.functions.columns import ColumnLike, all_not_null
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import MAX_HOT_KEYS, MAX_SALTS, HotKeys, get_segment_rows

# Tiles are hash-partitioned, so the load is only balanced if each task gets many of them.
TILES_PER_SEGMENT = 16
_SALT_COLUMNS = ("_salt", "_lookup_salt")


def find_fan_out_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> HotKeys:
    """Return the keys whose output can exceed the segment size when the first DataFrame is left-joined to the rest."""
    sizes = {
        key: math.prod(max(count, 1) for count in counts)
        for key, counts in _count_hot_key_rows(dfs, keys).items()
    }
    return HotKeys.of_sizes(keys, sizes, get_segment_rows(dfs[0].sparkSession))


def tiled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: ColumnLike,
    lookup_id: str,
    suspects: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys across all tasks regardless of which side is skewed.

    `row_id` and `lookup_id` uniquely identify the rows of each side; `lookup_id` must be non-null. Rows per key
    are first counted on both sides. Pass `suspects`, the result of `find_fan_out_keys` on a subset of the join
    keys, to restrict that count to candidate hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join cannot be tiled.")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError("The keys must have the same types on both sides.")
    if suspects is None:
        hot_key_counts = _count_hot_key_rows([rows, lookup], keys)
    else:
        hot_key_counts = (
            _count_hot_key_rows(
                [df.filter(suspects.is_hot) for df in (rows, lookup)], keys
            )
            if suspects.exist
            else {}
        )
    if not hot_key_counts:
        return rows.join(lookup, list(keys), how)

    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    grid_shapes = [
        _salt_grid_shape(*counts, get_segment_rows(spark) / TILES_PER_SEGMENT)
        for counts in hot_key_counts.values()
    ]
    n_salts, n_lookup_salts = (
        _salt_count(key_hash, list(hot_key_counts), list(sizes))
        for sizes in zip(*grid_shapes, strict=True)
    )
    rows = rows.withColumns(
        {
            "_salt": pmod(F.hash(row_id), n_salts),
            "_lookup_salt": _explode_salts(n_lookup_salts),
        }
    )
    lookup = lookup.withColumns(
        {
            "_salt": _explode_salts(n_salts),
            "_lookup_salt": pmod(F.hash(lookup_id), n_lookup_salts),
        }
    )
    # An explicit partition count is respected even for inputs small enough for Spark to coalesce or broadcast.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, lookup = (
        df.repartition(n_partitions, *keys, *_SALT_COLUMNS) for df in (rows, lookup)
    )
    # A tile may get no lookup rows even though its key has matches. Drop those spurious unmatched rows.
    has_matches = key_hash.isin(
        [hot_hash for hot_hash, (_, n_matches) in hot_key_counts.items() if n_matches]
    )
    return (
        rows.join(lookup, [*keys, *_SALT_COLUMNS], how)
        .drop(*_SALT_COLUMNS)
        .filter(isnotnull(lookup_id) | ~has_matches)
    )


def _count_hot_key_rows(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> dict[int, list[int]]:
    """Return the row count in each DataFrame, by key hash, for the keys with the largest fan-out.

    Null keys never match, so they are only counted in the first DataFrame.
    """
    left_df, *right_dfs = dfs
    sides = [left_df, *[df.filter(all_not_null(*keys)) for df in right_dfs]]
    key_hash = xxhash64(*keys).alias("key")
    hashes = union_tables(
        side.select(key_hash, lit(i).alias("side")) for i, side in enumerate(sides)
    )
    counts = [count_if(col("side") == i) for i in range(len(sides))]
    output_size = math.prod(
        greatest(count.cast("double"), lit(1.0)) for count in counts
    )
    key_counts = hashes.groupBy("key").agg(
        array(*counts).alias("counts"), output_size.alias("product")
    )
    hot_keys = key_counts.filter(
        col("product") > get_segment_rows(left_df.sparkSession)
    )
    return {
        row.key: row.counts
        for row in hot_keys.orderBy(desc("product")).limit(MAX_HOT_KEYS).collect()
    }


def _salt_grid_shape(
    n_rows: int, n_matches: int, pairs_per_tile: float
) -> tuple[int, int]:
    """Return the number of salt buckets for each side. Near-square tiles minimise row replication."""
    n_rows = max(n_rows, 1)
    n_matches = max(n_matches, 1)
    n_tiles = min(math.ceil(n_rows * n_matches / pairs_per_tile), MAX_SALTS)
    n_salts = max(
        min(round(math.sqrt(n_tiles * n_rows / n_matches)), n_rows, n_tiles), 1
    )
    return n_salts, min(math.ceil(n_tiles / n_salts), n_matches)


def _salt_count(
    key_hash: Column, hot_hashes: list[int], salt_counts: list[int]
) -> Column:
    counts_by_hash = map_from_arrays(
        lit(hot_hashes).cast("array<long>"), lit(salt_counts)
    )
    return when(key_hash.isin(hot_hashes), counts_by_hash[key_hash]).otherwise(1)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
