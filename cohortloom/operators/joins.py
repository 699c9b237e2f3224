"""Join helpers that extend `DataFrame.join`. Spark chooses the join strategy from its size statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    length,
    lit,
    sequence,
    substr,
)

from cohortloom.functions.columns import ColumnLike
from cohortloom.operators.skew import HotKeys, lookup_join, get_segment_rows

MAX_BROADCAST_ROWS = 100_000
# Join output is streamed without sorting, so a task can emit more rows than it would accept as input.
PAIRS_PER_SEGMENT_ROW = 10


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `lookup` has at most `max_rows` rows. It should be narrow and cheap to count."""
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join on `keys`, keeping one column per join key. Other conflicting right column names get `suffix`.

    `how` is inner, left, right, full, left_semi or left_anti. With `null_safe`, null keys match each other.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    left_cols = set(left.columns)
    right = right.toDF(
        *[
            key_aliases.get(name, name + suffix if name in left_cols else name)
            for name in right.columns
        ]
    )
    conditions = [
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    joined_df = left.join(right, conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def null_safe_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: ColumnLike = "rid",
) -> DataFrame:
    """Join like `lookup_join`, but with null-safe key equality."""
    df, lookup, salt_cols = HotKeys(df, keys).deal(df, lookup, spread_by)
    return join_on(df, lookup, [*keys, *salt_cols], how, null_safe=True).drop(
        *salt_cols
    )


def natural_join(
    left: DataFrame,
    right: DataFrame,
    *,
    null_safe: bool = True,
    row_ids: tuple[ColumnLike, ColumnLike] | None = None,
) -> DataFrame:
    """Inner-join two DataFrames on all their common columns.

    If `row_ids` gives a unique row identifier for each side, hot keys are salted so that their output is split
    into tiles of bounded size and distributed across tasks.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The tables share no column to join on.")
    salt_cols = []
    if row_ids:
        rows_per_side = math.isqrt(
            PAIRS_PER_SEGMENT_ROW * get_segment_rows(left.sparkSession)
        )
        left_hot_keys = HotKeys(left, join_keys, rows_per_side)
        right_hot_keys = HotKeys(right, join_keys, rows_per_side)
        left, right, left_salt_cols = left_hot_keys.deal(
            left, right, row_ids[0], "_left_salt"
        )
        right, left, right_salt_cols = right_hot_keys.deal(
            right, left, row_ids[1], "_right_salt"
        )
        salt_cols = [*left_salt_cols, *right_salt_cols]
    return join_on(left, right, [*join_keys, *salt_cols], null_safe=null_safe).drop(
        *salt_cols
    )


def filter_by_substring(
    df: DataFrame, search_terms: DataFrame, column: str, spread_by: str = "rid"
) -> DataFrame:
    """Keep rows whose `column` contains any non-empty `column` value from `search_terms`, and add `is_exact`.

    Comparing every value with every term would be quadratic. Instead, each distinct value is exploded
    into its substrings of each term length, and those are equi-joined to the terms.
    """
    search_terms = search_terms.select(col(column).alias("_piece")).filter(
        col("_piece") != ""
    )
    term_lengths = search_terms.agg(collect_set(length("_piece"))).scalar()
    last_start = length(column) - col("_length") + 1
    matched_df = (
        df.select(column)
        .distinct()
        .withColumn("_lengths", term_lengths)
        .select(column, explode("_lengths").alias("_length"))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .select(column, substr(column, "_start", "_length").alias("_piece"))
        .join(search_terms.distinct(), "_piece", "left_semi")
        .groupBy(column)
        .agg(bool_or(col("_piece") == col(column)).alias("is_exact"))
    )
    return lookup_join(df, matched_df, [column], spread_by=spread_by)
