"""Exact running totals, forward and backward fills, and ranks within groups of any size.

A window function processes each group in a single task. To avoid that skew, large groups are first
range-partitioned into segments of consecutive rows. The window runs within each segment, and a summary
with one row per segment supplies the contribution of the other segments. Segment boundaries (cut points)
only affect load balancing: any choice gives the same result, computed over all rows.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from cohortloom.functions.columns import ColumnLike, all_not_null, as_column, sort_key
from cohortloom.operators.joins import join_on
from cohortloom.operators.skew import DRAWS_PER_SEGMENT, is_small, get_segment_rows
from cohortloom.scratch import checkpoint

# Bounds the size of every broadcast in this module. Past this limit, segments grow in size rather than number.
MAX_CUTS = 32_768

GROUP_SIZE = "group_size"
SEGMENT = "_segment"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """Skew-tolerant window operations on `rows`, grouped by `keys` and sorted by `order` (ascending, nulls first).

    For large inputs, the constructor scans the key and order columns to find large groups. Methods accept
    any DataFrame with the same key and order columns. Null is treated as a regular key value. Rows that tie
    on `order` share a segment, so end the ordering with a unique column or aggregate the ties first.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnLike],
        segment_size: int | None = None,
    ):
        if not keys:
            raise ValueError("Give at least one key column.")
        self._keys = list(keys)
        self._order = [as_column(column) for column in order]
        self._point = sort_key(self._order)
        self._cuts = self._find_cuts(
            rows, segment_size or get_segment_rows(rows.sparkSession)
        )
        self._most_cuts = (
            0
            if self._cuts is None
            else self._cuts.agg(F.max(size("_cuts"))).first()[0] or 0
        )

    @property
    def has_long_groups(self) -> bool:
        """Whether any group was split into segments."""
        return self._most_cuts > 0

    def with_segments(self, rows: DataFrame, output_col: str = SEGMENT) -> DataFrame:
        """Add each row's segment number, which increases with the sort order and is null for unsegmented groups."""
        if not self.has_long_groups:
            return rows.withColumn(output_col, lit(None).cast("int"))
        rows = join_on(rows, broadcast(self._cuts), self._keys, "left", null_safe=True)
        rows = rows.withColumns({"_point": self._point, output_col: lit(0)})
        segment = col(output_col)
        # Unroll the binary search into one projection per step, so it stays in codegen and never copies the array.
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_past_cut = try_element_at("_cuts", segment + 2**bit) <= col("_point")
            rows = rows.withColumn(
                output_col, segment + when(is_past_cut, 2**bit).otherwise(0)
            )
        return rows.withColumn(output_col, when(isnotnull("_cuts"), segment)).drop(
            "_cuts", "_point"
        )

    def running_totals(self, rows: DataFrame, values: Sequence[str]) -> DataFrame:
        """Add the inclusive running sum `<name>_so_far` and group sum `<name>_total` for each non-null value column."""
        window = self._within_segment(self._order)
        sums = {
            f"{name}_so_far": F.sum(name).over(window.rowsBetween(*_CUMULATIVE_FRAME))
            for name in values
        }
        sums |= {
            f"{name}_total": F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME))
            for name in values
        }
        partial_df = self.with_segments(rows).withColumns(sums)
        if not self.has_long_groups:
            return partial_df.drop(SEGMENT)

        summary_window = self._across_segments(asc(SEGMENT))
        summary_cols, merged_cols = {}, {}
        for name in values:
            summary_cols[f"_{name}_before"] = F.sum(name).over(
                summary_window.rowsBetween(*_PRECEDING_FRAME)
            )
            summary_cols[f"_{name}_total"] = F.sum(name).over(
                summary_window.rowsBetween(*_UNBOUNDED_FRAME)
            )
            merged_cols[f"{name}_so_far"] = zeroifnull(f"_{name}_before") + col(
                f"{name}_so_far"
            )
            merged_cols[f"{name}_total"] = coalesce(f"_{name}_total", f"{name}_total")
        summary_df = self._summarise_segments(
            rows, {name: F.sum(name) for name in values}, summary_cols
        )
        return (
            self._attach(partial_df, summary_df)
            .withColumns(merged_cols)
            .drop(SEGMENT, *summary_cols)
        )

    def running_minimum(
        self, rows: DataFrame, value: str, output_col: str
    ) -> DataFrame:
        """Add `output_col`, the minimum non-null `value` up to and including the current row."""
        window = self._within_segment(self._order).rowsBetween(*_CUMULATIVE_FRAME)
        partial_df = self.with_segments(rows).withColumn(
            output_col, F.min(value).over(window)
        )
        if not self.has_long_groups:
            return partial_df.drop(SEGMENT)
        preceding_min = F.min(value).over(
            self._across_segments(asc(SEGMENT)).rowsBetween(*_PRECEDING_FRAME)
        )
        summary_df = self._summarise_segments(
            rows, {value: F.min(value)}, {"_before": preceding_min}
        )
        return (
            self._attach(partial_df, summary_df)
            .withColumn(output_col, least(output_col, "_before"))
            .drop(SEGMENT, "_before")
        )

    def neighbours(self, rows: DataFrame, values: Sequence[str]) -> DataFrame:
        """Add `<name>_previous` (forward fill) and `<name>_next` (backward fill) for each value column.

        Both use the current row's value if it is non-null. Spark prunes a direction that the caller does not use.
        """
        directions = {"previous": (asc, max_by), "next": (desc, min_by)}
        fill_cols = {}
        segment_aggs = {}
        summary_cols = {}
        merged_cols = {}
        for direction, (sort_fn, agg_fn) in directions.items():
            window = self._within_segment(
                [sort_fn(column) for column in self._order]
            ).rowsBetween(*_CUMULATIVE_FRAME)
            for value in values:
                fill_cols[f"{value}_{direction}"] = last(value, ignorenulls=True).over(
                    window
                )
            if not self.has_long_groups:
                continue
            summary_window = self._across_segments(sort_fn(SEGMENT)).rowsBetween(
                *_PRECEDING_FRAME
            )
            for value in values:
                name = f"{value}_{direction}"
                segment_aggs[name] = agg_fn(value, when(isnotnull(value), self._point))
                summary_cols[f"_{name}"] = last(name, ignorenulls=True).over(
                    summary_window
                )
                merged_cols[name] = coalesce(name, f"_{name}")
        filled_df = self.with_segments(rows).withColumns(fill_cols)
        if self.has_long_groups:
            filled_df = self._attach(
                filled_df, self._summarise_segments(rows, segment_aggs, summary_cols)
            ).withColumns(merged_cols)
        return filled_df.drop(SEGMENT, *summary_cols)

    def at_ranks(
        self, rows: DataFrame, ranks: Mapping[str, Column], copies: str | None = None
    ) -> DataFrame:
        """Return one row per group with its `group_size` and the `sort_key` at each named rank.

        Ranks are 1-based expressions over the `group_size` column. Ties are counted rather than sorted,
        and for large groups only the segments containing a requested rank are shuffled.
        `copies` optionally names a column of frequency weights.
        """
        n_rows = F.sum(copies) if copies else count("*")
        preceding_count = col("_through") - col("_n")
        cumulative_count = col("_through")
        rank_conditions = {
            name: (preceding_count < rank) & (rank <= cumulative_count)
            for name, rank in ranks.items()
        }
        contains_rank = reduce(operator.or_, rank_conditions.values())

        fields = [f"k{i}" for i in range(len(self._order))]
        window = self._within_segment(fields)
        cumulative_expr = F.sum("_n").over(window.rowsBetween(*_CUMULATIVE_FRAME))
        group_size = F.sum("_n").over(window.rowsBetween(*_UNBOUNDED_FRAME))
        segmented_df = self.with_segments(rows)
        passthrough_cols = []
        if self.has_long_groups:
            summary_window = self._across_segments(asc(SEGMENT))
            summary_cols = {
                "_n": col("_rows"),
                "_through": F.sum("_rows").over(
                    summary_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
                GROUP_SIZE: F.sum("_rows").over(
                    summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
            summary_df = self._summarise_segments(rows, {"_rows": n_rows}, summary_cols)
            segmented_df = self._attach(segmented_df, summary_df).filter(
                isnull(GROUP_SIZE) | contains_rank
            )
            passthrough_cols = [preceding_count.alias("_before"), GROUP_SIZE]
            cumulative_expr = cumulative_expr + zeroifnull("_before")
            group_size = coalesce(GROUP_SIZE, group_size)
        sort_cols = [
            column.alias(field)
            for column, field in zip(self._order, fields, strict=True)
        ]
        return (
            segmented_df.groupBy(*self._keys, SEGMENT, *passthrough_cols, *sort_cols)
            .agg(n_rows.alias("_n"))
            .withColumns({"_through": cumulative_expr, GROUP_SIZE: group_size})
            .filter(contains_rank)
            .groupBy(*self._keys, GROUP_SIZE)
            .agg(
                *[
                    F.max(when(condition, struct(*fields))).alias(name)
                    for name, condition in rank_conditions.items()
                ]
            )
        )

    def _find_cuts(self, rows: DataFrame, segment_size: int) -> DataFrame | None:
        """Return an ascending array of cut points per large group, chosen by hash-based sampling."""
        if is_small(rows.select(*self._keys, self._point)):
            return None
        uniform_hash = xxhash64(*self._keys, *self._order) / 2.0**64 + 0.5

        def sample_sort_keys(fraction: float) -> DataFrame:
            return (
                rows.filter(uniform_hash < fraction)
                .select(*self._keys, self._point.alias("_point"))
                .distinct()
            )

        fraction = min(1.0, DRAWS_PER_SEGMENT / segment_size)
        large_groups = (
            sample_sort_keys(fraction)
            .groupBy(*self._keys)
            .count()
            .filter(col("count") > DRAWS_PER_SEGMENT)
        )
        n_large_group_samples = large_groups.agg(F.sum("count")).first()[0]
        if not n_large_group_samples:
            return None
        fraction *= min(1.0, MAX_CUTS / 2 * DRAWS_PER_SEGMENT / n_large_group_samples)
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy("_point")
        )
        cuts = (
            sample_sort_keys(fraction)
            .withColumn("_is_cut", row_number % DRAWS_PER_SEGMENT == 0)
            .filter("_is_cut")
        )
        return checkpoint(
            cuts.limit(MAX_CUTS)
            .groupBy(*self._keys)
            .agg(sort_array(collect_list("_point")).alias("_cuts"))
        )

    def _within_segment(self, order: Sequence[ColumnLike]) -> WindowSpec:
        """Return the window over the rows of one segment.

        If no group is segmented, partition by the keys alone so that later steps on those keys avoid a shuffle.
        """
        segment_cols = [SEGMENT] if self.has_long_groups else []
        return Window.partitionBy(*self._keys, *segment_cols).orderBy(*order)

    def _across_segments(self, order: Column) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(order)

    def _summarise_segments(
        self,
        rows: DataFrame,
        segment_aggs: Mapping[str, Column],
        summary_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Compute `segment_aggs` per segment of each large group, then select the window expressions `summary_cols`."""
        large_groups_df = join_on(
            rows, broadcast(self._cuts), self._keys, "left_semi", null_safe=True
        )
        return (
            self.with_segments(large_groups_df)
            .groupBy(*self._keys, SEGMENT)
            .agg(*[column.alias(name) for name, column in segment_aggs.items()])
            .select(
                *self._keys,
                SEGMENT,
                *[column.alias(name) for name, column in summary_cols.items()],
            )
        )

    def _attach(self, rows: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast-join the segment summary. `MAX_CUTS` bounds its size, as there are at most two segments per cut."""
        return join_on(
            rows, broadcast(summary_df), [*self._keys, SEGMENT], "left", null_safe=True
        )


def fill_gaps(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], value: str
) -> DataFrame:
    """Backward-fill nulls in `value` within each group, falling back to a forward fill.

    Rows with a null key belong to no group, so they are neither filled nor used to fill other rows.
    """
    filled = coalesce(f"{value}_next", f"{value}_previous")
    return (
        OrderedGroups(rows, keys, order)
        .neighbours(rows, [value])
        .withColumn(value, when(all_not_null(*keys), filled).otherwise(col(value)))
        .select(*rows.columns)
    )
