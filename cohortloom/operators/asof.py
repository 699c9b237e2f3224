"""As-of joins: give each row the event of its key that is nearest in time, in a stated direction."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from cohortloom.functions.columns import ColumnLike, all_not_null, as_column
from cohortloom.functions.dates import add_days
from cohortloom.operators.ordered import OrderedGroups

Direction = Literal["before", "after", "before_else_after"]

_SIDES = {
    "before": ["previous"],
    "after": ["next"],
    "before_else_after": ["previous", "next"],
}


def asof_join(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    anchor_time: ColumnLike,
    event_time: ColumnLike,
    values: Mapping[str, Column],
    tie_break: Sequence[ColumnLike],
    direction: Direction = "before",
    grace_days: int = 0,
    anchor_id: str | None = None,
) -> DataFrame:
    """Add to every anchor row one column per entry of `values`, taken from the nearest event.

    Each value is an expression over `events` and is matched on its own, among the events where it
    is not null. An event at the anchor's very time counts in either direction, and among events at
    one time the lowest `tie_break` wins. `grace_days` moves the anchor later. A null key or time
    matches nothing; anchors without a match keep their row, with nulls.

    Anchors and events are merged into one timeline per key rather than paired, so the work is
    linear even when one key is frequent on both sides. Name a column `anchor_id` that tells the anchors
    apart, if there is one, and their other columns are read only when the caller uses them.
    """
    anchor_time = (
        add_days(anchor_time, grace_days) if grace_days else as_column(anchor_time)
    )
    preferred = [
        F.min(when(value.isNotNull(), struct(*tie_break, value.alias("_value"))))[
            "_value"
        ].alias(name)
        for name, value in values.items()
    ]
    best_at_each_time = (
        events.withColumn("_time", as_column(event_time))
        .filter(all_not_null(*keys, "_time"))
        .groupBy(*keys, "_time")
        .agg(*preferred)
    )
    timeline = anchors.withColumns(
        {"_time": anchor_time, "_is_anchor": lit(True)}
    ).unionByName(
        best_at_each_time.withColumn("_is_anchor", lit(False)), allowMissingColumns=True
    )
    is_anchor = col("_is_anchor")
    order = ["_time", ~is_anchor if direction == "after" else is_anchor, "_spread"]
    # Anchors at one time need no order, but a hash of their content lets a crowd of them be cut.
    timeline = timeline.withColumn(
        "_spread", F.hash(anchor_id) if anchor_id else F.hash(*anchors.columns)
    )
    nearest = [
        when(
            isnotnull("_time"),
            coalesce(*[f"{name}_{side}" for side in _SIDES[direction]]),
        ).alias(name)
        for name in values
    ]
    return (
        OrderedGroups(timeline, keys, order)
        .neighbours(timeline, list(values))
        .filter(is_anchor)
        .select(*anchors.columns, *nearest)
    )


def closeness(days_before: Column) -> Column:
    """Rank a whole-day gap for a "before, else after" pick against a single anchor; lowest is best.

    Gaps of 0, 1, 2, ... days before come first, then 1, 2, ... days after, then unknown gaps. This is
    not nearest by distance: 300 days before beats 1 day after.
    """
    gap = days_before.cast("bigint")
    return when(gap >= 0, gap).when(gap < 0, 2**32 - gap).otherwise(2**34)
