"""Tests for as-of joins against a brute-force reference implementation."""

import random

import pytest
from pyspark.sql.functions import col, when

from cohortloom.operators.asof import asof_join, closeness
from cohortloom.operators.reshape import literal_table
from tests.support.compare import assert_rows
from tests.support.extracts import day


def reference_asof_match(events, key, time, direction, grace_days):
    if key is None or time is None:
        return None
    gaps = [
        (time + grace_days - ts, rid)
        for event_key, ts, rid in events
        if event_key == key and ts is not None
    ]
    before = sorted(gap for gap in gaps if gap[0] >= 0)
    after = sorted((-gap, rid) for gap, rid in gaps if gap <= 0)
    candidates = {
        "before": before,
        "after": after,
        "before_else_after": before + after,
    }[direction]
    return candidates[0][1] if candidates else None


@pytest.mark.parametrize(
    ("direction", "grace"),
    [("before", 0), ("before", 7), ("after", 0), ("before_else_after", 0)],
)
def test_asof_join_matches_reference_with_skew_on_both_sides(
    spark, any_segments, direction, grace
):
    rng = random.Random(11)

    def generate_rows(count):
        keys = [
            rng.choice(["hot"] * 20 + [None, *map(str, range(30))])
            for _ in range(count)
        ]
        return [
            (key, rng.choice([None, 0, *[rng.randint(-99, 99) / 2] * 6]), rid)
            for rid, key in enumerate(keys)
        ]

    def create_df(rows):
        timestamped_rows = [
            (key, None if time is None else day(time), rid) for key, time, rid in rows
        ]
        return literal_table(
            spark, timestamped_rows, "key string, time timestamp_ntz, rid int"
        )

    anchors = generate_rows(300)
    events = generate_rows(300)
    joined_df = asof_join(
        create_df(anchors),
        create_df(events),
        ["key"],
        anchor_time="time",
        event_time="time",
        values={"any": col("rid"), "rare": when(col("rid") < 25, col("rid"))},
        tie_break=["rid"],
        direction=direction,
        grace_days=grace,
    )
    expected = [
        (
            rid,
            *[
                reference_asof_match(subset, key, time, direction, grace)
                for subset in (events, events[:25])
            ],
        )
        for key, time, rid in anchors
    ]
    assert_rows(joined_df.select("rid", "any", "rare"), expected)


def test_closeness_ranks_earlier_days_before_later_days(spark):
    gaps_df = literal_table(
        spark, [(gap,) for gap in (None, -9, -1, 300, 0)], "gap int"
    )
    assert [row.gap for row in gaps_df.orderBy(closeness(col("gap"))).collect()] == [
        0,
        300,
        -1,
        -9,
        None,
    ]
