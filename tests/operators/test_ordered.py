"""Tests that ordered scans return the same results regardless of how groups are segmented."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit

from cohortloom.operators import ordered
from cohortloom.operators.ordered import OrderedGroups, fill_gaps
from cohortloom.operators.reshape import literal_table
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def groups():
    """Return rows by key for a hot key, an equally hot null key and many small groups. `mark` is mostly null."""
    rng = random.Random(3)
    rows_by_key = defaultdict(list)
    for position in range(1500):
        key = rng.choice(["hot", None, f"k{rng.randrange(200)}"])
        rows_by_key[key].append(
            (
                key,
                position,
                rng.randrange(-5, 9),
                f"m{position}" if rng.random() < 0.02 else None,
            )
        )
    return rows_by_key


@pytest.fixture
def rows(spark, groups):
    data = [row for group in groups.values() for row in group]
    return literal_table(
        spark, data, "key string, place int, amount bigint, mark string"
    ).repartition(3, "amount")


def test_running_totals(rows, groups, any_segments):
    expected = []
    for group in groups.values():
        totals = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group, totals, strict=True)
        ]
    assert_rows(
        OrderedGroups(rows, ["key"], ["place"]).running_totals(rows, ["amount"]),
        expected,
    )


def test_neighbours_propagate_across_all_null_segments(rows, groups, any_segments):
    expected = []
    for group in groups.values():
        marks = [row[3] for row in group]
        for i, row in enumerate(group):
            expected.append(
                (
                    *row,
                    next(filter(None, marks[i::-1]), None),
                    next(filter(None, marks[i:]), None),
                )
            )
    assert_rows(
        OrderedGroups(rows, ["key"], ["place"]).neighbours(rows, ["mark"]), expected
    )


def test_at_ranks_counts_tied_rows(rows, groups, any_segments):
    ranks = {
        "first": lit(1),
        "middle": expr("(group_size + 1) DIV 2"),
        "last": col("group_size"),
    }
    result_df = OrderedGroups(rows, ["key"], [col("place") % 300]).at_ranks(rows, ranks)
    expected = []
    for key, group in groups.items():
        values = sorted(row[1] % 300 for row in group)
        expected.append(
            (key, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        )
    assert_rows(
        result_df.select("key", "group_size", "first.k0", "middle.k0", "last.k0"),
        expected,
    )


def test_only_large_groups_are_split_into_balanced_segments(rows, short_segments):
    segmented_df = OrderedGroups(
        rows, ["key"], ["place"], segment_size=50
    ).with_segments(rows, "segment")
    sizes = segmented_df.groupBy("key", "segment").count().collect()
    assert {key for key, segment, _ in sizes if segment is not None} == {"hot", None}
    assert max(size for _, _, size in sizes) < 100


def test_split_count_is_bounded(rows, short_segments, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 10)
    segmented_df = OrderedGroups(rows, ["key"], ["place"]).with_segments(
        rows, "segment"
    )
    assert (
        0
        < segmented_df.filter("segment > 0").select("key", "segment").distinct().count()
        <= 10
    )


def test_fill_gaps_prefers_backward_fill_and_skips_null_keys(spark):
    data = [
        ("p", position, value)
        for position, value in enumerate([None, "a", None, "b", None])
    ]
    df = literal_table(
        spark,
        [*data, (None, 5, None), (None, 6, "c")],
        "key string, place int, value string",
    )
    filled_df = fill_gaps(df, ["key"], ["place"], "value").orderBy("place")
    assert [row.value for row in filled_df.collect()] == [
        "a",
        "a",
        "b",
        "b",
        "b",
        None,
        "c",
    ]
