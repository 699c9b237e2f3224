"""Tests for exact ranking of large tables: scan and sort cost, and ordering of floating-point edge cases."""

import math

import numpy as np
import pytest

from cohortloom.operators.comparisons import rank_sum
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.quantiles import quantiles, with_ntiles
from cohortloom.operators.reshape import literal_table
from tests.support.compare import assert_rows


@pytest.fixture
def rows(spark):
    return spark.range(9_001).selectExpr(
        "id", "id % 2 = 0 AS is_even", "'all' AS key", "double(id + 9000) AS value"
    )


def test_only_rows_near_target_ranks_are_sorted(rows, short_segments, monkeypatch):
    row_counts = []
    original_at_ranks = OrderedGroups.at_ranks

    def spy_at_ranks(groups, df, *args):
        row_counts.append(df.count())
        return original_at_ranks(groups, df, *args)

    monkeypatch.setattr(OrderedGroups, "at_ranks", spy_at_ranks)
    assert_rows(
        quantiles(rows, ["key"], "value"), [("all", 11_250.0, 13_500.0, 15_750.0)]
    )
    max_ids_df = with_ntiles(rows, ["value"], ["id"]).groupBy("value_tertcat").max("id")
    assert_rows(max_ids_df, [("Low", 3_000), ("Medium", 6_000), ("High", 9_000)])
    assert len(row_counts) == 2 and max(row_counts) < 500


def test_quantiles_stay_exact_at_any_magnitude_and_spacing(spark, short_segments):
    groups = {
        "wide": [
            sign * 10.0**power for sign in (-1, 1) for power in range(-320, 300, 10)
        ]
        + [0.0],
        "close": (1 + np.arange(101) * 1e-15).tolist(),
        "zeros": [-5e-324, -0.0, 0.0, 0.0, 5e-324],
        None: [-math.inf, -3.0, -2.0, -1.0, 1.0, 2.0, 3.0, math.inf, math.nan],
    }
    df = literal_table(
        spark,
        [(key, x) for key in groups for x in groups[key]],
        "key string, value double",
    )
    actual = {
        key: values
        for key, *values in quantiles(
            df, ["key"], "value", method="interpolated"
        ).collect()
    }
    assert actual == {
        key: np.sort(values)[:: len(values) // 4][1:4].tolist()
        for key, values in groups.items()
    }


def test_rank_sum_plan_scans_large_group_once(rows, short_segments, capsys):
    result_df = rank_sum(rows, ["key"], rows.is_even)
    result_df.explain()
    assert capsys.readouterr().out.count("Range (0, 9001") == 1
    assert_rows(
        result_df.select("n_first", "n_second", "w"),
        [(4_501, 4_500, 4_501 * 4_500 / 2)],
    )
