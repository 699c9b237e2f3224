"""Check hypothesis tests, survival curves and concordance against known values and reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortloom.operators.comparisons import (
    auto_contingency_test,
    chi_square,
    fisher_exact,
    rank_sum,
)
from cohortloom.operators.concordance import concordance
from cohortloom.operators.curves import log_rank, survival_curves, survival_landmarks
from cohortloom.operators.reshape import literal_table
from tests.support import textbook
from tests.support.compare import assert_rows

TABLES = {
    "tea": [(3, 1), (1, 3)],
    "plain": [(12, 8), (5, 15)],
    "wide": [(0, 3), (4, 1), (2, 2), (9, 30), (1, 0)],
    "lopsided": [(2, 1), (4000, 9000)],
    "huge": [(2000, 2000), (2000, 2000), (2000, 2000), (1, 0)],
    "one level": [(3, 4)],
    "one group": [(3, 0), (4, 0)],
}
TIED_TIMES = {
    1: [(1, 1), (2, 1), (3, 0), (4, 1), (4, 1)],
    2: [(2, 1), (4, 0), (6, 1), (7, 0), (8, 1)],
}


@pytest.fixture
def cells(spark):
    rows = [
        (key, level, *counts)
        for key, table in TABLES.items()
        for level, counts in enumerate(table)
    ]
    return literal_table(
        spark, rows, "key string, level int, n_first bigint, n_second bigint"
    )


@pytest.fixture
def two_arms(spark):
    rows = [
        ("all", arm, *row)
        for arm, arm_rows in TIED_TIMES.items()
        for row in [*arm_rows, (None, 1), (9, None)]
    ]
    return literal_table(spark, rows, "key string, arm int, time int, died int")


def test_rank_sum(spark, any_segments):
    rng = np.random.default_rng(4)
    samples = {
        "apart": ([1, 2, 3], [4, 5, 6]),
        "largest exact": (rng.normal(size=49).tolist(), rng.normal(size=12).tolist()),
        "smallest normal": (rng.normal(size=50).tolist(), rng.normal(size=12).tolist()),
        "tied": (rng.integers(0, 99, 300).tolist(), rng.integers(9, 99, 200).tolist()),
        "all equal": ([1, 1], [1]),
        "one group": ([1, 2], []),
    }
    data = [
        (key, group == 0, v)
        for key, pair in samples.items()
        for group in (0, 1)
        for v in [*pair[group], None]
    ]
    df = literal_table(
        spark, [*data, ("apart", None, 9)], "key string, in_first boolean, value double"
    )
    expected = [
        (key, len(a), len(b), *textbook.rank_sum(a, b))
        for key, (a, b) in samples.items()
    ]
    assert expected[0][3:] == (0.0, "exact", 0.1)
    assert_rows(rank_sum(df, ["key"], col("in_first")), expected)


def test_chi_square(cells):
    expected = [
        (key, sum(map(sum, table)), len(table), *textbook.chi_square(table))
        for key, table in TABLES.items()
    ]
    assert expected[1][4:] == pytest.approx((5.012788, 1, 0.025161), abs=1e-6)
    assert_rows(chi_square(cells, ["key"]), expected)


def test_fisher_exact(cells):
    expected = [
        (key, sum(map(sum, table)), len(table), *textbook.fisher(table))
        for key, table in TABLES.items()
    ]
    assert [row[3:] for row in expected[::4]] == [("ok", 34 / 70), ("too_large", None)]
    assert_rows(fisher_exact(cells, ["key"]), expected)


def test_fisher_exact_table_limit_is_inclusive(cells):
    tea_df = cells.filter("key = 'tea'")
    assert [
        fisher_exact(tea_df, ["key"], limit).first().status for limit in (4, 5)
    ] == ["too_large", "ok"]


def test_fisher_is_chosen_for_sparse_tables_where_feasible(cells):
    fisher_df = auto_contingency_test(cells, ["key"]).filter("method = 'fisher'")
    assert_rows(
        fisher_df.drop("method"),
        [(key, textbook.fisher(TABLES[key])[1]) for key in ("tea", "wide", "lopsided")],
    )


def test_survival_curves_and_landmarks(two_arms):
    curves_df = survival_curves(two_arms, ["arm"], "time", "died")
    expected_steps = [
        (1, 1, 5, 0.8),
        (1, 2, 4, 0.6),
        (1, 4, 2, 0.0),
        (2, 2, 5, 0.8),
        (2, 6, 3, 8 / 15),
        (2, 8, 1, 0.0),
    ]
    assert_rows(
        curves_df.filter("n_event > 0").select("arm", "time", "n_risk", "survival"),
        expected_steps,
    )
    assert_rows(
        curves_df.filter("arm = 1 AND time IN (1, 4)").select("std_error"),
        [(0.8 * 0.05**0.5,), (None,)],
    )
    landmarks_df = survival_landmarks(curves_df, ["arm"], "time", [0, 6])
    assert_rows(landmarks_df, [(1, 5, 4, 4, 1.0, None), (2, 5, 3, 8, 1.0, 8 / 15)])


def test_log_rank_matches_known_result(two_arms):
    assert_rows(
        log_rank(two_arms, ["key"], "arm", 3, "time", "died"),
        [("all", 10, 7, 3.643664, 1, 0.056283)],
        1e-5,
    )


def test_log_rank_handles_three_arms_and_degenerate_samples(spark, any_segments):
    samples = {
        "three arms": np.random.default_rng(6)
        .integers([-5, 0, 1], [120, 2, 4], (400, 3))
        .tolist(),
        "no deaths": [(1, 0, 1), (2, 0, 2)],
        "never at risk": [(1, 0, 1), (2, 1, 2), (3, 1, 2)],
        "all die at once": [(1, 1, 1), (1, 1, 2)],
    }
    data = [(key, *row) for key, rows in samples.items() for row in rows]
    df = literal_table(spark, data, "key string, time int, died int, arm int")
    result_df = log_rank(df, ["key"], "arm", 3, "time", "died")
    expected = [
        (key, *textbook.log_rank(*zip(*rows, strict=True)))
        for key, rows in samples.items()
    ]
    assert_rows(result_df.drop("n", "n_event"), expected)


def test_concordance_matches_pairwise_reference(spark, any_segments):
    rng = np.random.default_rng(8)
    time = np.where(rng.random(600) < 1 / 3, 10, rng.integers(0, 60, 600))
    score = np.where(rng.random(600) < 1 / 3, -5, rng.integers(0, 40, 600) - time)
    died = rng.integers(0, 2, 600)
    fold = (np.arange(600) < 12).astype(int)
    data = [
        ("all", *row) for row in np.column_stack([time, died, score, fold]).tolist()
    ]
    df = literal_table(
        spark, data, "key string, time int, died int, score int, fold int"
    )
    result = concordance(df, ["key"], "time", "died", "score", within=["fold"]).first()
    assert result.concordance == pytest.approx(
        textbook.concordance(time, died, score, fold), rel=1e-12
    )
