"""Tests for quantiles, ntiles, histograms, box plots and variable type inference."""

import math

import numpy as np
import pytest

from cohortloom.operators.quantiles import quantiles, scale_by_sd, with_ntiles
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.summaries import (
    box_plot,
    classify_variables,
    describe_continuous,
    histogram,
)
from tests.support.compare import assert_rows


def long_table(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return literal_table(spark, rows, "key string, value double")


@pytest.mark.parametrize(
    ("method", "numpy_method"),
    [("averaged", "averaged_inverted_cdf"), ("interpolated", "linear")],
)
def test_quantiles_match_numpy(spark, any_segments, method, numpy_method):
    rng = np.random.default_rng(2)
    groups = {
        f"n{size}": rng.normal(size=size) for size in (1, 2, 3, 4, 5, 8, 400, 401)
    }
    groups["tied"] = np.where(rng.random(600) < 0.4, 0.0, rng.integers(-90, 90, 600))
    probabilities = {"low": 0, "p25": 0.25, "median": 0.5, "p75": 0.75, "high": 1}
    expected = [
        (
            key,
            *np.quantile(
                values, list(probabilities.values()), method=numpy_method
            ).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_rows(
        quantiles(long_table(spark, groups), ["key"], "value", probabilities, method),
        expected,
    )


def test_describe_continuous_includes_all_null_groups(spark):
    summary_df = describe_continuous(
        long_table(spark, {"a": [1, 2, 3, 4, None], None: [7], "c": [None]}), ["key"]
    )
    expected_a = ("a", 4, 1, 1.0, 1.5, 2.5, 3.5, 4.0, math.sqrt(5 / 3))
    assert_rows(
        summary_df,
        [expected_a, (None, 1, 0, *[7.0] * 5, None), ("c", 0, 1, *[None] * 6)],
    )


def test_frequency_weighted_summary_matches_row_level_summary(spark, any_segments):
    values = 1e9 + np.random.default_rng(9).integers(0, 90, 500)
    df = long_table(spark, {"many": [*values, None, None], "one": [3], "none": [None]})
    counts_df = df.groupBy("key", "value").count()
    assert_rows(
        describe_continuous(counts_df, ["key"], copies="count"),
        describe_continuous(df, ["key"]),
        1e-8,
    )


def test_ntiles_are_balanced_with_larger_buckets_first_and_split_ties(
    spark, any_segments
):
    sizes = (0, 1, 2, 4, 5, 201)
    ids = [*range(200), None]
    data = [
        (rid, *[float(i > size * 0.9) if i < size else None for size in sizes])
        for i, rid in enumerate(ids)
    ]
    features = [f"n{size}" for size in sizes]
    df = literal_table(
        spark, data, "rid int, " + ", ".join(f"{name} double" for name in features)
    )
    result = (
        with_ntiles(df.repartition(3), features, ["rid"])
        .orderBy(df.rid.asc_nulls_last())
        .toArrow()
    )
    for size in sizes:
        tertiles = zip(
            ("Low", "Medium", "High"), np.array_split(np.arange(size), 3), strict=True
        )
        expected = [level for level, members in tertiles for _ in members] + [None] * (
            len(ids) - size
        )
        assert result[f"n{size}_tertcat"].to_pylist() == expected


def test_scaling_does_not_centre_and_requires_two_distinct_values(spark):
    df = literal_table(
        spark,
        [(2.0, 0.1), (4.0, 0.1), (6.0, 0.1), (None, None)],
        "x double, flat double",
    )
    scaled_df = scale_by_sd(df, ["x", "flat"]).select("x_sdhr", "flat_sdhr")
    assert_rows(scaled_df, [(1.0, None), (2.0, None), (3.0, None), (None, None)])


def test_histogram_bins(spark):
    groups = {
        "edge": [-1, 0, 19, 20, 40],
        "gap": [5, 65],
        "single": [20, 20],
        "jump": [0, 60],
        "none": [None],
    }
    df = long_table(spark, groups).selectExpr("*", "20 AS width")
    bins_by_key = {
        "edge": (-20, [1, 2, 2]),
        "gap": (0, [1, 0, 0, 1]),
        "single": (20, [2]),
        "jump": (0, [1, 0, 1]),
    }
    expected = [
        (key, start + 20 * i, start + 20 * (i + 1), n)
        for key, (start, counts) in bins_by_key.items()
        for i, n in enumerate(counts)
    ]
    assert_rows(histogram(df, ["key"]), expected)
    assert histogram(df.filter("key = 'edge'"), ["key"], close_last=False).count() == 4


def test_histogram_includes_empty_bins_up_to_extreme_outlier(spark):
    bins_df = histogram(
        long_table(spark, {"far": [0.5, 25_000.5]}).selectExpr("*", "1 AS width"),
        ["key"],
    )
    assert_rows(
        bins_df.selectExpr("count(DISTINCT bin_start)", "count(*)", "sum(n)"),
        [(25_001, 25_001, 2)],
    )


def test_box_plot_treats_value_at_tukey_fence_as_whisker_not_outlier(spark):
    plot = box_plot(
        long_table(
            spark, {"a": [-9, -9, 2, 2, 3, 4, 4, 7, 7.1, None], "b": [1, 2, 3, 4]}
        ),
        ["key"],
    )
    assert_rows(
        plot.boxes,
        [("a", 9, 2.0, 2.0, 3.0, 4.0, 7.0, 3), ("b", 4, 1.0, 1.75, 2.5, 3.25, 4.0, 0)],
    )
    assert_rows(plot.outliers, [("a", -9.0), ("a", -9.0), ("a", 7.1)])


def test_variables_are_classified_by_type_and_values(spark):
    df = spark.range(10).selectExpr(
        "id + 9007199254740992 AS ten",
        "if(id = 0, double('nan'), id) AS nine",
        "id % 2 AS bit",
        "id % 2 + 1 AS pair",
        "true AS flag",
        "if(id < 5, 'YES', 'no') AS answer",
        "if(id < 5, 'YES', 'yes') AS shouted",
        "double(NULL) AS forced",
    )
    assert_rows(
        classify_variables(df, {"forced": "continuous"}),
        [
            ("ten", 10, 0, "continuous"),
            ("nine", 9, 1, "categorical"),
            ("bit", 2, 0, "dichotomous"),
            ("pair", 2, 0, "categorical"),
            ("flag", 1, 0, "dichotomous"),
            ("answer", 2, 0, "dichotomous"),
            ("shouted", 2, 0, "categorical"),
            ("forced", 0, 10, "continuous"),
        ],
    )
