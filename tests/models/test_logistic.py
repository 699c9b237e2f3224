"""Tests for logistic regression against known values and individually fitted reference models."""

import numpy as np
import pytest

from cohortloom.models import passes
from cohortloom.models.design import Model, select_complete_cases
from cohortloom.models.logistic import fit_logistic
from cohortloom.models.tidy import count_levels
from cohortloom.operators.reshape import literal_table
from tests.support.compare import as_dicts, assert_rows
from tests.support.fits import ExpectedFit

LEVELS = {"group": ("a", "b", "c")}
SCHEMA = "y int, x double, z double, group string"


def index_by_term(fitted):
    return {(row["variable"], row["level"]): row for row in as_dicts(fitted)}


def random_rows(rng, count):
    x = rng.normal(60, 10, count)
    z = rng.exponential(1, count)
    y = rng.random(count) < 1 / (1 + np.exp(-(x - 60) / 8 + z))
    groups = rng.choice(["a", "a", "b", "b", "c", "unlisted", None], count)
    return [
        (int(a), b, None if c > 3 else c, d)
        for a, b, c, d in zip(y, x, z, groups, strict=True)
    ]


def test_two_by_two_table_matches_known_values(spark):
    df = literal_table(
        spark,
        [(1, 1)] * 12 + [(0, 1)] * 8 + [(1, 0)] * 5 + [(0, 0)] * 15,
        "y int, x int",
    )
    wald = index_by_term(fit_logistic(df, [Model("y", ["x"])]))
    profile = index_by_term(fit_logistic(df, [Model("y", ["x"])], intervals="profile"))[
        "x", ""
    ]
    slope = [
        wald["x", ""][name]
        for name in (
            "estimate",
            "std_error",
            "p_value",
            "deviance",
            "conf_low",
            "conf_high",
        )
    ]
    assert wald["(Intercept)", ""]["beta"] == pytest.approx(-1.098612, abs=1e-6)
    assert slope == pytest.approx(
        [4.5, 0.689202, 0.029084, 49.413872, 1.165634, 17.372515], abs=1e-6
    )
    assert [profile["conf_low"], profile["conf_high"]] == pytest.approx(
        [1.219528, 18.755387], abs=2e-6
    )


def test_small_samples_match_reference_fits_with_and_without_separation(spark):
    rng = np.random.default_rng(7)
    samples = [random_rows(rng, size) for size in range(4, 64)]
    stacked_df = literal_table(
        spark,
        [(n, *row) for n, rows in enumerate(samples) for row in rows],
        f"n int, {SCHEMA}",
    )
    df = stacked_df.selectExpr(
        "*", *[f"if(n = {n}, y, NULL) AS y{n}" for n in range(len(samples))]
    )
    models = [
        Model(f"y{n}", ["x", "group", "z", "x"], {"sample": n})
        for n in range(len(samples))
    ]

    fitted = as_dicts(fit_logistic(df.coalesce(1), models, LEVELS, intervals="profile"))
    all_rows = as_dicts(df)
    assert {row["status"] for row in fitted} == {
        "ok",
        "reference",
        "aliased",
        "not_converged",
    }
    for n, model in enumerate(models):
        expected = ExpectedFit(all_rows, model.event, model.terms, LEVELS)
        expected.check_all([row for row in fitted if row["sample"] == n], profile=True)


def test_fit_is_independent_of_partitioning_and_aggregation_strategy(
    spark, monkeypatch
):
    df = literal_table(spark, random_rows(np.random.default_rng(1), 500), SCHEMA)
    models = [Model("y", ["x", "z", "group"])]
    baseline = fit_logistic(df.coalesce(1), models, LEVELS)
    monkeypatch.setattr(passes, "DIRECT_COLLECT_PARTITIONS", 2)
    assert_rows(fit_logistic(df.repartition(5, "group"), models, LEVELS), baseline)


def test_p_value_is_invariant_to_term_scale_and_shift(spark):
    df = literal_table(spark, random_rows(np.random.default_rng(2), 300), SCHEMA)
    df = df.selectExpr("*", "x * 1e-9 AS tiny", "x * 1e6 + 1e12 AS huge")
    fitted = index_by_term(
        fit_logistic(df, [Model("y", [term]) for term in ("x", "tiny", "huge")])
    )
    assert [fitted[term, ""]["p_value"] for term in ("tiny", "huge")] == pytest.approx(
        [fitted["x", ""]["p_value"]] * 2
    )


def test_perfectly_fitted_outlier_is_not_treated_as_separation(spark):
    base_rows = random_rows(np.random.default_rng(2), 300)
    baseline, with_outlier = (
        fit_logistic(
            literal_table(spark, rows, SCHEMA), [Model("y", ["x"])], intervals="profile"
        )
        for rows in (base_rows, [*base_rows, (1, 1e9, 0.0, "a")])
    )
    columns = ("variable", "beta", "std_error", "conf_low", "conf_high", "status")
    assert_rows(with_outlier.select(*columns), baseline.select(*columns), 1e-6)


def test_collinear_and_constant_columns_are_aliased_in_term_order(spark):
    df = literal_table(spark, random_rows(np.random.default_rng(3), 200), SCHEMA)
    df = df.selectExpr(
        "*", "0.1 * x - z / 3 AS mix", "(x + 0.3D) - x AS almost_constant"
    )
    fitted = index_by_term(
        fit_logistic(df, [Model("y", ["mix", "almost_constant", "x", "z"])])
    )
    assert [row["status"] for row in fitted.values()] == [
        "ok",
        "ok",
        "aliased",
        "ok",
        "aliased",
    ]


def test_models_without_rows_or_events_do_not_affect_other_models(spark):
    df = literal_table(spark, random_rows(np.random.default_rng(4), 100), SCHEMA)
    df = df.selectExpr("*", "int(NULL) AS unknown", "0 AS never")
    models = [
        Model(event, ["x"], {"event": event}) for event in ("unknown", "never", "y")
    ]
    statuses = fit_logistic(df, models).select("event", "status").distinct()
    assert_rows(
        statuses, [("unknown", "aliased"), ("never", "not_converged"), ("y", "ok")]
    )


def test_complete_cases_match_level_counts(spark):
    rows = [
        (1, 1, 0, "a"),
        (0, 2, None, "b"),
        (1, float("nan"), 0, "b"),
        (1, 4, 0, "x"),
        (2, 5, 0, "a"),
    ]
    df = literal_table(spark, rows, SCHEMA)
    model = Model("y", ["x", "group"])
    assert_rows(
        select_complete_cases(df, model, LEVELS), [(1, 1.0, 0, 0), (0, 2.0, 1, 0)]
    )
    assert_rows(
        count_levels(df, [model], LEVELS),
        [
            ("x", "", 2, 1, 3, False),
            ("group", "a", 1, 1, 3, True),
            ("group", "b", 1, 0, 3, True),
            ("group", "c", 0, 0, 3, True),
        ],
    )


def test_rejects_string_terms_without_levels_and_non_binary_events(spark):
    df = literal_table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="needs at least two levels"):
        fit_logistic(df, [Model("y", ["group"])])
    with pytest.raises(ValueError, match="more than two levels"):
        fit_logistic(df, [Model("group", ["x"])], LEVELS)
