"""Tests for Cox regression against known values and individually fitted reference models."""

import numpy as np
import pytest

from cohortloom.models import newton
from cohortloom.models.cox import fit_cox
from cohortloom.models.design import Model
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.skew import SEGMENT_ROWS_SETTING
from tests.support.compare import as_dicts, assert_rows
from tests.support.fits import ExpectedFit
from tests.support.settings import settings

LEVELS = {"group": ("a", "b", "c")}
SCHEMA = "time double, died int, x double, group string"


def random_rows(rng, count, crowded_share=0.0):
    x = rng.normal(50, 5, count)
    time = np.where(
        rng.random(count) < crowded_share,
        3,
        np.floor(rng.exponential(8 * np.exp((50 - x) / 8))) - 2,
    )
    groups = rng.choice(["a", "a", "b", "b", "c", None], count)
    return [
        (t, int(rng.random() < 0.7), value, group)
        for t, value, group in zip(time, x, groups, strict=True)
    ]


@pytest.fixture
def short_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def test_tied_events_use_efron_approximation(spark):
    exposed = [(1, 1), (2, 1), (3, 0), (4, 1), (4, 1)]
    unexposed = [(2, 1), (4, 0), (6, 1), (7, 0), (8, 1)]
    rows = (
        [(*row, 1) for row in exposed]
        + [(*row, 0) for row in unexposed]
        + [(None, 1, 1), (5, None, 1)]
    )
    df = literal_table(spark, rows, "time int, died int, x int")
    (result,) = fit_cox(df, "time", [Model("died", ["x"])]).collect()
    assert (result.n, result.n_event) == (10, 7)
    assert [result.beta, result.std_error, result.estimate] == pytest.approx(
        [1.968743, 1.144330, 7.161668], abs=1e-6
    )


def test_tied_times_can_span_segments_and_batches(spark, short_segments, short_batches):
    df = literal_table(
        spark, random_rows(np.random.default_rng(1), 400, crowded_share=0.4), SCHEMA
    )
    df = df.selectExpr("*", "if(time = 3 OR time > 9, x, NULL) AS sparse")
    models = [
        Model("died", terms, {"first": terms[0]})
        for terms in (["x", "group"], ["group"], ["sparse"])
    ]
    fitted = as_dicts(fit_cox(df, "time", models, LEVELS))
    for model in models:
        expected = ExpectedFit(as_dicts(df), "died", model.terms, LEVELS, "time")
        expected.check_all([row for row in fitted if row["first"] == model.terms[0]])


def test_small_samples_match_reference_fits_with_and_without_convergence(spark):
    rng = np.random.default_rng(5)
    samples = [random_rows(rng, size // 2) for size in range(2, 62)]
    stacked_df = literal_table(
        spark,
        [(n, *row) for n, rows in enumerate(samples) for row in rows],
        f"n int, {SCHEMA}",
    )
    df = stacked_df.selectExpr(
        "*", *[f"if(n = {n}, died, NULL) AS died{n}" for n in range(len(samples))]
    )
    models = [
        Model(f"died{n}", ["x", "group"], {"sample": n}) for n in range(len(samples))
    ]

    fitted = as_dicts(fit_cox(df, "time", models, LEVELS))
    all_rows = as_dicts(df)
    assert {row["status"] for row in fitted} == {
        "ok",
        "reference",
        "aliased",
        "not_converged",
    }
    for n, model in enumerate(models):
        expected = ExpectedFit(all_rows, model.event, model.terms, LEVELS, "time")
        expected.check_all([row for row in fitted if row["sample"] == n])


def test_zero_hazard_outlier_does_not_affect_fit(spark):
    base_rows = random_rows(np.random.default_rng(2), 300)
    baseline, with_outlier = (
        fit_cox(
            literal_table(spark, rows, SCHEMA), "time", [Model("died", ["x"])]
        ).select("beta", "std_error")
        for rows in (base_rows, [*base_rows, (5.0, 0, -1e9, "a")])
    )
    assert_rows(with_outlier, baseline, 1e-6)


def test_term_constant_in_every_risk_set_does_not_converge(spark):
    rows = [
        (1.0, 0, 9.0, "a"),
        (2.0, 1, 1.0, "a"),
        (3.0, 1, 1.0, "a"),
        (4.0, 0, 1.0, "a"),
    ]
    df = literal_table(spark, rows, SCHEMA).selectExpr("*", "0 AS never")
    fitted = fit_cox(df, "time", [Model("died", ["x"]), Model("never", ["x"])])
    assert_rows(fitted.select("status", "beta"), [("not_converged", None)] * 2)


@pytest.mark.parametrize("wild", [[20_000.0], [99_999.0, 50_000.0, 9_000.0]])
def test_outliers_in_earliest_events_do_not_overflow(spark, any_segments, wild):
    rows = [
        *random_rows(np.random.default_rng(3), 600),
        *[(i - 9.0, 1, x, "a") for i, x in enumerate(wild)],
    ]
    df = literal_table(spark, [*rows, (-20.0, 0, 50.0, "b")], SCHEMA)
    fitted = as_dicts(fit_cox(df, "time", [Model("died", ["x", "group"])], LEVELS))
    assert {row["status"] for row in fitted} == {"ok", "reference"} and fitted[0][
        "beta"
    ] * wild[0] > 1000
    ExpectedFit(as_dicts(df), "died", ["x", "group"], LEVELS, "time").check_all(fitted)


def test_monotone_likelihood_does_not_converge(spark):
    df = literal_table(
        spark, [(float(i), 1, -(i**2.0), "a") for i in range(60)], SCHEMA
    )
    assert_rows(
        fit_cox(df, "time", [Model("died", ["x"])]).select("status"),
        [("not_converged",)],
    )


def test_reports_unfinished_when_max_passes_is_reached(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    df = literal_table(spark, random_rows(np.random.default_rng(2), 300), SCHEMA)
    assert_rows(
        fit_cox(df, "time", [Model("died", ["x"])]).select("status", "beta"),
        [("unfinished", None)],
    )


@pytest.mark.parametrize("block_rows", ["100000", "20000"])
def test_large_tie_matches_direct_sum_in_single_or_multiple_segments(spark, block_rows):
    df = spark.range(80_000).selectExpr(
        "int(id >= 60000) AS time", "1 - time AS died", "id % (5 - 2 * time) AS x"
    )
    with settings(spark, {SEGMENT_ROWS_SETTING: block_rows}):
        (result,) = fit_cox(df, "time", [Model("died", ["x"])]).collect()

    x = np.concatenate([np.arange(60_000) % 5, np.arange(60_000, 80_000) % 3])
    powers = np.exp(result.beta * x) * x ** np.arange(3)[:, None]
    efron_fractions = np.arange(60_000) / 60_000
    s0, s1, s2 = (
        powers.sum(axis=1)[:, None]
        - efron_fractions * powers[:, :60_000].sum(axis=1)[:, None]
    )
    assert (s1 / s0).sum() == pytest.approx(x[:60_000].sum(), rel=1e-11)
    assert result.std_error == pytest.approx(
        (s2 / s0 - (s1 / s0) ** 2).sum() ** -0.5, rel=1e-8
    )
    assert result.deviance == pytest.approx(
        2 * (np.log(s0).sum() - result.beta * x[:60_000].sum()), rel=1e-11
    )
