"""Tests for the proportional hazards check against an extended Cox model computed event by event."""

import numpy as np
import pytest

from cohortloom.models.design import Model
from cohortloom.models.proportionality import check_proportional_hazards
from cohortloom.operators.reshape import literal_table
from tests.models.test_cox import LEVELS, SCHEMA, random_rows
from tests.support.compare import as_dicts, assert_rows
from tests.support.fits import ExpectedFit


def score_statistic(x, time, died, beta, tested_columns):
    score, information, survival = 0, 0, 1
    for event_time in np.unique(time[died]):
        at_risk = time >= event_time
        has_event = died & (time == event_time)
        extended = np.hstack([x, x[:, tested_columns] * (1 - survival)])
        score = score + extended[has_event].sum(axis=0)
        for tie_index in range(has_event.sum()):
            weights = np.exp(x @ beta) * (
                at_risk - has_event * tie_index / has_event.sum()
            )
            score = score - np.average(extended, axis=0, weights=weights)
            information = information + np.cov(extended.T, aweights=weights, bias=True)
        survival *= 1 - has_event.sum() / at_risk.sum()
    return score @ np.linalg.solve(information, score)


def test_statistics_match_extended_cox_model(spark, any_segments):
    rows = [
        *random_rows(np.random.default_rng(4), 300, crowded_share=0.4),
        *[(900.0, 1, 50.0, "a")] * 2,
    ]
    df = literal_table(spark, rows, SCHEMA)
    fit = ExpectedFit(as_dicts(df), "died", ["x", "group"], LEVELS, "time")
    time = np.array([row[0] for row in rows if row[3]])
    results = check_proportional_hazards(
        df, "time", [Model("died", ["x", "group"])], LEVELS
    ).collect()
    assert [(row.variable, row.df) for row in results] == [
        ("x", 1),
        ("group", 2),
        ("GLOBAL", 3),
    ]
    expected = [
        score_statistic(fit.x, time, fit.y == 1, fit.beta, columns)
        for columns in ([0], [1, 2], [0, 1, 2])
    ]
    assert [row.statistic for row in results] == pytest.approx(expected, rel=1e-7)


def test_reports_status_for_untestable_terms(spark):
    df = spark.range(40).selectExpr(
        "id DIV 10 AS time", "int(id < 7) AS at_once", "0 AS never", "id % 3 AS x"
    )
    df = df.selectExpr("*", "1 AS one")
    models = [
        Model(event, ["x", "one"], {"model": event}) for event in ("at_once", "never")
    ]
    results = check_proportional_hazards(df, "time", models).filter(
        "variable != 'GLOBAL' AND statistic IS NULL"
    )
    expected = [
        ("at_once", 1, "degenerate"),
        ("never", 1, "not_converged"),
        ("at_once", 0, "aliased"),
    ]
    assert_rows(
        results.select("model", "df", "status"), [*expected, ("never", 0, "aliased")]
    )
