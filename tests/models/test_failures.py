"""Tests for failure reporting in confidence limit searches and cross-validation fold models."""

from cohortloom.models import logistic, newton
from cohortloom.models.crossval import fit_by_fold, linear_scores
from cohortloom.models.design import Model
from tests.support.compare import assert_rows


def test_failed_confidence_limit_search_reports_unfinished(spark, monkeypatch):
    def search_with_single_pass(*args):
        monkeypatch.setattr(newton, "MAX_PASSES", 1)
        return newton.search_limit(*args)

    monkeypatch.setattr(logistic, "search_limit", search_with_single_pass)
    df = spark.range(60).selectExpr("int(id % 3 = 0) AS y", "id % 7 AS x")
    fitted = logistic.fit_logistic(df, [Model("y", ["x"])], intervals="profile")
    assert_rows(
        fitted.select("status", "beta", "conf_low"), [("unfinished", None, None)] * 2
    )


def test_fold_models_report_status_and_failed_models_yield_null_scores(spark):
    df = spark.range(60).selectExpr(
        "int(id % 2) AS fold", "int(id % 3 = 0) AS y", "id % 7 AS x"
    )
    df = df.selectExpr("*", "x AS twin", "y AS leak")
    models = fit_by_fold(
        df,
        logistic.fit_logistic,
        "y",
        {"sound": ["x", "twin"], "separated": ["leak"]},
        2,
    )
    statuses = (
        models.filter("variable IN ('twin', 'leak')")
        .select("variable", "status", "beta")
        .distinct()
    )
    assert_rows(statuses, [("twin", "aliased", 0.0), ("leak", "not_converged", None)])
    assert_rows(
        df.withColumns(linear_scores(models)).selectExpr(
            "count(sound)", "count(separated)"
        ),
        [(60, 0)],
    )
