"""Tests for stratified summary tables built from any DataFrame with inferred variable types."""

import pytest

from cohortloom.functions.levels import with_column_metadata
from cohortloom.operators.stratified import TwoGroupComparison, Variables
from tests.support import textbook
from tests.support.compare import assert_rows


@pytest.fixture
def trial(spark):
    df = spark.range(13).selectExpr(
        "CASE WHEN id < 6 THEN 'control' WHEN id < 12 THEN 'treated' END AS arm",
        "id + 40 AS age",
        "if(id < 3, 'II', 'I') AS grade",
        "if(id > 6, 'Yes', 'No') AS responded",
        "id = 0 AS withdrew",
        "double(NULL) AS dose",
    )
    return with_column_metadata(
        df, {"arm": ["control", "treated"], "grade": ["I", "II", "III"]}
    )


def test_summary_and_test_method_match_variable_type(trial):
    summary_df = TwoGroupComparison(
        trial, "arm", Variables.infer(trial.drop("arm"), {"dose": "continuous"})
    ).table(["a", "b"])
    grade_p = textbook.fisher([(3, 6), (3, 0)])[1]
    response_p = textbook.fisher([(0, 5), (6, 1)])[1]
    assert summary_df.columns == [
        "variable",
        "level",
        "overall",
        "a",
        "b",
        "method",
        "p_value",
        "significant",
    ]
    assert_rows(
        summary_df,
        [
            (
                "age",
                "",
                "45.5 (42.5, 48.5)",
                "42.5 (41.0, 44.0)",
                "48.5 (47.0, 50.0)",
                "rank_sum",
                2 / 924,
                True,
            ),
            ("dose", "", *["NA (NA, NA)"] * 3, "rank_sum", None, None),
            ("grade", "I", "9 (75%)", "3 (50%)", "6 (100%)", "fisher", grade_p, False),
            ("grade", "II", "3 (25%)", "3 (50%)", "0 (0%)", "fisher", grade_p, False),
            ("grade", "III", *["0 (0%)"] * 3, "fisher", grade_p, False),
            (
                "responded",
                "Yes",
                "5 (42%)",
                "0 (0%)",
                "5 (83%)",
                "fisher",
                response_p,
                True,
            ),
            ("withdrew", "true", "1 (8%)", "1 (17%)", "0 (0%)", "fisher", 1.0, False),
        ],
    )


def test_empty_group_is_summarised_without_p_value(trial):
    summary_df = TwoGroupComparison(
        trial.filter("age = 40"), "arm", Variables(categorical=["grade"])
    ).table(["a", "b"])
    assert_rows(
        summary_df,
        [("grade", "II", "1 (100%)", "1 (100%)", "0 (NA%)", "chi_square", None, None)],
    )


def test_grouping_column_requires_two_levels(trial):
    with pytest.raises(ValueError, match="grade must have two levels"):
        TwoGroupComparison(trial, "grade", Variables(["age"]))
