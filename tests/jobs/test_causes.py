"""Tests for cause-of-death grouping, and for cause-specific hazard models against reference fits."""

import pytest

from cohortloom.operators.reshape import literal_table
from cohortloom.plans.survival.causes import cause_specific_hazards, mortality_by_cause
from tests.support.compare import as_dicts, assert_rows, run_named_statement
from tests.support.fits import ExpectedFit

TERMS = ["age_at_diagnosis_num", "sex", "ch_status", "bmi"]
LEVELS = {"sex": ["Female", "Male"], "ch_status": ["No CH", "CH"]}
CAUSE_LABELS = {
    "THIS CANCER": "This cancer",
    "ANOTHER CANCER": "Another cancer",
    "HEART OR VESSELS": "Cardiovascular",
    "INFECTION": "Infection",
}
OTHER = "Other or unknown"


def test_assigns_one_cause_per_death_and_none_to_survivors(spark):
    deaths = [
        (1.0, 1, text)
        for text in (
            "THIS CANCER",
            " this cancer ",
            "Infection",
            "NOT STATED",
            "",
            None,
        )
    ]
    rows = [
        (*row, None, "CH") for row in [*deaths, *[(1.0, 0, "HEART OR VESSELS")] * 4]
    ]
    schema = "os_months double, os_event int, cause_of_death_desc string, bmi_cat string, ch_status string"
    actual = mortality_by_cause(literal_table(spark, rows, schema)).select(
        "level", "cause", "incidence"
    )
    incidences = {
        "This cancer": 0.2,
        "Another cancer": 0.0,
        "Cardiovascular": 0.0,
        "Infection": 0.1,
        OTHER: 0.3,
    }
    assert_rows(actual, [("CH", *entry) for entry in incidences.items()])


def test_cause_specific_hazards_match_cox_fits_censoring_other_causes(
    spark, medium_dir
):
    features = as_dicts(run_named_statement("feature_table", medium_dir))
    causes = [
        CAUSE_LABELS.get((row["cause_of_death_desc"] or "").strip(" ").upper(), OTHER)
        for row in features
    ]
    fitted = as_dicts(cause_specific_hazards(spark, medium_dir))
    assert {row["status"] for row in fitted} == {"ok", "reference"}
    for cause in [*CAUSE_LABELS.values(), OTHER]:
        pairs = zip(features, causes, strict=True)
        rows = [
            row | {"died": row["os_event"] and int(row_cause == cause)}
            for row, row_cause in pairs
        ]
        expected = ExpectedFit(rows, "died", TERMS, LEVELS, "os_months")
        expected.check_all([row for row in fitted if row["cause"] == cause])


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_cause_without_deaths_has_no_estimates(spark, request, folder):
    fitted = cause_specific_hazards(spark, request.getfixturevalue(folder))
    rows = as_dicts(fitted.filter("cause = 'Infection'"))
    assert len(rows) == 6 and {(row["n_event"], row["p_value"]) for row in rows} == {
        (0, None)
    }
