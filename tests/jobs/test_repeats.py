"""Tests for join fan-out counts and model fits on deduplicated patients. The patients built here are synthetic."""

import math

import pytest

from cohortloom.plans.cleaning.analysis import (
    ROW_KEY,
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.cleaning.repeats import analysis_fan_out
from cohortloom.plans.codebook import LEVELS, MODEL_LEVELS
from cohortloom.plans.survival.grid import ADJUSTED_MODELS
from cohortloom.plans.survival.sensitivity import repeat_sensitivity
from tests.support.compare import as_dicts, assert_rows, run_named_statement
from tests.support.extracts import RELEASE_DATES, write_extracts
from tests.support.fits import ExpectedFit

JOINED_TABLES = ("manifest", "samples_selected", "registry", "vital_status")


def row(mrn):
    return {
        "mrn": mrn,
        "study_id": "Lymphoma_1",
        "tumor_id": 1,
        "source_sample_id": mrn,
        "sample_id_germline": mrn,
    }


def test_fan_out_counts_match_analysis_table(spark, awkward_dir):
    analysis = build_analysis_table(**read_analysis_inputs(spark, awkward_dir))
    assert_rows(
        analysis_fan_out(spark, awkward_dir).select("mrn", "n_rows"),
        analysis.groupBy("mrn").count(),
    )


def test_reports_extract_with_largest_fan_out(spark, tmp_path):
    copies = {
        "once": (1, 1, 1, 1),
        "unmatched": (1, 0, 5, 0),
        "unshipped": (0, 2, 2, 2),
        "tied": (1, 2, 2, 1),
        "stale": (2, 1, 1, 3),
        "two statuses": (1, 1, 1, 1),
        None: (2, 3, 3, 3),
    }
    tables = {
        name: [row(mrn) for mrn in copies for _ in range(copies[mrn][i])]
        for i, name in enumerate(JOINED_TABLES)
    }
    calls = [
        row("two statuses") | {"release_date": RELEASE_DATES[0], "ch_status": status}
        for status in ("CH", "CH", "No CH")
    ]
    assert_rows(
        analysis_fan_out(spark, write_extracts(tmp_path, **tables, ch_calls=calls)),
        [
            ("once", 1, 1, 1, 1, 1, None),
            ("unmatched", 1, 1, 1, 1, 1, None),
            ("tied", 1, 1, 2, 4, 4, "samples_selected"),
            ("stale", 2, 2, 2, 2, 6, "vital_status"),
            ("two statuses", 1, 2, 2, 2, 2, "ch_calls"),
            (None, 2, 2, 2, 2, 2, "manifest"),
        ],
    )


@pytest.mark.parametrize(
    ("copies", "n_rows"),
    [(20_000, 20_000**4), (60_000, None)],
    ids=["exact", "beyond 64 bits"],
)
def test_counts_fan_out_too_large_to_materialize(spark, tmp_path, copies, n_rows):
    folder = write_extracts(
        tmp_path, **dict.fromkeys(JOINED_TABLES, [row("7")] * copies)
    )
    assert_rows(
        analysis_fan_out(spark, folder),
        [("7", copies, copies, copies**2, copies**3, n_rows, "manifest")],
    )


def test_models_on_deduplicated_patients_match_reference_fits(spark, medium_dir):
    def dedup_sort_key(feature):
        follow_up = [
            math.inf if feature[name] is None else -feature[name]
            for name in ("os_months", "os_event")
        ]
        row_ids = [
            math.inf if feature[name] is None else feature[name] for name in ROW_KEY
        ]
        return follow_up, ["CH", "No CH", None].index(feature["ch_status"]), row_ids

    features = as_dicts(run_named_statement("feature_table", medium_dir))
    patients = {
        feature["mrn"]: feature
        for feature in sorted(features, key=dedup_sort_key, reverse=True)
    }.values()
    results = as_dicts(repeat_sensitivity(spark, medium_dir))
    assert any(result["n"] < result["all_rows_n"] for result in results)
    for name, model in ADJUSTED_MODELS.items():
        dedup_fit = ExpectedFit(
            patients, "os_event", model.terms, LEVELS | MODEL_LEVELS, "os_months"
        )
        all_rows_fit = ExpectedFit(
            features, "os_event", model.terms, LEVELS | MODEL_LEVELS, "os_months"
        )
        terms = {
            (result["variable"], result["level"]): result
            for result in results
            if result["model"] == name
        }
        assert terms.keys() == {
            term for term, status in dedup_fit.status.items() if status != "reference"
        }
        for term, result in terms.items():
            dedup_fit.check(result)
            all_rows_stats = {
                stat: result[f"all_rows_{stat}"] for stat in ("estimate", "p_value")
            }
            all_rows_fit.check(
                {"variable": result["variable"], "level": result["level"]}
                | all_rows_stats
            )
            assert (result["n"], result["n_event"], result["all_rows_n"]) == (
                *dedup_fit.counts[term],
                all_rows_fit.counts[term][0],
            )
