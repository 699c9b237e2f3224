"""Tests for tracking patients from selection to analysis. All patients and request files are synthetic."""

import datetime as dt

import pytest

from cohortloom.plans.study.worklist import sample_worklist
from cohortloom.sources.csv_files import read_csv_copy
from cohortloom.sources.schemas import data_columns
from cohortloom.sources.snapshots import Snapshots
from tests.support.compare import as_dicts, assert_rows
from tests.support.extracts import (
    ELIGIBLE_DIAGNOSIS,
    RELEASE_DATES,
    day,
    write_extracts,
)
from tests.support.faults import get_file_mtimes

FIRST_RUN = dt.date(2025, 1, 31)
SECOND_RUN = dt.date(2025, 2, 28)
REQUEST_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in data_columns("samples_selected").items()
)
STEPS = {
    "1": "request",
    "2": "request",
    "3": "ship",
    "4": "ship",
    "5": "sequence",
    "6": "measure",
    "7": "done",
}


@pytest.fixture
def rows():
    """Return input rows by table.

    Patient 2 has only a malformed request and another study's shipment. Patient 5 was sequenced only in an old release.
    """
    scans = [
        (mrn, modality)
        for mrn in STEPS
        for modality in ("CT", "PET")
        if (mrn, modality) != ("1", "PET")
    ]
    shipments = {"2": "Other_1", **dict.fromkeys("567", "Lymphoma_1")}
    return {
        "registry": [
            ELIGIBLE_DIAGNOSIS
            | {"mrn": mrn, "tumor_id": 1, "first_treatment_dt": day(0)}
            for mrn in STEPS
        ],
        "biobank": [
            {"mrn": mrn, "specimen_collection_dt": day(-3), "sample_id": f"s,{mrn}"}
            for mrn in STEPS
        ],
        "scans": [
            {"mrn": mrn, "service_dt": day(-1), "charge_service_desc": modality}
            for mrn, modality in scans
        ],
        "imaging_types": [
            {"charge_service_desc": "PET", "ideal_cohort_pet_ct_only": 1},
            {"charge_service_desc": "CT", "ideal_cohort_c_ts_post_contrast_only": 1},
        ],
        "samples_selected": [{"mrn": "3"}, {"mrn": "01"}, {"mrn": None}],
        "request_files": [
            {
                "file_name": "a.csv",
                "delivered_on": FIRST_RUN,
                "content": "mrn,tumor_id\n2,one\n4,1\n",
            }
        ],
        "manifest": [
            {"mrn": mrn, "study_id": study, "source_sample_id": mrn}
            for mrn, study in shipments.items()
        ],
        "ch_calls": [
            {"source_sample_id": mrn, "release_date": RELEASE_DATES[mrn != "5"]}
            for mrn in "567"
        ],
        "body_comp": [{"slice_name": "7.1.2.2020"}, {"slice_name": "1.x"}],
    }


def test_assigns_next_steps_and_rerun_overwrites_only_its_run_date(
    spark, tmp_path, rows
):
    output = tmp_path / "output"
    first_df = sample_worklist(
        spark, write_extracts(tmp_path / "first", **rows), output, FIRST_RUN
    )
    expected = [
        (mrn, "contrast" if mrn == "1" else "petct", step)
        for mrn, step in STEPS.items()
    ]
    assert_rows(first_df.select("mrn", "cohort", "next_step"), expected)
    requests_df = read_csv_copy(
        spark, f"{output}/csv/sample_requests_20250131", REQUEST_SCHEMA
    )
    assert_rows(
        requests_df, [(mrn, 1, day(-3), None, None, f"s,{mrn}") for mrn in "12"]
    )
    assert ',NA,NA,"s,1"' in "".join(
        path.read_text() for path in output.glob("csv/*/*.csv")
    )
    first_run_mtimes = get_file_mtimes(output)

    dup_rows = rows | {
        table: rows[table] * 3
        for table in ("samples_selected", "manifest", "ch_calls", "body_comp")
    }
    assert_rows(
        sample_worklist(
            spark, write_extracts(tmp_path / "repeated", **dup_rows), output, SECOND_RUN
        ),
        first_df,
    )

    rows_with_requests = rows | {
        "samples_selected": rows["samples_selected"] + as_dicts(requests_df)
    }
    sample_worklist(
        spark,
        write_extracts(tmp_path / "requested", **rows_with_requests),
        output,
        SECOND_RUN,
    )
    snapshot_df = Snapshots(spark, output, SECOND_RUN).load("sample_worklist")
    assert dict(snapshot_df.select("mrn", "next_step").collect()) == STEPS | {
        "1": "ship",
        "2": "ship",
    }
    assert read_csv_copy(
        spark, f"{output}/csv/sample_requests_20250228", REQUEST_SCHEMA
    ).isEmpty()
    assert first_run_mtimes.items() <= get_file_mtimes(output).items()
