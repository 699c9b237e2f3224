"""Tests for the protocol audit's published outputs. All patients are synthetic."""

import datetime as dt

import pytest

from cohortloom.plans.cleaning.analysis import (
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.study.protocol import CHECKS, protocol_audit
from cohortloom.sources.snapshots import MissingSnapshotError, Snapshots
from tests.support.compare import assert_rows
from tests.support.extracts import ELIGIBLE_DIAGNOSIS, day, write_extracts

DATE = dt.date(2025, 1, 31)


def test_publishes_failures_and_counts_alongside_audited_snapshot(spark, tmp_path):
    # Patient 1 is exactly on every boundary, 2 is just outside the date windows, and 3 is only in the manifest.
    blood_sample = {"tissue_type": "BLOOD", "sample_type": "mnc"}
    vitals = {"vitals_value_height": 70, "vitals_value_weight": 150}
    inputs = write_extracts(
        tmp_path / "inputs",
        manifest=[
            {"mrn": mrn, "study_id": "Lymphoma_1", "source_sample_id": "s"}
            for mrn in "123"
        ],
        samples_selected=[
            {"mrn": mrn, "tumor_id": 1, "sample_id_germline": "s"} for mrn in "12"
        ],
        registry=[
            ELIGIBLE_DIAGNOSIS
            | {"mrn": mrn, "tumor_id": 1, "first_treatment_dt": day(0.25)}
            for mrn in "12"
        ],
        biobank=[
            {"mrn": "1", "sample_id": "s", "specimen_collection_dt": day(7.25)},
            *[
                blood_sample
                | {"mrn": mrn, "sample_id": "s", "specimen_collection_dt": day(7.5)}
                for mrn in "122"
            ],
        ],
        body_comp=[{"slice_name": "1.3.8.2020"}, {"slice_name": "2.3.9.2020"}],
        ht_wt=[
            vitals | {"mrn": "1", "vitals_dtm": day(0.75)},
            vitals | {"mrn": "2", "vitals_dtm": day(1)},
        ],
        scans=[
            {"mrn": mrn, "service_dt": day(0.5), "charge_service_desc": "PET"}
            for mrn in "112"
        ],
        imaging_types=[{"charge_service_desc": "PET", "ideal_cohort_pet_ct_only": 1}]
        * 2,
    )
    snapshots = Snapshots(spark, tmp_path / "output", DATE)
    with pytest.raises(MissingSnapshotError):
        protocol_audit(spark, inputs, snapshots.folder, DATE)

    snapshots.save(
        "analysis_table", build_analysis_table(**read_analysis_inputs(spark, inputs))
    )
    for _ in range(2):
        audit = protocol_audit(spark, inputs, snapshots.folder, DATE).select(
            "mrn", "per_protocol", "scan_type"
        )
    assert_rows(
        audit, [("1", True, "petct"), ("2", False, "none"), ("3", False, "none")]
    )
    failures = [
        *[("2", check) for check in CHECKS[2:]],
        *[("3", check) for check in CHECKS],
    ]
    assert_rows(snapshots.load("protocol_failures").select("mrn", "check"), failures)
    assert dict(
        snapshots.load("protocol_counts").select("name", "n_rows").collect()
    ) == {
        **dict.fromkeys([*CHECKS, "per_protocol", "none"], 2),
        **dict.fromkeys(["eligible", "blood_sample", "petct"], 1),
        **dict.fromkeys(["contrast", "both"], 0),
    }
