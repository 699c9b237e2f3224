"""Tests for refreshing the cohort from later deliveries. All patients and workbooks are synthetic."""

import datetime as dt

from cohortloom.plans.study.refresh import cohort_refresh
from cohortloom.sources.snapshots import Snapshots
from tests.support.compare import assert_rows
from tests.support.extracts import ELIGIBLE_DIAGNOSIS, day, write_extracts
from tests.support.workbooks import build_workbook


def excel_serial_date(offset):
    return (day(offset) - dt.datetime(1899, 12, 30)).days


def make_delivery(name, month, sheets):
    content = build_workbook(sheets) if sheets else b"not a workbook"
    return {
        "file_name": name,
        "delivered_on": dt.date(2025, month, 1),
        "kind": "clinical",
        "content": content,
    }


def test_refresh_reports_added_dropped_and_changed_patients(spark, tmp_path):
    header = ["mrn", "tumor_id", "first_treatment_dt", *ELIGIBLE_DIAGNOSIS]
    eligible = list(ELIGIBLE_DIAGNOSIS.values())
    earlier = {
        "Cancer Registry": [
            header,
            [2, 1, excel_serial_date(0), "LUNG", "OTHER"],
            [3, 1, excel_serial_date(5), *eligible],
        ],
        "PET_CT scans": [
            ["mrn", "service_dt", "charge_service_desc"],
            [4, excel_serial_date(-2), "PET"],
        ],
    }
    later = {
        "Cancer Registry": [
            header,
            [3, 1, excel_serial_date(1), *eligible],
            [3, 1, excel_serial_date(9), *eligible],
        ]
    }
    inputs = write_extracts(
        tmp_path / "inputs",
        registry=[
            ELIGIBLE_DIAGNOSIS
            | {"mrn": mrn, "tumor_id": 1, "first_treatment_dt": day(0)}
            for mrn in "1234"
        ],
        biobank=[{"mrn": mrn, "specimen_collection_dt": day(-3)} for mrn in "1234"],
        scans=[
            {"mrn": mrn, "service_dt": day(-1), "charge_service_desc": "PET"}
            for mrn in "123"
        ],
        imaging_types=[{"charge_service_desc": "PET", "ideal_cohort_pet_ct_only": 1}],
        workbooks=[
            make_delivery("a.xlsx", 2, later),
            make_delivery("b.xlsx", 1, earlier),
            make_delivery("c.xlsx", 1, None),
        ],
    )
    snapshots = Snapshots(spark, str(tmp_path / "output"))
    changes = cohort_refresh(spark, inputs, snapshots.folder)
    expected = [
        ("1", "same", day(0)),
        ("2", "dropped", day(0)),
        ("3", "changed", day(9)),
        ("4", "added", day(0)),
    ]
    assert_rows(changes.select("mrn", "change", "first_treatment_dt"), expected)
    assert_rows(
        snapshots.load("refreshed_petct_cohort").select("mrn"), [("1",), ("3",), ("4",)]
    )
    problems = snapshots.load("refresh_problems").groupBy("file_name", "status").count()
    assert_rows(
        problems,
        [
            ("a.xlsx", "missing_sheet", 4),
            ("b.xlsx", "missing_sheet", 3),
            ("c.xlsx", "unreadable", 5),
        ],
    )
