"""Tests for ingesting sample request CSV files. All files and malformed records are synthetic."""

import os
from pathlib import Path

import pytest

from cohortloom.plans.ingest import requests
from cohortloom.plans.ingest.loads import QUARANTINE_TABLE, REPORT_TABLE, read_landed
from cohortloom.plans.ingest.requests import REQUESTS_TABLE, land_requests
from tests.support.compare import assert_rows, run_named_statement
from tests.support.extracts import RELEASE_DATES, day, write_extracts
from tests.support.faults import stopping_at, get_file_mtimes

HEADER = "mrn,tumor_id,note,collection_dt_germline,sample_type_germline,sample_family_id_germline,sample_id_germline"
FILES = {
    "site 1/100% mixed.csv": f'{HEADER}\r\n1,1,"two\nlines",,,,\r\n2,one,"a, b",,,,\r\n\r\n3,1\r\n',
    "misspelt.csv": HEADER.replace("mrn", "MRN") + "\n4,2,,,,,\n",
    "semicolons.csv": "mrn;tumor_id\n5;1\n",
    "header.csv": HEADER,
    "blank.csv": "\r\n\n",
    "empty.csv": "",
}
EXPECTED_REPORT = [
    ("site 1/100% mixed.csv", "loaded", 3, 2, []),
    ("misspelt.csv", "loaded", 1, 0, ["mrn"]),
    ("semicolons.csv", "unrecognised", 1, 1, sorted(HEADER.split(","))),
    ("header.csv", "loaded", 0, 0, []),
    ("blank.csv", "empty", 0, 0, []),
    ("empty.csv", "empty", 0, 0, []),
]
LATE_FILES = {"late.csv": f"{HEADER}\n6,1,,,,,\n"}


def deliver_loose(inbox, contents):
    for name, content in contents.items():
        path = Path(inbox, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(
            path, (day(0).timestamp(), day(-9 if name in LATE_FILES else 0).timestamp())
        )
    return str(inbox)


def deliver_gathered(inbox, contents):
    dates = {name: RELEASE_DATES[0 if name in LATE_FILES else 1] for name in contents}
    rows = [
        {"file_name": name, "delivered_on": dates[name], "content": text}
        for name, text in contents.items()
    ]
    return write_extracts(inbox, request_files=rows)


@pytest.mark.parametrize("deliver", [deliver_loose, deliver_gathered])
def test_ingests_exactly_once_with_reruns_failure_and_backdated_file(
    spark, tmp_path, deliver
):
    inbox = tmp_path / "in box"
    output = tmp_path / "output"
    landing_dir = f"{output}/landed_requests"
    assert_rows(
        land_requests(spark, deliver(inbox, FILES), str(output)), EXPECTED_REPORT
    )

    with stopping_at(REPORT_TABLE):
        land_requests(spark, deliver(inbox, FILES | LATE_FILES), str(output))
    assert read_landed(spark, landing_dir, REQUESTS_TABLE).count() == 2

    land_requests(spark, str(inbox), str(output))
    mtimes_before = get_file_mtimes(output)
    assert_rows(
        land_requests(spark, str(inbox), str(output)),
        [*EXPECTED_REPORT, ("late.csv", "loaded", 1, 0, [])],
    )
    assert get_file_mtimes(output) == mtimes_before
    assert_rows(
        read_landed(spark, landing_dir, REQUESTS_TABLE).select(
            "mrn", "tumor_id", "note"
        ),
        [("1", 1, "two\nlines"), (None, 2, None), ("6", 1, None)],
    )
    quarantined_df = read_landed(spark, landing_dir, QUARANTINE_TABLE).select(
        "record_no", "record"
    )
    assert_rows(quarantined_df, [(2, '2,one,"a, b",,,,'), (3, "3,1"), (1, "5;1")])


def test_file_arriving_during_load_is_deferred_to_next_load(
    spark, tmp_path, monkeypatch
):
    inbox = deliver_loose(tmp_path / "inbox", LATE_FILES)
    original_split = requests.split_requests

    def deliver_then_split(*args, **kwargs):
        deliver_loose(inbox, FILES)
        return original_split(*args, **kwargs)

    monkeypatch.setattr(requests, "split_requests", deliver_then_split)
    assert_rows(
        land_requests(spark, inbox, str(tmp_path)).select("file_name"), [("late.csv",)]
    )
    assert_rows(
        read_landed(spark, f"{tmp_path}/landed_requests", REQUESTS_TABLE).select("mrn"),
        [("6",)],
    )


def test_sql_statement_reports_same_load_errors(tmp_path):
    assert_rows(
        run_named_statement("land_requests", deliver_gathered(tmp_path, FILES)),
        EXPECTED_REPORT,
    )
