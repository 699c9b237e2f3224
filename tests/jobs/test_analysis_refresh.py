"""Tests for refreshing the analysis with new deliveries, validated against manually merged extracts."""

import datetime as dt
from collections import defaultdict

from cohortloom.plans.cleaning.analysis import ANALYSIS_INPUTS
from cohortloom.plans.ingest.csv_jobs import REQUEST_COLUMNS
from cohortloom.plans.ingest.follow_up import follow_up_upsert
from cohortloom.plans.ingest.workbooks import WORKBOOK_KINDS, read_target
from cohortloom.plans.study.update import COMPARED_COLUMNS, analysis_refresh
from cohortloom.sources.deliveries import read_requests, read_workbooks
from cohortloom.sources.snapshots import Snapshots
from tests.support.compare import as_dicts, assert_rows, run_sql, run_named_statement
from tests.support.extracts import RELEASE_DATES, write_extracts
from tests.support.workbooks import build_workbook


def expected_refreshed_extracts(spark, input_dir):
    """Return each refreshed extract's expected rows, in order and without `rid`. Requires multiple call releases."""
    files_sql = "SELECT file_name, delivered_on FROM workbooks UNION SELECT file_name, delivered_on FROM request_files"
    delivery_dates = {
        row["file_name"]: row["delivered_on"]
        for row in as_dicts(run_sql(files_sql, input_dir))
    }

    def collect_sorted(df, order_col):
        return sorted(
            as_dicts(df),
            key=lambda row: (
                delivery_dates[row["file_name"]],
                row["file_name"],
                row[order_col],
            ),
        )

    def read_delivered_rows(table):
        return collect_sorted(
            read_target(read_workbooks(spark, input_dir, WORKBOOK_KINDS), table),
            "row_no",
        )

    queries = {
        table: f"SELECT * EXCLUDE (rid) FROM {table} ORDER BY rid"
        for table in ANALYSIS_INPUTS
    }
    rows = {
        table: as_dicts(run_sql(query, input_dir)) for table, query in queries.items()
    }
    for table in ("ht_wt", "manifest", "body_comp"):
        rows[table] += read_delivered_rows(table)
    rows["samples_selected"] += collect_sorted(
        read_requests(spark, input_dir, REQUEST_COLUMNS).filter("NOT is_bad"),
        "record_no",
    )
    rows["vital_status"] = as_dicts(follow_up_upsert(spark, input_dir))
    for tumour in read_delivered_rows("registry"):
        key = tumour["mrn"], tumour["tumor_id"]
        rows["registry"] = [
            *[
                r
                for r in rows["registry"]
                if None in key or (r["mrn"], r["tumor_id"]) != key
            ],
            tumour,
        ]

    calls = read_delivered_rows("ch_calls")
    latest_release = max(row["release_date"] for row in rows["ch_calls"])
    latest_files = {row["source_sample_id"]: row["file_name"] for row in calls}
    retained_calls = [
        r
        for r in rows["ch_calls"]
        if r["release_date"] < latest_release
        or r["source_sample_id"] not in latest_files
    ]
    new_calls = [
        r | {"release_date": latest_release}
        for r in calls
        if r["file_name"] == latest_files[r["source_sample_id"]]
    ]
    return rows | {"ch_calls": retained_calls + new_calls}


def details_by_patient(input_dir):
    features_by_mrn = defaultdict(list)
    for row in as_dicts(run_named_statement("feature_table", input_dir)):
        features_by_mrn[row["mrn"]].append([row[name] for name in COMPARED_COLUMNS])
    return dict(features_by_mrn)


def test_changes_match_feature_table_diff(spark, medium_dir, tmp_path):
    old = details_by_patient(medium_dir)
    new = details_by_patient(
        write_extracts(tmp_path, **expected_refreshed_extracts(spark, medium_dir))
    )
    expected = [
        (mrn, "dropped", *row) for mrn in old.keys() - new.keys() for row in old[mrn]
    ]
    for mrn, rows in new.items():
        expected += [
            (
                mrn,
                "added" if mrn not in old else "same" if r in old[mrn] else "changed",
                *r,
            )
            for r in rows
        ]
    assert {row[1] for row in expected} >= {"added", "same", "changed"}
    assert_rows(analysis_refresh(spark, medium_dir), expected)


def test_reports_all_change_and_error_types(spark, tmp_path, short_segments):
    # Synthetic deliveries. Patient 1 has 40 shipments; patient 4 is another study's carrier whose mutation is retracted.
    def make_delivery(name, month, kind, content):
        return {
            "file_name": name,
            "delivered_on": dt.date(2025, month, 1),
            "kind": kind,
            "content": content,
        }

    def make_calls_workbook(*rows):
        return build_workbook(
            {"Calls": [["source_sample_id", "ch_status", "gene"], *rows]}
        )

    base_call = {"release_date": RELEASE_DATES[0], "ch_status": "CH", "gene": "A"}
    shipments = [
        {"mrn": mrn, "study_id": "Lymphoma_1", "source_sample_id": mrn}
        for mrn in ["1"] * 40 + ["2", "3", "5"]
    ]
    input_dir = write_extracts(
        tmp_path / "inputs",
        manifest=[*shipments, {"mrn": "4", "source_sample_id": "4"}],
        ch_calls=[base_call | {"source_sample_id": mrn} for mrn in "1245"],
        workbooks=[
            make_delivery(
                "a.xlsx",
                2,
                "calls",
                make_calls_workbook([2, "CH", "B"], [2, "CH", "C"], [4, "No CH", "NA"]),
            ),
            make_delivery(
                "b.xlsx",
                1,
                "calls",
                make_calls_workbook([2, "CH", "D"], [3, "No CH", "NA"]),
            ),
            make_delivery("c.xlsx", 1, "slices", b"not a workbook"),
            make_delivery("d.xlsx", 1, "manifest", make_calls_workbook()),
        ],
        request_files=[
            make_delivery(
                "e.csv", 1, None, "mrn,tumor_id,sample_id_germline\n1,one,1\n5,7,5\n"
            )
        ],
    )
    snapshots = Snapshots(spark, tmp_path / "output", dt.date(2025, 3, 1))
    changes_df = analysis_refresh(
        spark, input_dir, snapshots.folder, snapshots.run_date
    )
    expected_changes = [
        ("2", "changed", ["B", "C"]),
        ("3", "added", []),
        ("4", "dropped", ["A"]),
        ("5", "changed", ["A"]),
    ]
    assert_rows(
        changes_df.select("mrn", "change", "genes"),
        [*[("1", "same", ["A"])] * 40, *expected_changes],
    )
    expected_errors = [
        ("c.xlsx", "unreadable", None),
        ("d.xlsx", "missing_sheet", None),
        ("e.csv", "bad_record", 1),
    ]
    assert_rows(
        snapshots.load("analysis_refresh_problems").drop("target"), expected_errors
    )
    for table in ("analysis_table", "feature_table"):
        assert (
            snapshots.load(f"refreshed_{table}").columns
            == run_named_statement(table, input_dir).column_names
        )
    assert_rows(
        snapshots.load("refreshed_analysis_table")
        .filter("mrn = '3'")
        .select("ch_status"),
        [(None,)],
    )
