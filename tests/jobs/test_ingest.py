"""Tests for the ingest jobs against a pure-Python reference, including reruns and failure recovery.

The workbooks built by these tests contain synthetic patients.
"""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from cohortloom.plans.ingest import workbooks as jobs
from cohortloom.plans.ingest.csv_jobs import REQUEST_COLUMNS, request_csv_scan
from cohortloom.plans.ingest.follow_up import FollowUpStore, follow_up_upsert
from cohortloom.plans.ingest.landing import land_workbooks
from cohortloom.plans.ingest.loads import read_landed
from cohortloom.plans.ingest.releases import CallStore, dated_snapshots
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.snapshots import MissingSnapshotError, Snapshots
from tests.support.compare import assert_rows, assert_same_table, run_named_statement
from tests.support.extracts import RELEASE_DATES, extract
from tests.support.faults import stopping_at, get_file_mtimes
from tests.support.workbooks import ParsedWorkbook, build_workbook


def stored_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def deliveries(medium_dir):
    return [
        file | {"book": ParsedWorkbook(file["content"])}
        for file in stored_rows(medium_dir, "workbooks")
    ]


def expected_rows(deliveries, table):
    kind, sheet = jobs.TARGETS[table]
    parsed_by_file = {
        file["file_name"]: file["book"].table(sheet)
        for file in deliveries
        if file["kind"] == kind
    }
    return [
        (name, *row)
        for name, parsed in parsed_by_file.items()
        if parsed
        for row in parsed[1]
    ]


def test_workbook_cells_and_headers(spark, medium_dir, deliveries, tmp_path):
    cells, headers = [], []
    for file in deliveries:
        for sheet_no, (name, rows) in enumerate((file["book"].sheets or {}).items(), 1):
            headers += [
                (file["file_name"], sheet_no, *header)
                for header in file["book"].headers(name)
            ]
            for row, column, value in (
                (row, *cell) for row in rows for cell in rows[row].items()
            ):
                fields_by_type = {
                    str: ("text", value, None),
                    float: ("number", None, value),
                    bool: ("boolean", str(value).upper(), None),
                }
                cells.append(
                    (
                        file["file_name"],
                        sheet_no,
                        name,
                        row,
                        column,
                        *fields_by_type[type(value)],
                    )
                )
    assert_rows(jobs.workbook_cells(spark, medium_dir, str(tmp_path)), cells)
    assert_rows(jobs.workbook_headers(spark, medium_dir), headers)
    unreadable = (
        Snapshots(spark, str(tmp_path)).load("unreadable_workbooks").select("file_name")
    )
    assert_rows(
        unreadable,
        [(file["file_name"],) for file in deliveries if file["book"].sheets is None],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.workbook_vitals, "ht_wt"),
        (jobs.workbook_slices, "body_comp"),
        (jobs.workbook_calls, "ch_calls"),
    ],
)
def test_typed_sheets(spark, medium_dir, deliveries, job, table):
    assert_rows(job(spark, medium_dir), expected_rows(deliveries, table))


def test_landing_writes_every_table_and_reports_every_file(
    spark, medium_dir, deliveries, tmp_path
):
    expected = []
    for table, (kind, sheet) in jobs.TARGETS.items():
        for file in (file for file in deliveries if file["kind"] == kind):
            parsed = file["book"].table(sheet)
            status = (
                "loaded"
                if parsed
                else "unreadable" if file["book"].sheets is None else "missing_sheet"
            )
            missing, rows = parsed or ([], [])
            expected.append(
                (
                    file["file_name"],
                    table,
                    status,
                    len(rows),
                    sum(row[-1] > 0 for row in rows),
                    missing,
                )
            )
    assert_rows(land_workbooks(spark, medium_dir, str(tmp_path)), expected)
    for table in jobs.TARGETS:
        assert_rows(
            read_landed(spark, f"{tmp_path}/landed", table),
            expected_rows(deliveries, table),
        )


def test_landing_from_folder_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    inbox = tmp_path / "in box"
    output = tmp_path / "output"
    (inbox / "site 1").mkdir(parents=True)
    calls = build_workbook({"Sheet1": [["Gene", "L CH"], ["TET2", "perhaps"]]})
    (inbox / "site 1" / "Calls 100%.xlsx").write_bytes(calls)
    (inbox / "slices_empty.xlsx").write_bytes(b"")
    (inbox / "minutes.xlsx").write_bytes(calls)
    land_workbooks(spark, str(inbox), str(output))

    (inbox / "calls_later.xlsx").write_bytes(calls)
    with stopping_at("load_report"):
        land_workbooks(spark, str(inbox), str(output))
    assert read_landed(spark, f"{output}/landed", "ch_calls").count() == 1

    land_workbooks(spark, str(inbox), str(output))
    mtimes_before = get_file_mtimes(output)
    report = land_workbooks(spark, str(inbox), str(output)).select(
        "file_name", "status", "n_rows", "n_bad_rows"
    )
    assert get_file_mtimes(output) == mtimes_before
    loaded = [
        (name, "loaded", 1, 1)
        for name in ("site 1/Calls 100%.xlsx", "calls_later.xlsx")
    ]
    assert_rows(report, [*loaded, ("slices_empty.xlsx", "unreadable", 0, 0)])
    assert spark.read.parquet(f"{output}/landed/ch_calls").count() == 2
    assert_rows(
        read_landed(spark, f"{output}/landed", "quarantine"),
        [("slices_empty.xlsx", "The file is empty")],
    )


def plain_request_value(name, text):
    if text is None or REQUEST_COLUMNS[name] == "string":
        return text
    if name == "tumor_id":
        return int(text) if re.fullmatch("[0-9]{1,18}", text) else None
    try:
        return dt.datetime.strptime(
            text, {10: "%Y-%m-%d", 20: "%Y-%m-%dT%H:%M:%SZ"}.get(len(text), "")
        )
    except ValueError:
        return None


def test_request_csv_scan_reads_from_extract_and_folder(spark, medium_dir, tmp_path):
    expected = []
    for file in stored_rows(medium_dir, "request_files"):
        path = tmp_path / "inbox" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *records = list(filter(None, csv.reader(csv_file))) or [[]]
        for row_no, record in enumerate(records, 1):
            fields = {
                name: field.strip(" ")
                for name, field in reversed(list(zip(header, record, strict=False)))
            }
            raw_values = [
                None if fields.get(name) in ("", "NA") else fields.get(name)
                for name in REQUEST_COLUMNS
            ]
            values = list(map(plain_request_value, REQUEST_COLUMNS, raw_values))
            is_malformed = len(record) != len(header) or values.count(
                None
            ) > raw_values.count(None)
            expected.append((file["file_name"], row_no, *values, is_malformed))
    assert_rows(request_csv_scan(spark, medium_dir), expected)
    assert_rows(
        request_csv_scan(spark, str(tmp_path / "inbox"), str(tmp_path)), expected
    )
    assert_rows(
        Snapshots(spark, str(tmp_path)).load("request_quarantine"),
        [row for row in expected if row[-1]],
    )


def test_follow_up_upsert_keeps_latest_contact_per_patient(
    spark, medium_dir, deliveries
):
    delivered_on = {file["file_name"]: file["delivered_on"] for file in deliveries} | {
        None: dt.date.min
    }
    extract_rows = [
        (None, *row.values()) for row in stored_rows(medium_dir, "vital_status")
    ]
    candidates = extract_rows + [
        row[:-1] for row in expected_rows(deliveries, "vital_status")
    ]
    candidates.sort(
        key=lambda row: (
            row[3] or dt.datetime.min,
            delivered_on[row[0]],
            row[0] or "",
            row[1],
        )
    )
    existing_mrns = {row[2] for row in extract_rows}
    latest_by_mrn = {}
    for file_name, _, mrn, *values in candidates:
        latest_by_mrn[mrn] = (
            mrn,
            *values,
            file_name,
            (
                "inserted"
                if mrn not in existing_mrns
                else "updated" if file_name else "kept"
            ),
        )
    latest_by_mrn.pop(None, None)
    assert_rows(follow_up_upsert(spark, medium_dir), latest_by_mrn.values())


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_follow_up_merge_is_order_independent_idempotent_and_resumable(
    spark, tmp_path, order
):
    header = ["MRN", "Date of Last Contact", "Vital Status"]
    sheets = {
        "a": [[1, 43831, "A"], [2, 43832, "A"], [3, None, "A"], [None, 43831, "A"]],
        "b": [[1, 43831, "B"], [2, 43831, "B"]],
    }
    store = FollowUpStore(spark, str(tmp_path))
    existing_rows = [
        {"mrn": mrn, "date_of_last_contact": dt.datetime(2020, 1, 1)}
        for mrn in ("1", "3")
    ]
    store.create(extract(spark, "vital_status", existing_rows))
    for name in order:
        content = build_workbook({"Vital Status": [header, *sheets[name]]})
        file = {
            "file_name": name,
            "delivered_on": RELEASE_DATES[0],
            "kind": "clinical",
            "content": content,
        }
        if not store.merged_files.labels():
            with stopping_at("follow_up_files"):
                store.merge(extract(spark, "workbooks", [file]))
        store.merge(extract(spark, "workbooks", [file]))
    current = store.read().select("mrn", "vital_status", "action")
    assert_rows(
        current, [("1", "B", "updated"), ("2", "A", "inserted"), ("3", None, "kept")]
    )
    assert_rows(store.quarantine.read().select("file_name", "row_no"), [("a", 5)])


def test_call_store_resumes_from_first_unapplied_release(spark, awkward_dir, tmp_path):
    calls = read_extract(spark, awkward_dir, "ch_calls")
    store = CallStore(spark, str(tmp_path))
    with stopping_at("current_calls/version=00000001"):
        store.catch_up(calls)
    assert store.releases() == [RELEASE_DATES[0]]

    store.catch_up(calls)
    store.apply(calls, RELEASE_DATES[-1])
    assert store.releases() == list(RELEASE_DATES)
    assert_same_table(
        store.table.read(), run_named_statement("call_store_upsert", awkward_dir)
    )
    assert_rows(store.quarantine.read(), calls.filter("source_sample_id IS NULL"))
    with pytest.raises(ValueError, match="is older than"):
        store.apply(calls, dt.date(2000, 1, 1))


def test_loading_unknown_release_raises_missing_snapshot_error(spark, awkward_dir):
    with pytest.raises(MissingSnapshotError):
        dated_snapshots(spark, awkward_dir, snapshot_date=dt.date(2000, 1, 1))
