"""Tests for reading Excel workbooks. All workbook contents and corrupt files are synthetic."""

import datetime as dt
import random

import pytest

from cohortloom.functions.names import clean_names, snake_case
from cohortloom.operators.reshape import literal_table
from cohortloom.sources import xlsx
from cohortloom.sources.deliveries import read_workbooks
from cohortloom.sources.workbooks import (
    Sheet,
    cell_values,
    decode_rows,
    header_names,
    parse_sheet_rows,
    unreadable_files,
)
from tests.support.compare import assert_rows
from tests.support.workbooks import build_workbook


def decode(spark, **files):
    return decode_rows(
        literal_table(spark, files.items(), "file_name string, content binary")
    )


def read_column(spark, dtype, values, **options):
    content = build_workbook(
        {"Data": [["X", "Filler"], *[[value, 1] for value in values]]}, **options
    )
    parsed_df = parse_sheet_rows(
        decode(spark, file=content), Sheet({"x": dtype}, null_tokens=["NA"])
    ).orderBy("row_no")
    return ["bad" if row.n_bad_cells else row.x for row in parsed_df.collect()]


def test_decodes_all_cell_storage_formats(spark):
    shared_strings_xml = "<si><r><t> ri</t></r><r><t>ch_x000D_</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    sheet_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"/>'
        '<c t="str"><f>A1</f><v>formula</v></c><c r="AA3" t="b"><v>0</v></c></row>'
        "<row><c><f>1+1</f><v>2E0</v></c></row>"
    )
    decoded_df = decode(
        spark,
        file=build_workbook({"Empty": [], " Data": sheet_xml}, shared_strings_xml),
    )
    assert_rows(
        cell_values(decoded_df).drop("file_name"),
        [
            (2, " Data", 3, 2, "text", " rich\r", None),
            (2, " Data", 3, 6, "text", "formula", None),
            (2, " Data", 3, 27, "boolean", "FALSE", None),
            (2, " Data", 4, 1, "number", None, 2.0),
        ],
    )


def test_corrupt_file_returns_error_reason_and_no_cells(spark):
    valid_content = build_workbook({"Data": [["a"]]})
    malformed_content = build_workbook({"Data": [["a"]], "Torn": "<row>"})
    corrupt_files = {
        "empty": b"",
        "text": b"no",
        "cut": valid_content[:200],
        "torn": malformed_content,
    }
    decoded_df = decode(spark, sound=valid_content, **corrupt_files)
    assert {
        name for name, reason in unreadable_files(decoded_df).collect() if reason
    } == set(corrupt_files)
    assert_rows(cell_values(decoded_df).select("file_name"), [("sound",)])


def test_skipped_sheets_and_rows_are_validated_but_not_decoded(monkeypatch):
    decoded_cells, decode_value = [], xlsx._value
    monkeypatch.setattr(
        xlsx, "_value", lambda *args: decoded_cells.append(args) or decode_value(*args)
    )
    sheets = {"Other": [["a", "b"]] * 50, " Data": [["c"]] * 50}
    (sheet,) = xlsx.decode_workbook(
        build_workbook(sheets), Sheet({}, "Data").matches, last_row=3
    ).sheets
    assert (
        sheet[:3] == (2, " Data", "Data")
        and list(sheet.rows) == [1, 2, 3]
        and len(decoded_cells) == 3
    )
    with pytest.raises(xlsx.DECODING_ERRORS):
        xlsx.decode_workbook(
            build_workbook(sheets | {"Torn": "<row>"}), Sheet({}, "Data").matches
        )


def test_streams_only_large_sheets_and_decodes_identical_cells(monkeypatch):
    iterparse_calls = []
    iterparse = xlsx.ElementTree.iterparse
    monkeypatch.setattr(
        xlsx.ElementTree,
        "iterparse",
        lambda source: iterparse_calls.append(1) or iterparse(source),
    )
    rows = [["a_x000D_", 1.5, None, True], [], ["b"]]
    small, large = xlsx.decode_workbook(
        build_workbook({"Small": rows, "Large": rows * 10_000})
    ).sheets
    assert len(iterparse_calls) == 1 and len(large.rows) == 20_000
    expected_first_row = [
        (1, "text", "a\r", None),
        (2, "number", None, 1.5),
        (4, "boolean", "TRUE", None),
    ]
    assert (
        small.rows
        == {1: large.rows[1], 3: large.rows[3]}
        == {1: expected_first_row, 3: [(1, "text", "b", None)]}
    )


def test_header_cleaning_is_cached_across_files():
    snake_case.cache_clear()
    assert [clean_names(["Visit #", "MRN"]) for _ in range(50)] == [
        ["visit_number", "mrn"]
    ] * 50
    assert snake_case.cache_info().misses == 2


def test_reports_empty_standalone_files_without_per_file_jvm_calls(
    spark, tmp_path, monkeypatch
):
    contents = {f"site {n % 40}+é/100% {n}.xlsx": b"x" * (n % 2) for n in range(2000)}
    for name, content in (contents | {"_hidden.xlsx": b"", "notes.txt": b""}).items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    jvm_calls = []
    client = spark.sparkContext._gateway._gateway_client
    send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            client,
            "send_command",
            lambda *args, **kwargs: jvm_calls.append(1) or send(*args, **kwargs),
        )
        workbooks_df = read_workbooks(spark, str(tmp_path / "in box"), ["calls"])
    assert 0 < len(jvm_calls) < len(contents)
    assert_rows(workbooks_df.select("file_name", "content"), list(contents.items()))


def test_single_byte_corruption_does_not_fail_job(spark):
    rng = random.Random(1)
    content = build_workbook({"Data": [["a", 1]]})
    files = {}
    for offset in range(len(content)):
        files[str(offset)] = (
            content[:offset]
            + bytes([content[offset] ^ rng.randint(1, 255)])
            + content[offset + 1 :]
        )
    assert decode(spark, **files).select("file_name").distinct().count() == len(files)


def test_only_text_cells_in_first_row_are_headers(spark):
    decoded_df = decode(
        spark,
        file=build_workbook(
            {"Data": [["Visit #", 5, True, "visit number"], ["below"]]}
        ),
    )
    assert_rows(
        header_names(decoded_df).select("column_no", "clean_name"),
        [(1, "visit_number"), (4, "visit_number_2")],
    )


def test_exact_sheet_name_takes_precedence_over_first_trimmed_match(spark):
    def workbook(*names):
        return build_workbook({name: [["x"], [f"[{name}]"]] for name in names})

    decoded_df = decode(
        spark,
        exact=workbook("HT ", "HT"),
        padded=workbook("Notes", " HT", "HT "),
        neither=workbook("ht"),
    )
    parsed_df = parse_sheet_rows(decoded_df, Sheet({"x": "string"}, "HT"))
    assert_rows(
        parsed_df.select("file_name", "x"), [("exact", "[HT]"), ("padded", "[ HT]")]
    )


def test_blank_rows_count_towards_max_rows(spark):
    decoded_df = decode(
        spark, file=build_workbook({"Data": [["x"], [1], [], [None, "aside"], [4]]})
    )
    parsed_df = parse_sheet_rows(
        decoded_df, Sheet({"x": "double", "absent": "string"}, max_rows=3)
    )
    assert_rows(parsed_df, [("file", 2, 1.0, None, 0), ("file", 4, None, None, 0)])


def test_string_columns_accept_text_and_integers(spark):
    values = [" 007 ", 1.2345678e7, 1.5, True, "  ", " NA", None]
    assert read_column(spark, "string", values) == [
        "007",
        "12345678",
        "bad",
        "bad",
        None,
        None,
        None,
    ]


def test_numeric_columns_accept_numbers_and_plain_decimal_strings(spark):
    assert read_column(
        spark, "double", [1.5, " -12.5 ", "1e3", "+1", "1\n", False]
    ) == [1.5, -12.5, *["bad"] * 4]
    assert read_column(
        spark, "bigint", [3.0, "9007199254740993.0", 3.5, "3.5", 1e30]
    ) == [3, 2**53 + 1, *["bad"] * 3]


def test_boolean_columns_accept_booleans_and_uppercase_literals(spark):
    assert read_column(spark, "boolean", [True, " FALSE", "true", 1]) == [
        True,
        False,
        "bad",
        "bad",
    ]


def test_timestamp_columns_accept_serial_dates_in_1900_and_1904_systems(spark):
    values = [61, 43831.499999, 60.9, 100001, 1e300, "2020-01-01"]
    valid_timestamps = [dt.datetime(1900, 3, 1), dt.datetime(2020, 1, 1, 12)]
    assert read_column(spark, "timestamp_ntz", values) == [
        *valid_timestamps,
        *["bad"] * 4,
    ]
    assert read_column(spark, "timestamp_ntz", [366], from_1904=True) == [
        dt.datetime(1905, 1, 1)
    ]
