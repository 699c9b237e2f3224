"""Tests for lossless CSV round trips and standards-compliant parsing of delivered files."""

import csv
import datetime as dt
import io
import itertools
import math
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from cohortloom.operators.reshape import literal_table
from cohortloom.sources.csv_files import (
    parse_csv_files,
    read_csv_copy,
    write_csv_copies,
)
from cohortloom.sources.deliveries import read_requests
from tests.support.compare import assert_rows
from tests.support.settings import settings

RUN_DATE = dt.date(2025, 1, 31)
# Synthetic data: every string of length 1 to 3 over characters that need special handling in CSV.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in itertools.product('é,"\\\r\n #\t', repeat=size)
]


def parse(spark, content, columns):
    files_df = literal_table(
        spark, [("f", content)], "file_name string, content string"
    )
    return parse_csv_files(files_df, columns).drop("file_name")


def test_csv_copy_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "007", " NA", "null", "x" * 100_000]
    df = literal_table(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    output_paths = write_csv_copies(
        df, "notes", [str(tmp_path / "a"), str(tmp_path / "b")], RUN_DATE
    )
    assert output_paths == [
        str(tmp_path / subdir / "notes_20250131") for subdir in "ab"
    ]
    assert_rows(read_csv_copy(spark, output_paths[0], df.schema), df)

    files = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in Path(output_paths[1]).glob("*.csv")
    ]
    assert_rows([row.values() for file in files for row in csv.DictReader(file)], df)


def test_only_empty_strings_na_and_non_finite_numbers_become_null(spark, tmp_path):
    preserved_row = ("a", 0.1 + 0.2, -(2**63), dt.datetime(2020, 3, 8, 2, 30, 0, 1))
    data = [
        preserved_row,
        ("", math.nan, None, None),
        ("NA", math.inf, None, None),
        (None,) * 4,
    ]
    df = literal_table(
        spark, data, "text string, number double, whole bigint, time timestamp_ntz"
    )
    write_csv_copies(df.limit(1), "rows", [str(tmp_path)], RUN_DATE)
    (output_path,) = write_csv_copies(df, "rows", [str(tmp_path)], RUN_DATE)
    assert_rows(
        read_csv_copy(spark, output_path, df.schema),
        [preserved_row, *[(None,) * 4] * 3],
    )


def test_parses_stdlib_csv_writer_output(spark):
    texts = [*EDGE_CASE_TEXTS, 'a"\n' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("b", "a"), *[(text, text) for text in texts]])
    expected = [
        (row_number, *[text.strip(" ") or None] * 2, False)
        for row_number, text in enumerate(texts, 1)
    ]
    assert_rows(
        parse(spark, buffer.getvalue(), {"a": "string", "b": "string"}), expected
    )


def test_only_large_embedded_files_are_spread_across_partitions(spark):
    texts = EDGE_CASE_TEXTS * 20
    large_csv = io.StringIO()
    csv.writer(large_csv, lineterminator="\r\n\n").writerows(
        [("a", "n"), *[(text, n) for n, text in enumerate(texts, 1)]]
    )
    contents = [("long", large_csv.getvalue()), ("short", "n\n" + "7\n" * 1000)]
    files_df = literal_table(
        spark, contents, "file_name string, content string"
    ).repartition(1)
    records_df = parse_csv_files(
        files_df, {"n": "int", "a": "string"}, long_file_bytes=10_000
    )
    expected = [
        ("long", n, n, text.strip(" ") or None, False)
        for n, text in enumerate(texts, 1)
    ]
    assert_rows(
        records_df, [*expected, *[("short", n, 7, None, False) for n in range(1, 1001)]]
    )

    row_counts = Counter(records_df.select("file_name", spark_partition_id()).collect())
    sizes = {
        name: [
            count for (file_name, _), count in row_counts.items() if file_name == name
        ]
        for name, _ in contents
    }
    assert (
        len(sizes["long"]) == 8
        and max(sizes["long"]) < 1.2 * len(texts) / 8
        and sizes["short"] == [1000]
    )


def test_split_file_read_matches_whole_file_parse(spark, tmp_path, any_segments):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("b", "x\ny", "a"), *[(text, "\n\n", text) for text in EDGE_CASE_TEXTS]]
    )
    # Synthetic files, one with a deliberately unclosed quote.
    contents = {
        "site 1+1/100% long.csv": chr(0xFEFF) + buffer.getvalue(),
        "blank lines.CSV": "\r\n\na,b\n\n1,2\r\n\r\n3,4",
        "unclosed.csv": 'a,b\n1,"2\n3,4\n',
        "header.csv": "a,b\n",
        "empty.csv": "",
    }
    for name, content in contents.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    columns = {"a": "string", "b": "string"}
    expected_df = parse_csv_files(
        literal_table(spark, contents.items(), "file_name string, content string"),
        columns,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(
            read_requests(spark, str(tmp_path / "in box"), columns), expected_df
        )


def test_directory_without_csv_files_returns_no_records(spark, tmp_path):
    assert read_requests(spark, str(tmp_path), {"a": "string"}).collect() == []


def test_malformed_records_are_flagged_and_not_dropped(spark):
    # Synthetic records, deliberately malformed for this test.
    lines = [
        chr(0xFEFF) + '"time",id,id',
        "2020-01-31, 007 ,x",
        "",
        '2020-01-31T08:30:00Z,"NA",',
        "2020-02-30,1,",
        "2020-01-31T24:00:00Z,-1,",
        ",1",
        ",1,,",
        " ",
    ]
    assert_rows(
        parse(
            spark,
            "\r\n".join(lines),
            {"id": "bigint", "time": "timestamp_ntz", "absent": "double"},
        ),
        [
            (1, 7, dt.datetime(2020, 1, 31), None, False),
            (2, None, dt.datetime(2020, 1, 31, 8, 30), None, False),
            (3, 1, None, None, True),
            (4, None, None, None, True),
            (5, 1, None, None, True),
            (6, 1, None, None, True),
            (7, None, None, None, True),
        ],
    )
    assert parse(spark, "", {"id": "bigint"}).isEmpty()
