"""Edge-case tests for column expressions."""

import datetime as dt
import math

import pytest

from cohortloom.functions import body, dates, formatting, levels, numbers, text
from cohortloom.operators.reshape import literal_table
from tests.support.extracts import day
from tests.support.settings import settings


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` test cases."""

    def assert_cases(column_fn, input_types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        df = literal_table(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(column_fn(*df.columns)).collect()] == [
            case[-1] for case in cases
        ]

    return assert_cases


def test_sentence_case(check):
    cases = [
        ("LARGE B-CELL NOS", "Large b-cell nos"),
        ("éMORTINIB É", "Émortinib é"),
        (" AB", " ab"),
        ("", ""),
    ]
    check(text.sentence_case, "string", [*cases, (None, None)])


def test_extract_distinguishes_no_match_from_empty_match(check):
    check(
        lambda value: text.extract(value, "a([0-9]*)", 1),
        "string",
        [("a12 a3", "12"), ("a", ""), ("b", None)],
    )


def test_replace_first_replaces_only_first_literal_match(check):
    cases = [("a or b or c", "a$1b or c"), (" or ", "$1"), ("a", "a"), (None, None)]
    check(lambda value: text.replace_first(value, " or ", "$1"), "string", cases)


def test_unite_renders_null_as_na(check):
    check(text.unite, "string string", [("TET2", None, "TET2_NA"), (None, "", "NA_")])


def test_formats_numeric_ids_as_digits(check):
    check(
        text.id_text,
        "double",
        [
            (12345678.0, "12345678"),
            (1e20, "1" + "0" * 20),
            (1.5, None),
            (math.nan, None),
        ],
    )


def test_ratio_returns_null_for_non_finite_results(check):
    cases = [
        (1.0, 4.0, 0.25),
        (1.0, 0.0, None),
        (1e300, 1e-300, None),
        (math.nan, 1.0, None),
        (None, 1.0, None),
    ]
    check(numbers.ratio, "double double", cases)


def test_elapsed_time_ignores_session_timezone_dst(spark, check):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        cases = [
            (day(0), day(2.5 / 24), 2.5 / 24),
            (day(1), day(-1), -2.0),
            (day(0), None, None),
        ]
        check(dates.elapsed_days, "timestamp_ntz timestamp_ntz", cases)
        check(
            dates.elapsed_months,
            "timestamp_ntz timestamp_ntz",
            [(day(0), day(487), 16.0)],
        )
        check(
            lambda timestamp: dates.add_days(timestamp, 7),
            "timestamp_ntz",
            [(day(-2.5), day(4.5))],
        )


def test_parses_only_valid_dates(check):
    valid_cases = [
        (date_str, dt.date(2019, 3, 7)) for date_str in ("3.7.2019", "03.07.2019")
    ]
    invalid_dates = [
        "2.30.2019",
        "2.29.1900",
        "13.1.2019",
        "3.7.19",
        "3.7.20190",
        "003.7.2019",
        "2019-03-07",
        "",
        None,
    ]
    check(
        dates.parse_month_day_year,
        "string",
        valid_cases + [(date_str, None) for date_str in invalid_dates],
    )


def test_bmi_and_body_surface_area(check):
    check(
        body.bmi,
        "double double",
        [(2.205, 39.37, 1.0), (150.0, 0.0, None), (None, 70.0, None)],
    )
    bsa_cases = [(154.35, 70.0, pytest.approx(1.8695, abs=1e-4)), (-1.0, 70.0, None)]
    check(body.body_surface_area, "double double", bsa_cases)


def test_categorizes_values_at_cutoff_boundaries(check):
    bmi_cases = [
        (18.4, "Underweight"),
        (18.5, "Healthy"),
        (25.0, "Overweight"),
        (30.0, "Obese"),
        (None, None),
    ]
    check(body.weight_status, "double", bmi_cases)
    check(
        body.bmi_category, "double", [(24.9, "<25"), (25.0, "≥25 - <30"), (30.0, "≥30")]
    )
    bsa_cases = [
        (1.9, "Male", "≤ average"),
        (1.61, "Female", "> average"),
        (2.0, "Unknown", None),
    ]
    check(body.bsa_category, "double string", bsa_cases)
    sarcopenia_cases = [
        (38.5, "Female", "≥ cutoff"),
        (52.3, "Male", "Sarcopenia"),
        (1.0, None, None),
    ]
    check(body.sarcopenia, "double string", sarcopenia_cases)
    check(
        body.myosteatosis,
        "int double",
        [(35, 24.9, "Myosteatosis"), (35, 25.0, "No myosteatosis"), (5, None, None)],
    )
    check(
        body.visceral_obesity,
        "double",
        [(0.4, "Not viscerally obese"), (0.41, "Viscerally obese"), (None, None)],
    )


def test_number_formatting(check):
    cases = [
        (1.25, "1.3"),
        (1.2499999999, "1.3"),
        (-1.25, "-1.3"),
        (-0.01, "0.0"),
        (12345.0, "12345.0"),
        (None, "NA"),
    ]
    check(
        lambda value: formatting.format_fixed(value, 1),
        "double",
        [*cases, (1e31, "1" + "0" * 31 + ".0")],
    )
    check(
        formatting.p_value_text,
        "double",
        [(0.0009, "<0.001"), (0.001, "0.001"), (1.0, "1.000")],
    )
    count_cases = [(1200, 12.5, "1200 (13%)"), (0, None, "0 (NA%)")]
    check(lambda *_: formatting.cell("{c0} ({c1}%)"), "bigint double", count_cases)


def test_stores_levels_and_labels_in_column_metadata(spark):
    df = literal_table(spark, [("b",), ("a",), ("B",)], "grade string")
    df = levels.with_column_metadata(
        levels.with_column_metadata(df, {"grade": ["b", "a"], "absent": ["x"]}),
        labels={"grade": "Grade"},
    )
    assert (levels.get_levels(df, "grade"), levels.get_label(df, "grade")) == (
        ("b", "a"),
        "Grade",
    )
    positions_df = df.select("grade", levels.level_position("grade", ["b", "a"]))
    assert list(map(tuple, positions_df.collect())) == [
        ("b", 1),
        ("a", 2),
        (None, None),
    ]
