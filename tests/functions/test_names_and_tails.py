"""Tests for the pure Python name normalization and tail probability helpers."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortloom.functions.names import clean_names, snake_case
from cohortloom.functions.tails import chi_square_upper, normal_two_sided_p_value
from tests.support import textbook


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Visit #", "visit_number"),
        ("Fat%", "fat_percent"),
        ("Prior CTs", "prior_c_ts"),
        ("2nd Reader", "x2nd_reader"),
        ("tumorID", "tumor_id"),
        ('Reader\'s "Résumé"\n(cm²)', "readers_resume_cm2"),
        ("??", "x"),
    ],
)
def test_snake_case(header, name):
    assert snake_case(header) == name


def test_duplicate_name_gets_first_available_suffix():
    assert clean_names(["A", "a_2", "a", "A 2", "a"]) == [
        "a",
        "a_2",
        "a_3",
        "a_2_2",
        "a_4",
    ]


@given(st.lists(st.text("aA_2 #é") | st.text()))
def test_cleaned_names_are_unique_identifiers(headers):
    names = clean_names(headers)
    assert len(set(names)) == len(headers)
    assert all(re.fullmatch("[a-z][a-z0-9_]*", name) for name in names)


@pytest.mark.parametrize("df", [1, 2, 3, 10, 51, 2000])
@pytest.mark.parametrize("share_of_df", [0, 0.3, 1, 1.5])
def test_chi_square_tail_matches_density_integral(df, share_of_df):
    statistic = share_of_df * df
    assert chi_square_upper(statistic, df) == pytest.approx(
        textbook.chi_square_p_value(statistic, df), rel=1e-9
    )


def test_extreme_tails_retain_precision_until_underflow():
    assert chi_square_upper(900, 1) == pytest.approx(
        normal_two_sided_p_value(30), rel=1e-9, abs=0
    )
    assert normal_two_sided_p_value(-1.959964) == pytest.approx(0.05)
    assert normal_two_sided_p_value(37.5) == chi_square_upper(1500, 4) == 0
