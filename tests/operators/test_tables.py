"""Tests for joins, deduplication, column selection, reshaping and indicator matrices on small DataFrames."""

import pytest
from pyspark.sql.functions import desc

from cohortloom.operators import columns, indicators, joins, reshape
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.results import pivot_results
from tests.support.compare import assert_rows


@pytest.fixture
def left(spark):
    return literal_table(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )


@pytest.fixture
def right(spark):
    return literal_table(
        spark, [("a", 1), ("c", 5), (None, 4)], "key string, value int"
    )


def texts(spark, *values):
    return literal_table(spark, enumerate(values), "rid int, text string")


def test_full_join_coalesces_keys_and_renames_conflicting_columns(left, right):
    joined_df = joins.join_on(left, right, ["key"], "full")
    assert joined_df.columns == ["key", "value", "value_right"]
    assert_rows(
        joined_df,
        [
            ("a", 1, 1),
            ("a", 2, 1),
            ("b", 3, None),
            ("c", None, 5),
            (None, 4, None),
            (None, None, 4),
        ],
    )


def test_natural_join_is_null_safe_by_default_and_requires_shared_column(left, right):
    assert_rows(joins.natural_join(left, right), [("a", 1), (None, 4)])
    assert_rows(joins.natural_join(left, right, null_safe=False), [("a", 1)])
    with pytest.raises(ValueError, match="share no column"):
        joins.natural_join(left, right.toDF("x", "y"))


def test_substring_filter_matches_literally_without_duplicating_rows(spark):
    df = texts(spark, "12", "3124", "1212", "45", "4.5", "4x5", "1", "", None)
    matched_df = joins.filter_by_substring(
        df, texts(spark, "12", "12", "312", "4.5", "", None), "text"
    )
    assert_rows(
        matched_df.drop("rid"),
        [("12", True), ("3124", False), ("1212", False), ("4.5", True)],
    )
    assert joins.filter_by_substring(df, texts(spark), "text").isEmpty()


def test_broadcast_hint_applies_only_to_small_tables(left):
    assert joins.broadcast_if_small(left, max_rows=3) is left
    assert joins.broadcast_if_small(left, max_rows=4) is not left


def test_first_per_key(left):
    assert_rows(
        first_per_key(left, ["key"], [desc("value")]), [("a", 2), ("b", 3), (None, 4)]
    )


def test_columns_are_found_by_pattern_type_and_range(spark):
    df = literal_table(
        spark,
        [],
        "plate string, mrn string, vat_cm2 double, vat_hu double, sat_cm2 int",
    )
    assert columns.find_columns(df, suffix=("_cm2", "_hu"), dtype="double") == [
        "vat_cm2",
        "vat_hu",
    ]
    assert columns.find_columns(
        df, first="mrn", last="vat_hu", excluding=["vat_cm2"]
    ) == ["mrn", "vat_hu"]
    assert columns.find_columns(df, prefix="vat", containing="cm") == ["vat_cm2"]


def test_columns_are_mapped_masked_and_renamed(left):
    doubled_df = columns.map_columns(
        left, ["value"], lambda value: value * 2, "{}_twice"
    )
    masked_df = columns.mask_columns(doubled_df, {"key": ["value_twice"]})
    assert_rows(masked_df.filter("value > 2"), [("b", 3, 6), (None, 4, None)])
    assert columns.rename_by_pattern(doubled_df, "e").columns == [
        "ky",
        "valu",
        "valu_twic",
    ]
    assert columns.clean_column_names(left.toDF("Visit #", "visit.#")).columns == [
        "visit_number",
        "visit_number_2",
    ]


def test_delimited_strings_are_split_and_exploded(spark):
    df = texts(spark, "a; b; c", "; d", "e", None)
    split_df = reshape.split_columns(df, "text", "; ", ["one", "rest"]).select(
        "one", "rest"
    )
    assert_rows(split_df, [("a", "b; c"), ("", "d"), ("e", None), (None, None)])
    exploded_df = reshape.explode_list(df, "text", "; ", "piece", max_parts=2)
    assert_rows(exploded_df, [(0, 1, "a"), (0, 2, "b; c"), (1, 2, "d"), (2, 1, "e")])


def test_pack_lists_uses_two_separators_and_propagates_nulls(spark):
    members = reshape.records(
        [("F1", "a", "x"), ("F1", "b", None), ("F2", "c", "y")],
        ("family", "id", "kind"),
    )
    packed_df = spark.range(1).select(
        *reshape.pack_lists(members, "family", ["id", "kind"], "; ", " or ")
    )
    assert_rows(packed_df, [("F1 or F2", "a; b or c", None)])


def test_tables_are_unioned_and_pivoted(left, right):
    unioned_df = reshape.union_tagged(
        {"l": left.filter("value > 1"), "r": right}, "side"
    )
    pivoted_df = pivot_results(
        unioned_df, ["key"], "side", {"l": "left", "r": "right"}, {"value": "_value"}
    )
    assert pivoted_df.columns == ["key", "left_value", "right_value"]
    assert_rows(pivoted_df, [("a", 2, 1), ("b", 3, None), ("c", None, 5), (None, 4, 4)])


def test_items_differing_only_by_case_or_dots_get_distinct_columns(spark):
    df = literal_table(
        spark,
        [(1, "p.A"), (1, "p.A"), (1, "P_a"), (2, "p.a"), (3, None)],
        "key int, item string",
    )
    vocabulary = indicators.build_vocabulary(df, "item")
    item_by_column = dict(
        indicators.with_column_names(vocabulary, "item")
        .orderBy("index")
        .select("column_name", "item")
        .collect()
    )
    assert item_by_column == {
        "item_p_a_0": "P_a",
        "item_p_a_1": "p.A",
        "item_p_a_2": "p.a",
    }
    assert_rows(
        indicators.dense_matrix(df, "key", "item", item_by_column),
        [(1, 1, 1, 0), (2, 0, 0, 1), (3, 0, 0, 0)],
    )
    sparse_df = indicators.sparse_matrix(df, "key", "item", vocabulary)
    assert_rows(
        sparse_df,
        [(1, 3, [0, 1], ["P_a", "p.A"]), (2, 3, [2], ["p.a"]), (3, 3, [], [])],
    )
