"""Tests that salted joins match plain joins while distributing hot keys across partitions."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from cohortloom.operators.fan_out import find_fan_out_keys, tiled_join
from cohortloom.operators.skew import lookup_join
from tests.support.compare import assert_rows
from tests.support.settings import NO_BROADCAST_CONF, settings


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 2000 THEN id END AS key", "id AS rid"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(-3, 1500).selectExpr(
        "if(id = -3, NULL, greatest(id, 0)) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, short_segments, how):
    assert_rows(lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_plain_join_with_skew_in_lookup_or_both_sides(
    spark, rows, short_segments, how
):
    key_expr = "CASE WHEN id < 20 THEN 0 WHEN id < 900 THEN 1500 WHEN id < 920 THEN 1501 WHEN id < 1100 THEN id END AS key"
    skewed_df = spark.range(1200).selectExpr(key_expr, "id AS value")
    assert_rows(
        tiled_join(rows, skewed_df, ["key"], how, "rid", "value"),
        rows.join(skewed_df, "key", how),
    )


def test_fan_out_detection_uses_product_of_key_counts_across_tables(spark):
    # Key 0 has 20 rows in each table, and key 1 has 5,000 in just one. Null keys in later tables never match.
    small_df = spark.range(40).selectExpr("if(id < 20, 0, NULL) AS key")
    large_df = spark.range(5020).selectExpr("if(id < 20, 0, 1) AS key")
    assert not find_fan_out_keys([small_df, large_df, small_df], ["key"]).exist
    hot_keys = find_fan_out_keys(
        [small_df, large_df, small_df, small_df, small_df], ["key"]
    )
    assert_rows(small_df.union(large_df).filter(hot_keys.is_hot).distinct(), [(0,)])


def test_hot_and_null_keys_are_spread_across_all_partitions(
    spark, rows, lookup, short_segments
):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(rows, lookup, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        partition_counts_df = joined_df.groupBy("key").agg(
            count_distinct("task").alias("tasks")
        )
        assert_rows(partition_counts_df.filter("tasks > 1"), [(0, 8), (None, 8)])


def test_mismatched_join_key_types_are_rejected(rows, lookup, short_segments):
    with pytest.raises(ValueError, match="same types"):
        lookup_join(rows, lookup.selectExpr("int(key) AS key"), ["key"])
    with pytest.raises(ValueError, match="same types"):
        tiled_join(
            rows,
            lookup.selectExpr("int(key) AS key", "value"),
            ["key"],
            "left",
            "rid",
            "value",
        )
