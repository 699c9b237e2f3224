"""Data skew tests: tasks stay balanced and results unchanged when one patient or sample has a third of the rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from cohortloom.plans.cleaning.analysis import (
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.cleaning.samples import link_samples
from cohortloom.plans.describe.lymphoid import lymphoid_ch_listing
from cohortloom.plans.features.table import read_features
from cohortloom.plans.selection import specimens
from cohortloom.sources.deliveries import filter_new_deliveries
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.keyed_table import KeyedTable
from tests.support.compare import assert_rows, run_named_statement
from tests.support.extracts import RELEASE_DATES, write_extracts
from tests.support.settings import NO_BROADCAST_CONF, SMALL_SEGMENTS_CONF, settings

N_TASKS = 8
N_PATIENTS = 1200


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | SMALL_SEGMENTS_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


def make_skewed_extracts(folder, hot_table):
    """Write extracts with one row per synthetic patient. In `hot_table`, patient 0 has a third of all rows."""
    patients = [str(number) for number in range(N_PATIENTS)]
    call = {
        "release_date": RELEASE_DATES[0],
        "ch_status": "CH",
        "gene": "TET2",
        "l_ch": True,
    }
    rows = {
        "manifest": [
            {"mrn": mrn, "study_id": "Lymphoma_1", "source_sample_id": mrn}
            for mrn in patients
        ],
        "samples_selected": [
            {"mrn": mrn, "tumor_id": 1, "sample_id_germline": mrn} for mrn in patients
        ],
        "registry": [{"mrn": mrn, "tumor_id": 1} for mrn in patients],
        "vital_status": [{"mrn": mrn, "vital_status": "DEAD"} for mrn in patients],
        "ch_calls": [
            call | {"source_sample_id": mrn} for mrn in [*patients, *["0"] * 40]
        ],
    }
    rows[hot_table] += rows[hot_table][:1] * (N_PATIENTS // 2)
    return write_extracts(folder, **rows)


def collect_and_assert_balanced(df):
    """Collect `df` as an Arrow table, asserting that no partition exceeds twice the mean rows per task."""
    rows = df.withColumn("task", spark_partition_id()).toArrow()
    assert (
        max(Counter(rows["task"].to_pylist()).values()) <= 2 * rows.num_rows / N_TASKS
    )
    return rows.drop_columns("task")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_table_and_listing_stay_balanced_with_skewed_manifest(spark, tmp_path):
    folder = make_skewed_extracts(tmp_path, "manifest")
    expected = run_named_statement("feature_table", folder)
    for columns in (["manifest_rid", "n_mutations"], ["manifest_rid", "variants"]):
        assert_rows(
            collect_and_assert_balanced(read_features(spark, folder, columns)),
            expected.select(columns),
        )
    assert_rows(
        collect_and_assert_balanced(lymphoid_ch_listing(spark, folder)),
        run_named_statement("lymphoid_ch_listing", folder),
    )


@pytest.mark.parametrize("hot_table", ["samples_selected", "registry", "vital_status"])
def test_analysis_table_salts_hot_key_on_right_side_of_join(
    spark, tmp_path, capsys, hot_table
):
    folder = make_skewed_extracts(tmp_path, hot_table)
    analysis = build_analysis_table(**read_analysis_inputs(spark, folder))
    assert "_lookup_salt" in get_query_plan(analysis, capsys)
    assert_rows(
        collect_and_assert_balanced(analysis),
        run_named_statement("analysis_table", folder),
    )
    assert_rows(
        collect_and_assert_balanced(link_samples(spark, folder)),
        run_named_statement("link_samples", folder),
    )


def test_keyed_table_splits_hot_key_across_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["sample"])
    calls = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS sample", "id AS rid")
    table.upsert(calls, "first")
    table.upsert(calls.filter("rid >= 2990").withColumn("rid", -col("rid")), "second")
    assert_rows(
        collect_and_assert_balanced(table.read()),
        calls.selectExpr("sample", "if(rid >= 2990, -rid, rid)"),
    )


def test_oversized_specimen_collection_skips_list_aggregation(
    spark, tmp_path, monkeypatch
):
    sample = {"sample_family_id": "F", "sample_id": "s", "sample_type": "t"}
    folder = write_extracts(
        tmp_path, biobank=[*[sample] * 300, {}, *[sample | {"mrn": "1"}] * 40]
    )
    assert_rows(
        specimens.collapse_specimens(spark, folder),
        run_named_statement("collapse_specimens", folder),
    )
    monkeypatch.setattr(
        specimens, "pack_lists", lambda *_: [size("samples").alias("gathered")]
    )
    assert_rows(
        specimens.collapse_specimens(spark, folder).select("n_samples", "gathered"),
        [(301, 0), (40, 40)],
    )


def test_filter_new_deliveries_does_not_shuffle_file_content(spark, tmp_path, capsys):
    deliveries = [
        {"file_name": f"{n}.xlsx", "delivered_on": dt.date(2025, 1, n), "content": b"x"}
        for n in (1, 2, 3)
    ]
    workbooks = read_extract(
        spark, write_extracts(tmp_path, workbooks=deliveries), "workbooks"
    )
    new_deliveries = filter_new_deliveries(
        workbooks, workbooks.filter("file_name != '2.xlsx'")
    )
    exchanges = [
        node
        for node in get_query_plan(new_deliveries, capsys).split("\n\n")
        if "Exchange" in node.strip().split("\n")[0]
    ]
    assert exchanges and not any("content" in node for node in exchanges)
    assert_rows(new_deliveries.select("file_name", "content"), [("2.xlsx", b"x")])
    assert filter_new_deliveries(workbooks, workbooks) is None
