"""Tests for join fan-out at default session settings: a synthetic patient's few thousand rows become millions."""

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from cohortloom.plans.cleaning.analysis import (
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.sqltext import load_statement
from tests.support.compare import run_sql
from tests.support.extracts import write_extracts
from tests.support.settings import NO_BROADCAST_CONF, settings

N_TASKS = 8
CHECKSUM = (
    "sum(manifest_rid * request_rid % 1009 * registry_rid % 1013 * status_rid % 1019)"
)


@pytest.mark.parametrize(
    ("copies", "joins"),
    [
        ({"manifest": 2000, "vital_status": 2000}, NO_BROADCAST_CONF),
        (
            {
                "manifest": 30,
                "samples_selected": 30,
                "registry": 30,
                "vital_status": 30,
            },
            {},
        ),
    ],
    ids=["two tables, shuffled", "four tables, broadcast"],
)
def test_analysis_partitions_stay_balanced_under_join_fan_out(
    spark, tmp_path, copies, joins
):
    def make_row(mrn):
        return {
            "mrn": mrn,
            "study_id": "Lymphoma_1",
            "tumor_id": 1,
            "source_sample_id": mrn,
            "sample_id_germline": mrn,
        }

    tables = ("manifest", "samples_selected", "registry", "vital_status")
    mrns_by_table = {
        table: [*map(str, range(2000)), *["0"] * copies.get(table, 0)]
        for table in tables
    }
    folder = write_extracts(
        tmp_path,
        **{table: list(map(make_row, mrns)) for table, mrns in mrns_by_table.items()},
    )
    with settings(spark, joins):
        analysis = build_analysis_table(
            **read_analysis_inputs(spark, folder)
        ).withColumn("task", spark_partition_id())
        _, counts, checksums = zip(
            *analysis.groupBy("task").agg(count("*"), expr(CHECKSUM)).collect(),
            strict=True,
        )
    assert max(counts) <= 2 * sum(counts) / N_TASKS
    (expected,) = run_sql(
        f"SELECT count(*), {CHECKSUM} FROM ({load_statement('analysis_table')})", folder
    ).to_pylist()
    assert [sum(counts), sum(checksums)] == list(expected.values())
