"""Physical plan tests that catch performance problems that run times on small inputs would not reveal."""

import re

import pytest

from cohortloom.cli import find_jobs
from cohortloom.plans.cleaning.analysis import (
    build_analysis_table,
    read_analysis_inputs,
)
from tests.support.settings import NO_BROADCAST_CONF, SMALL_SEGMENTS_CONF, settings

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a job's physical plan with every table treated as large."""

    def explain(name):
        with settings(
            spark,
            NO_BROADCAST_CONF
            | SMALL_SEGMENTS_CONF
            | {"spark.sql.maxMetadataStringLength": "2000"},
        ):
            JOBS[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "fill_heights",
        "body_size_at_every_scan",
        "germline_specimen",
        "reading_summary_by_year",
    ],
)
def test_ordered_operations_partition_by_segment_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"Exchange hashpartitioning\([^)]*_segment", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "name", ["scan_vitals", "patient_timeline", "vitals_id_contains", "patient_calls"]
)
def test_lookups_salt_hot_keys(plan_of, name):
    assert re.search(r"Exchange hashpartitioning\([^)]*_salt", plan_of(name))


def test_top_row_per_group_is_reduced_map_side_before_single_shuffle(plan_of):
    for name, partial_pattern in (
        ("treatment_vitals", "partial_min"),
        ("latest_slice", "WindowGroupLimit .*Partial"),
    ):
        _, map_side_plan = plan_of(name).split("Exchange")
        assert re.search(partial_pattern, map_side_plan)


def test_analysis_table_scans_slices_once(spark, awkward_dir, any_segments, capsys):
    # Disable AQE because an adaptive plan shows reused exchanges only after execution.
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        build_analysis_table(**read_analysis_inputs(spark, awkward_dir)).explain()
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*slice_name", capsys.readouterr().out))
        == 1
    )


def test_selection_stays_partitioned_by_patient_without_skew(spark, small_dir, capsys):
    with settings(spark, NO_BROADCAST_CONF):
        JOBS["combined_scan_cohort"](spark, small_dir).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((?!charge_service_desc)([^)]*)",
        capsys.readouterr().out,
    )
    assert sorted(re.findall(r"(\w+)#", keys) for keys in shuffles) == [
        *[["mrn"]] * 4,
        ["mrn", "_time"],
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "StringContains(study_id,Lymphoma_)" in plan_of("link_samples")
    read_schemas = "".join(re.findall("ReadSchema: .*", plan_of("bmi_category_counts")))
    assert "histology_desc" in read_schemas and not re.search(
        "drug_given|sample_id|stage_", read_schemas
    )
