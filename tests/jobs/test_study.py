"""End-to-end tests for the study pipeline, covering failure recovery and published outputs."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom.functions.levels import get_levels
from cohortloom.plans.codebook import LABELS
from cohortloom.plans.regression.grid import odds_ratios
from cohortloom.plans.selection.cohorts import load_cohorts
from cohortloom.plans.selection.profile import profile_saved_cohorts
from cohortloom.plans.study.report import (
    report_labels,
    report_on_snapshot,
    study_report,
)
from cohortloom.plans.study.run import STAGES, completed_stages, study_run
from cohortloom.plans.survival.grid import cox_adjusted_grid, cox_univariable
from cohortloom.sources.csv_files import read_csv_copy
from cohortloom.sources.schemas import SchemaError
from cohortloom.sources.snapshots import MissingSnapshotError, Snapshots
from tests.support.compare import assert_rows
from tests.support.extracts import build_arrow_extract, write_extracts
from tests.support.faults import stopping_at, get_file_mtimes

RUN_DATE = dt.date(2025, 1, 31)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    """Return the snapshots of a run that failed while writing the feature table and was then resumed."""
    output_dir = tmp_path_factory.mktemp("study")
    snapshots = Snapshots(spark, str(output_dir), RUN_DATE)
    Snapshots(spark, str(output_dir), dt.date(2024, 1, 1)).save(
        "feature_table", spark.range(1)
    )
    with stopping_at("feature_table/snapshot_date"):
        study_run(spark, small_dir, str(output_dir), RUN_DATE)
    assert completed_stages(snapshots) == list(STAGES[:3])

    mtimes_before = get_file_mtimes(output_dir / "analysis_table")
    study_run(spark, small_dir, str(output_dir), RUN_DATE)
    assert get_file_mtimes(output_dir / "analysis_table") == mtimes_before
    return snapshots


@pytest.mark.parametrize("job", [odds_ratios, cox_adjusted_grid, cox_univariable])
def test_published_models_match_standalone_jobs(spark, small_dir, published, job):
    assert_rows(published.load(job.__name__), job(spark, small_dir), 1e-7)


def test_report_counts_match_published_tables(published):
    for table_name, n_rows, n_significant, cohort_rows in published.load(
        "study_report"
    ).collect():
        pdf = pq.read_table(published.path(table_name)).to_pandas()
        assert (n_rows, n_significant) == (
            len(pdf),
            (pdf.p_value < 0.05).sum() if "p_value" in pdf else None,
        )
        assert cohort_rows == pq.read_table(published.path("feature_table")).num_rows


def test_publishes_labels_and_group_sizes(published):
    features = published.load("feature_table").toPandas()
    sizes = [int(features.ch_status.eq(level).sum()) for level in ("No CH", "CH")]
    assert_rows(
        published.load("report_group_sizes").select("n_overall", "n_no_ch", "n_ch"),
        [(sum(sizes), *sizes)],
    )
    expected_carriers = (
        "TET2",
        int(features[features.ch_status.notna()].mutation_gene_tet2.sum()),
        sum(sizes),
    )
    assert_rows(
        published.load("report_gene_carriers").where("gene = 'TET2'"),
        [expected_carriers],
    )
    labels_by_name = {
        row.name: row for row in published.load("report_labels").collect()
    }
    assert (
        len(labels_by_name) == 39 and labels_by_name["smi_sdhr"].label == LABELS["smi"]
    )
    assert labels_by_name["CH"] == ("group", "CH", f"CH, N = {sizes[1]}", sizes[1])
    assert all(
        row.n == features[row.name].count()
        for row in labels_by_name.values()
        if row.kind == "variable"
    )


def test_report_requires_snapshot_and_does_not_modify_it(
    spark, small_dir, empty_dir, published, tmp_path
):
    with pytest.raises(
        MissingSnapshotError, match="analysis_table has no snapshot of 2025-01-31"
    ):
        study_report(spark, empty_dir, str(tmp_path), RUN_DATE)
    Snapshots(spark, str(tmp_path), RUN_DATE).save(
        "analysis_table", published.load("analysis_table")
    )
    mtimes_before = get_file_mtimes(tmp_path / "analysis_table")
    study_report(spark, empty_dir, str(tmp_path), RUN_DATE)
    assert_rows(
        report_labels(spark, small_dir, str(tmp_path), RUN_DATE),
        published.load("report_labels"),
    )
    assert get_file_mtimes(tmp_path / "analysis_table") == mtimes_before


def test_snapshots_preserve_categorical_level_order(published):
    assert get_levels(load_cohorts(published), "bmi_cat") == (
        "Underweight",
        "Healthy",
        "Overweight",
        "Obese",
    )
    assert get_levels(published.load("analysis_table"), "ch_status") == ("No CH", "CH")


@pytest.mark.parametrize("destination", ["project", "shared"])
def test_exports_analysis_table_to_both_csv_destinations(spark, published, destination):
    analysis_df = published.load("analysis_table")
    csv_df = read_csv_copy(
        spark,
        f"{published.folder}/csv/{destination}/analysis_table_20250131",
        analysis_df.schema,
    )
    assert_rows(csv_df, analysis_df.replace(["", "NA"], None))


def test_reports_raise_on_missing_or_invalid_snapshot(spark, small_dir, tmp_path):
    with pytest.raises(
        MissingSnapshotError, match="contrast_cohort has no snapshot of 2025-01-31"
    ):
        profile_saved_cohorts(spark, str(tmp_path), RUN_DATE)
    with pytest.raises(
        MissingSnapshotError, match="analysis_table has no snapshot of 2025-01-31"
    ):
        report_on_snapshot(spark, small_dir, str(tmp_path), RUN_DATE)
    Snapshots(spark, str(tmp_path), RUN_DATE).save("analysis_table", spark.range(1))
    with pytest.raises(SchemaError, match="lacks the columns: call_rid"):
        report_on_snapshot(spark, small_dir, str(tmp_path), RUN_DATE)


def test_missing_extract_column_fails_before_writing_output(spark, tmp_path):
    input_dir = write_extracts(tmp_path / "inputs")
    pq.write_table(
        build_arrow_extract("body_comp", []).drop_columns("muscle_hu"),
        f"{input_dir}/body_comp.parquet",
    )
    with pytest.raises(SchemaError, match="body_comp lacks the columns: muscle_hu"):
        study_run(spark, input_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_publishes_all_tables_for_empty_input(spark, empty_dir):
    row_counts = dict(
        study_report(spark, empty_dir).select("result", "n_rows").collect()
    )
    assert len(row_counts) == 16
    expected_counts = {
        "kaplan_meier": 0,
        "log_rank_test": 2,
        "forest_odds_ratios": 32,
        "cox_univariable": 25,
    }
    assert expected_counts.items() <= row_counts.items()
