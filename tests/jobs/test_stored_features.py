"""Tests for building the feature table from a materialized analysis table."""

from cohortloom.plans.cleaning.analysis import (
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.features import table
from cohortloom.plans.features.mutations import link_latest_calls
from cohortloom.scratch import columnar_copy
from tests.support.compare import assert_rows


def test_materialized_analysis_table_yields_same_features_without_copy(
    spark, small_dir, monkeypatch
):
    extracts = read_analysis_inputs(spark, small_dir)
    analysis_df = columnar_copy(build_analysis_table(**extracts))
    calls_df = link_latest_calls(extracts["ch_calls"], extracts["manifest"])
    columns = [
        "mrn",
        "manifest_rid",
        "ch_status",
        "n_mutations",
        "smi_tertcat",
        "smi_sdhr",
    ]
    expected_df = table.build_feature_table(analysis_df, calls_df, columns)

    copied_columns = []
    monkeypatch.setattr(
        table,
        "columnar_copy",
        lambda df: copied_columns.extend(df.columns) or columnar_copy(df),
    )
    assert_rows(
        table.build_feature_table(analysis_df, calls_df, columns, is_stored=True),
        expected_df,
    )
    assert copied_columns == ["mrn", "statuses", "n_mutations"]
