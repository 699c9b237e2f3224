"""Tests for the selection bias comparison between selected and other eligible patients."""

import pytest

from cohortloom.plans.selection.bias import selection_bias


def test_uses_rank_sum_for_numeric_variables_and_excludes_identifiers(spark, small_dir):
    methods = dict(
        selection_bias(spark, small_dir).select("variable", "method").collect()
    )
    rank_sum_variables = {
        name for name, method in methods.items() if method == "rank_sum"
    }
    assert rank_sum_variables == {"age_at_diagnosis_num", "survival_time_in_months"}
    assert "ethnicity_src_desc" in methods and "mrn" not in methods
