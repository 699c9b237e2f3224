"""Summary statistics and significance tests for each study variable by CH status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.stratified import TwoGroupComparison, Variables
from cohortloom.plans.codebook import LEVELS, SLICE_MEASURES
from cohortloom.plans.features.composition import INDEXES, PROPORTIONS
from cohortloom.plans.features.table import read_features
from cohortloom.scratch import checkpoint

CONTINUOUS = (
    "age_at_diagnosis_num",
    "survival_time_in_months",
    "os_months",
    "bmi",
    "bsa_du_bois",
    "weight_kg",
    "height_m",
    *SLICE_MEASURES,
    "tat_cm2",
    "v_s_ratio",
    *INDEXES,
    *PROPORTIONS,
)
CATEGORICAL = (
    "sex",
    "race",
    "race_cr_src_desc_1",
    "ethnicity_src_desc",
    "histology_desc",
    "bmi_cat",
    "bsa_cat",
    "myosteatosis",
    "visceral_obesity",
    "sarcopenia",
    "os_event",
)
STUDY_VARIABLES = Variables(
    CONTINUOUS,
    CATEGORICAL,
    always_shown={name: LEVELS[name] for name in ("race", "bmi_cat", "myosteatosis")},
    dichotomous={"os_event": "1"},
)


def compare_by_ch_status(
    features: DataFrame, variables: Sequence[str]
) -> TwoGroupComparison:
    """Compare patients without and with CH on the given study variables."""
    return TwoGroupComparison(features, "ch_status", STUDY_VARIABLES.among(variables))


def summary_continuous(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact quartiles, spread and missing count of each continuous variable, by CH status."""
    return _load_comparison(spark, input_dir, CONTINUOUS).continuous_summary()


def summary_categorical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and percentage of every level of each categorical variable, by CH status."""
    return _load_comparison(spark, input_dir, CATEGORICAL).categorical_summary()


def rank_sum_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each continuous variable for a difference by CH status using the Wilcoxon rank-sum test."""
    results = _load_comparison(spark, input_dir, CONTINUOUS).rank_sum_tests()
    return results.withColumnsRenamed({"n_first": "n_no_ch", "n_second": "n_ch"})


def chi_square_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each categorical variable for association with CH status using Pearson's chi-square test."""
    return _load_comparison(spark, input_dir, CATEGORICAL).chi_square_tests()


def fisher_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each categorical variable against CH status using Fisher's exact test, which suits sparse tables."""
    return _load_comparison(spark, input_dir, CATEGORICAL).fisher_tests()


def _load_comparison(
    spark: SparkSession, input_dir: str, variables: Sequence[str]
) -> TwoGroupComparison:
    return compare_by_ch_status(
        checkpoint(read_features(spark, input_dir, ["ch_status", *variables])),
        variables,
    )
