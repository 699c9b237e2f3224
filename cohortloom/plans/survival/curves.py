"""Survival curves for the study cohort, and for the full registry as a benchmark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, ifnull, inline, lit, upper

from cohortloom.functions.levels import level_position
from cohortloom.operators.curves import log_rank, survival_curves, survival_landmarks
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import literal_table, records
from cohortloom.operators.skew import lookup_join
from cohortloom.plans.cleaning.analysis import survival_endpoint
from cohortloom.plans.codebook import LEVELS
from cohortloom.plans.features.table import read_features
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extracts

TIME = "os_months"
EVENT = "os_event"
ENDPOINT = (TIME, EVENT)
BY_VARIABLES = ("bmi_cat", "ch_status")
CURVE_KEYS = ("by_variable", "level")
LANDMARK_MONTHS = (12, 60)


def explode_curve_groups(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot BMI category and CH status to one row per non-null level, keeping the endpoint and `extra_cols`."""
    return features.unpivot(
        [*ENDPOINT, *extra_cols], list(BY_VARIABLES), *CURVE_KEYS
    ).filter("level IS NOT NULL")


def estimate_cohort_curves(features: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier curve for each BMI category and each CH status."""
    return survival_curves(explode_curve_groups(features), CURVE_KEYS, *ENDPOINT)


def compare_curves(features: DataFrame) -> DataFrame:
    """Run one log-rank test across BMI categories and one across CH statuses."""
    arms = records(
        [(name, level_position(name, LEVELS[name])) for name in BY_VARIABLES],
        ("by_variable", "arm"),
    )
    n_arms = max(len(LEVELS[name]) for name in BY_VARIABLES)
    test_results = log_rank(
        features.select(*ENDPOINT, inline(arms)),
        ["by_variable"],
        "arm",
        n_arms,
        *ENDPOINT
    )
    all_variables = literal_table(
        features.sparkSession, [(name,) for name in BY_VARIABLES], "by_variable string"
    )
    return all_variables.join(test_results, "by_variable", "left").fillna(
        0, ["n", "n_event"]
    )


def survival_by_stage(registry: DataFrame, vital_status: DataFrame) -> DataFrame:
    """Estimate median, one-year and five-year survival per site and stage, using each patient's latest contact."""
    contacts = vital_status.filter("date_of_last_contact IS NOT NULL")
    latest_contacts = first_per_key(
        contacts, ["mrn"], [desc("date_of_last_contact"), "rid"]
    ).drop("rid")
    groups = {
        "site": "primary_site_region_desc",
        "stage": "stage_tnm_cs_mixed_group_desc",
    }
    tumours = checkpoint(
        lookup_join(registry, latest_contacts, ["mrn"])
        .withColumns(
            {
                name: ifnull(upper(source_col), lit("NA"))
                for name, source_col in groups.items()
            }
        )
        .withColumns(survival_endpoint())
        .select(*groups, *ENDPOINT)
    )
    curves = survival_curves(tumours, list(groups), *ENDPOINT)
    return survival_landmarks(
        curves, list(groups), TIME, LANDMARK_MONTHS
    ).withColumnRenamed("median", "median_months")


def kaplan_meier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate overall-survival curves by BMI category and by CH status."""
    return estimate_cohort_curves(
        checkpoint(read_features(spark, input_dir, [*ENDPOINT, *BY_VARIABLES]))
    )


def cohort_survival_landmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract median, one-year and five-year survival from the cohort's curves for comparison with the registry."""
    landmarks = survival_landmarks(
        kaplan_meier(spark, input_dir), CURVE_KEYS, TIME, LANDMARK_MONTHS
    )
    return landmarks.withColumnRenamed("median", "median_months")


def log_rank_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether survival differs between BMI categories, and between patients with and without CH."""
    return compare_curves(
        checkpoint(read_features(spark, input_dir, [*ENDPOINT, *BY_VARIABLES]))
    )


def registry_survival_by_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate survival for the full registry by site and stage, as a benchmark for the study cohort."""
    return survival_by_stage(
        **read_extracts(spark, input_dir, "registry", "vital_status")
    )
