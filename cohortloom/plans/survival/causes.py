"""Cause-specific mortality. CH and obesity may raise deaths from heart disease or second cancers, not just lymphoma."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from cohortloom.functions.levels import recode
from cohortloom.models.design import Model
from cohortloom.operators.incidence import cumulative_incidence
from cohortloom.plans.codebook import CAUSES_OF_DEATH, OTHER_CAUSE, RECORDED_CAUSES
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import (
    BY_VARIABLES,
    CURVE_KEYS,
    ENDPOINT,
    EVENT,
    explode_curve_groups,
)
from cohortloom.plans.survival.grid import COVARIATES, estimate_hazard_ratios
from cohortloom.scratch import checkpoint

CAUSE_DESCRIPTION_COLUMN = "cause_of_death_desc"
TERMS = (*COVARIATES, "bmi")


def with_cause(features: DataFrame) -> DataFrame:
    """Add a `cause` category from the cause-of-death description, ignoring case and leading or trailing spaces."""
    mapped_cause = recode(upper(trim(CAUSE_DESCRIPTION_COLUMN)), RECORDED_CAUSES)
    return features.withColumn("cause", coalesce(mapped_cause, lit(OTHER_CAUSE)))


def mortality_by_cause(features: DataFrame) -> DataFrame:
    """Estimate the cumulative incidence of each cause of death by BMI category and by CH status."""
    df = explode_curve_groups(with_cause(features), "cause")
    return cumulative_incidence(df, CURVE_KEYS, *ENDPOINT, "cause", CAUSES_OF_DEATH)


def hazards_by_cause(features: DataFrame) -> DataFrame:
    """Fit one Cox model per cause, censoring other deaths. All models share one sort and each pass over the data."""
    events = {f"died_{index}": cause for index, cause in enumerate(CAUSES_OF_DEATH)}
    outcomes = {
        name: col(EVENT) * (col("cause") == cause).cast("int")
        for name, cause in events.items()
    }
    models = [Model(name, TERMS, {"cause": cause}) for name, cause in events.items()]
    return estimate_hazard_ratios(with_cause(features).withColumns(outcomes), models)


def cause_specific_mortality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the cohort's mortality curves by cause of death, treating the other causes as competing risks."""
    return mortality_by_cause(
        checkpoint(
            read_features(
                spark, input_dir, [*ENDPOINT, *BY_VARIABLES, CAUSE_DESCRIPTION_COLUMN]
            )
        )
    )


def cause_specific_hazards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate cause-specific hazard ratios for CH status and BMI, adjusted for age and sex."""
    return hazards_by_cause(
        read_features(spark, input_dir, [*ENDPOINT, *TERMS, CAUSE_DESCRIPTION_COLUMN])
    )
