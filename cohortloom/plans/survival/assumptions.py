"""Test the proportional hazards assumption for the published hazard ratios."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.models.design import required_columns
from cohortloom.models.proportionality import check_proportional_hazards
from cohortloom.plans.codebook import MODEL_LEVELS
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import TIME
from cohortloom.plans.survival.grid import ADJUSTED_MODELS


def proportional_hazards_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test every term of every adjusted survival model for a time-varying hazard ratio."""
    models = list(ADJUSTED_MODELS.values())
    features = read_features(spark, input_dir, [TIME, *required_columns(models)])
    return check_proportional_hazards(features, TIME, models, MODEL_LEVELS)
