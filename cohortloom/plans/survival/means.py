"""Restricted mean survival time (RMST) at one, three and five years. Does not assume proportional hazards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, hypot, struct, when

from cohortloom.functions.levels import recode
from cohortloom.models.tidy import WALD_Z
from cohortloom.operators.restricted_means import restricted_means
from cohortloom.plans.codebook import LEVELS
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import (
    BY_VARIABLES,
    CURVE_KEYS,
    ENDPOINT,
    explode_curve_groups,
)
from cohortloom.scratch import checkpoint

HORIZON_MONTHS = (12, 36, 60)


def compare_restricted_means(features: DataFrame) -> DataFrame:
    """Compute RMST in months and its difference from the baseline level, per horizon and BMI category or CH status.

    The difference has a 95% confidence interval. It is null for the baseline itself and where either mean is null.
    """
    means = checkpoint(
        restricted_means(
            explode_curve_groups(features), CURVE_KEYS, *ENDPOINT, HORIZON_MONTHS
        )
    )
    is_baseline = col("level") == recode(
        "by_variable", {name: LEVELS[name][0] for name in BY_VARIABLES}
    )
    # Small enough to broadcast: at most one row per variable and horizon.
    baselines = means.filter(is_baseline).select(
        "by_variable", "horizon", struct("mean", "std_error").alias("base")
    )
    difference = when(~is_baseline, col("mean") - col("base.mean"))
    margin = WALD_Z * hypot("std_error", "base.std_error")
    return means.join(broadcast(baselines), ["by_variable", "horizon"], "left").select(
        *CURVE_KEYS,
        col("horizon").alias("horizon_months"),
        "n",
        "n_event",
        col("mean").alias("mean_months"),
        "std_error",
        difference.alias("difference"),
        (difference - margin).alias("conf_low"),
        (difference + margin).alias("conf_high"),
    )


def restricted_mean_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare restricted mean survival time at one, three and five years by BMI category and by CH status."""
    return compare_restricted_means(
        checkpoint(read_features(spark, input_dir, [*ENDPOINT, *BY_VARIABLES]))
    )
