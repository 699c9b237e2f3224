"""Kaplan-Meier curves and the log-rank test, computed from cumulative counts over distinct times."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    log1p,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cohortloom.functions.tails import chi_square_upper
from cohortloom.operators.comparisons import apply_statistic_udf
from cohortloom.operators.ordered import OrderedGroups

# Fixed-point unit for summing log-survival, so that summation order cannot make a curve
# increase. The sum fits in 64 bits for any possible number of patients.
LOG_UNIT = 2.0**-57
# Survival within this tolerance of 0.5 counts as having reached the median.
MEDIAN_TOLERANCE = 1e-9
SINGULARITY_TOLERANCE = 1e-12


def survival_curves(
    rows: DataFrame, keys: Sequence[str], time: str, event: str
) -> DataFrame:
    """Return n_risk, n_event, n_censored, survival and Greenwood's std_error per group and distinct time.

    `event` is 1 or 0; rows with a null time or event are excluded. A censored row still counts as
    at risk at its censoring time.
    """
    return life_table(rows, keys, time, event).drop(
        "survival_before", "greenwood", "greenwood_so_far"
    )


def life_table(
    rows: DataFrame, keys: Sequence[str], time: str, event: str, **extra_aggs: Column
) -> DataFrame:
    """Return the `survival_curves` output plus the intermediate columns that other estimators need.

    These are `survival_before` (survival just before each time), the `greenwood` term, its cumulative sum
    `greenwood_so_far`, and one column per entry of `extra_aggs`, aggregated per group and time.
    """
    extra_agg_cols = [agg_expr.alias(name) for name, agg_expr in extra_aggs.items()]
    counts = (
        rows.filter(isnotnull(time) & isnotnull(event))
        .groupBy(*keys, time)
        .agg(
            count("*").alias("leaving"),
            count_if(col(event) == 1).alias("n_event"),
            *extra_agg_cols,
        )
    )
    ordered_groups = OrderedGroups(counts, keys, [time])
    at_risk = col("n_risk").cast("double")
    deaths = col("n_event")
    has_survivors = deaths < col("n_risk")
    increments = (
        ordered_groups.running_totals(counts, ["leaving"])
        .withColumn("n_risk", expr("leaving_total - leaving_so_far + leaving"))
        .withColumns(
            {
                "log_step": when(has_survivors, log1p(-deaths / at_risk) / LOG_UNIT)
                .otherwise(0)
                .cast("bigint"),
                "greenwood": when(
                    has_survivors, deaths / (at_risk * (at_risk - deaths))
                ).otherwise(0),
            }
        )
    )
    survival = when(has_survivors, exp(col("log_step_so_far") * LOG_UNIT))
    return ordered_groups.running_totals(increments, ["log_step", "greenwood"]).select(
        *keys,
        time,
        "n_risk",
        "n_event",
        (col("leaving") - deaths).alias("n_censored"),
        survival.otherwise(0.0).alias("survival"),
        (survival * sqrt("greenwood_so_far")).alias("std_error"),
        exp(expr("log_step_so_far - log_step") * LOG_UNIT).alias("survival_before"),
        "greenwood",
        "greenwood_so_far",
        *extra_aggs,
    )


def survival_landmarks(
    curves: DataFrame, keys: Sequence[str], time: str, landmarks: Sequence[int]
) -> DataFrame:
    """Summarise each curve as n, n_event, `median` time and `survival_<landmark>` (null beyond follow-up)."""
    time, survival = col(time), col("survival")
    landmark_aggs = [
        when(F.max(time) >= t, F.min(when(time <= t, survival).otherwise(1.0))).alias(
            f"survival_{t}"
        )
        for t in landmarks
    ]
    return curves.groupBy(*keys).agg(
        F.max("n_risk").alias("n"),
        F.sum("n_event").alias("n_event"),
        F.min(when(survival <= 0.5 + MEDIAN_TOLERANCE, time)).alias("median"),
        *landmark_aggs,
    )


def log_rank(
    rows: DataFrame, keys: Sequence[str], arm: str, n_arms: int, time: str, event: str
) -> DataFrame:
    """Run a log-rank test per key, comparing survival between arms numbered 1 to `n_arms`.

    Returns n, n_event, statistic, df and p_value; the last three are null if fewer than two arms
    have a positive expected event count or the covariance matrix is singular.
    """
    arms = range(1, n_arms + 1)
    is_event = col(event) == 1
    counts = (
        rows.filter(isnotnull(time) & isnotnull(event) & col(arm).between(1, n_arms))
        .groupBy(*keys, time)
        .agg(
            *[count_if(col(arm) == i).alias(f"leaving_{i}") for i in arms],
            *[count_if((col(arm) == i) & is_event).alias(f"deaths_{i}") for i in arms],
        )
    )
    risk_table = (
        OrderedGroups(counts, keys, [time])
        .running_totals(counts, [f"leaving_{i}" for i in arms])
        .withColumns(
            {
                f"at_risk_{i}": expr(
                    f"leaving_{i}_total - leaving_{i}_so_far + leaving_{i}"
                )
                for i in arms
            }
        )
        .withColumns(
            {
                name: sum(col(f"{name}_{i}") for i in arms)
                for name in ("leaving", "deaths", "at_risk")
            }
        )
    )
    deaths = col("deaths")
    at_risk = col("at_risk").cast("double")
    risk_fraction = {i: col(f"at_risk_{i}") / at_risk for i in arms}
    variance_factor = zeroifnull(try_divide(deaths * (at_risk - deaths), at_risk - 1))
    covariance = [
        F.sum(variance_factor * risk_fraction[i] * (int(i == j) - risk_fraction[j]))
        for i, j in product(arms, arms)
    ]
    test_results = (
        risk_table.groupBy(*keys)
        .agg(
            F.sum("leaving").alias("n"),
            F.sum(deaths).alias("n_event"),
            array(*[F.sum(f"deaths_{i}") for i in arms]).alias("observed"),
            array(*[F.sum(deaths * risk_fraction[i]) for i in arms]).alias("expected"),
            array(*covariance).alias("covariance"),
        )
        .withColumn(
            "statistic",
            apply_statistic_udf(_quadratic_form, "observed", "expected", "covariance"),
        )
        .withColumn(
            "df", when(isnotnull("statistic"), size(array_remove("expected", 0.0)) - 1)
        )
    )
    p_value = apply_statistic_udf(chi_square_upper, "statistic", "df").alias("p_value")
    return test_results.select(*keys, "n", "n_event", "statistic", "df", p_value)


def _quadratic_form(
    observed: np.ndarray, expected: np.ndarray, covariance: np.ndarray
) -> float | None:
    arm_indices = np.flatnonzero(expected > 0)[1:]
    covariance = covariance.reshape(len(expected), -1)[np.ix_(arm_indices, arm_indices)]
    if not len(arm_indices) or np.linalg.matrix_rank(
        covariance, rtol=SINGULARITY_TOLERANCE
    ) < len(arm_indices):
        return None
    residuals = (observed - expected)[arm_indices]
    return residuals @ np.linalg.solve(covariance, residuals)
