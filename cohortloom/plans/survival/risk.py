"""Compare BMI and body composition as predictors of survival."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.models.cox import fit_cox
from cohortloom.models.crossval import FOLD, fit_by_fold, linear_scores
from cohortloom.models.design import Model
from cohortloom.operators.concordance import concordance
from cohortloom.plans.features.folds import (
    COMPOSITION_PREDICTORS,
    FOLD_INPUTS,
    N_FOLDS,
    RIDGE_PENALTY,
    assign_folds,
)
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import ENDPOINT, EVENT, TIME
from cohortloom.plans.survival.grid import COVARIATES
from cohortloom.sources.snapshots import Snapshots

SCORES = {
    "bmi_score": (*COVARIATES, "bmi"),
    "composition_score": (*COVARIATES, *COMPOSITION_PREDICTORS),
}
PREDICTORS = (*COVARIATES, "bmi", *COMPOSITION_PREDICTORS)


def score_mortality_risk(features: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return each patient's two out-of-fold log hazards, and save the fold models and each score's concordance."""
    patients = assign_folds(features, ENDPOINT, PREDICTORS)
    models = fit_by_fold(patients, _fit, EVENT, SCORES, N_FOLDS)
    scored = patients.withColumns(linear_scores(models)).select(
        "mrn", FOLD, *ENDPOINT, *SCORES
    )
    unpivoted = scored.unpivot([FOLD, *ENDPOINT], list(SCORES), "score", "risk")
    metrics = concordance(unpivoted, ["score"], *ENDPOINT, "risk", within=[FOLD])
    snapshots.save_all(
        {"survival_risk_models": models, "survival_risk_quality": metrics}
    )
    return scored


def survival_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Compute two cross-validated mortality risk scores, one from BMI and one from body composition."""
    features = read_features(spark, input_dir, [*FOLD_INPUTS, *ENDPOINT, *PREDICTORS])
    return score_mortality_risk(features, Snapshots(spark, output_dir, run_date))


def _fit(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    return fit_cox(rows, TIME, models, ridge=RIDGE_PENALTY)
