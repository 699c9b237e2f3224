"""Cross-validated prediction of CH from age, sex and body composition."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, greatest, least, lit

from cohortloom.models.crossval import FOLD, fit_by_fold, linear_scores
from cohortloom.models.logistic import fit_logistic
from cohortloom.plans.features.folds import (
    COMPOSITION_PREDICTORS,
    FOLD_INPUTS,
    N_FOLDS,
    RIDGE_PENALTY,
    assign_folds,
)
from cohortloom.plans.features.table import read_features
from cohortloom.sources.snapshots import Snapshots

PREDICTORS = ("age_at_diagnosis_num", "sex", "bmi", *COMPOSITION_PREDICTORS)
# Clip the log odds so that an outlier cannot produce a probability of exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def score_ch_risk(features: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return each patient's out-of-fold probability of CH, and save the fold models and their log loss."""
    patients = assign_folds(features, ["ch_status"], PREDICTORS).withColumnRenamed(
        "ch_status", "label"
    )
    models = fit_by_fold(
        patients,
        partial(fit_logistic, ridge=RIDGE_PENALTY),
        "label",
        {"log_odds": PREDICTORS},
        N_FOLDS,
    )
    log_odds = greatest(
        least(linear_scores(models)["log_odds"], lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)
    )
    scored = patients.select(
        "mrn", FOLD, "label", (1 / (1 + exp(-log_odds))).alias("probability")
    )
    metrics = scored.selectExpr(
        "count(*) AS n",
        "-avg(ln(if(label = 1, probability, 1 - probability))) AS log_loss",
    )
    snapshots.save_all({"ch_risk_models": models, "ch_risk_quality": metrics})
    return scored


def ch_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Predict each patient's out-of-fold probability of CH from age, sex, BMI and body composition."""
    features = read_features(spark, input_dir, [*FOLD_INPUTS, "ch_status", *PREDICTORS])
    return score_ch_risk(features, Snapshots(spark, output_dir, run_date))
