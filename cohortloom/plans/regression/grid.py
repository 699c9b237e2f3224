"""Logistic models of CH and three gene mutations on BMI and body composition, crude and adjusted."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortloom.functions.formatting import is_significant
from cohortloom.models.design import (
    TermEncoder,
    Model,
    required_columns,
    select_complete_cases,
)
from cohortloom.models.logistic import fit_logistic
from cohortloom.models.tidy import count_levels
from cohortloom.plans.cleaning.analysis import ROW_KEY
from cohortloom.plans.codebook import MODEL_LEVELS, MODELLED_GENES
from cohortloom.plans.features.exposures import TISSUE_COLUMNS
from cohortloom.plans.features.table import read_features

OUTCOMES = ("ch_status", *MODELLED_GENES.values())
EXPOSURES = ("bmi", "bmi_cat", *TISSUE_COLUMNS)
COVARIATES = ("age_at_diagnosis_num", "sex", "race")
MODEL_KEY = ("outcome", "exposure", "adjusted")


def _build_model(outcome: str, exposure: str | None, adjusted: bool) -> Model:
    terms = (*(COVARIATES if adjusted else ()), *([exposure] if exposure else ()))
    return Model(
        outcome,
        terms,
        {"outcome": outcome, "exposure": exposure or "none", "adjusted": adjusted},
    )


CLINICAL_MODEL = _build_model("ch_status", None, adjusted=True)
GRID = (
    CLINICAL_MODEL,
    *[_build_model(*spec) for spec in product(OUTCOMES, EXPOSURES, (False, True))],
)


def estimate_odds_ratios(
    features: DataFrame, models: Sequence[Model] = GRID
) -> DataFrame:
    """Fit the models and return odds ratios with profile-likelihood intervals, including reference levels."""
    fitted = fit_logistic(features, models, MODEL_LEVELS, intervals="profile")
    stat_columns = ("estimate", "conf_low", "conf_high", "p_value")
    return fitted.select(
        *MODEL_KEY,
        "variable",
        "level",
        *stat_columns,
        is_significant().alias("significant"),
        "status",
    )


def compare_subgroup(
    features: DataFrame, variable: str = "race", level: str = "White"
) -> DataFrame:
    """Compare each exposure's adjusted odds ratio within one covariate level to the full-cohort estimate.

    Subgroup models use an outcome that is null outside the subgroup, so both sets of models are
    fitted in the same passes over the data.
    """
    encoder = TermEncoder(features)
    in_subgroup = col(variable) == level
    model_input = features.withColumns(
        {f"{name}_within": when(in_subgroup, encoder.event(name)) for name in OUTCOMES}
    )
    other_covariates = [name for name in COVARIATES if name != variable]
    models = []
    for outcome, exposure in product(OUTCOMES, EXPOSURES):
        tags = {"outcome": outcome, "exposure": exposure}
        models.append(
            Model(
                f"{outcome}_within",
                [*other_covariates, exposure],
                tags | {"is_subgroup": True},
            )
        )
        models.append(
            Model(outcome, [*COVARIATES, exposure], tags | {"is_subgroup": False})
        )
    fitted = fit_logistic(model_input, models, MODEL_LEVELS).filter(
        "variable = exposure AND status != 'reference'"
    )

    join_keys = ["outcome", "exposure", "level"]
    subgroup_estimates = fitted.filter("is_subgroup").selectExpr(
        *join_keys,
        "estimate",
        "std_error",
        "p_value",
        "model_n AS n",
        "model_events AS n_event",
        "status",
    )
    return subgroup_estimates.join(
        fitted.filter("NOT is_subgroup").selectExpr(
            *join_keys, "estimate AS cohort_estimate"
        ),
        join_keys,
    )


def design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the encoded complete cases for the model of CH on age, sex, race and BMI category."""
    model = _build_model("ch_status", "bmi_cat", adjusted=True)
    id_columns = [*ROW_KEY, "mrn"]
    encoded = select_complete_cases(
        read_features(spark, input_dir, [*id_columns, *required_columns([model])]),
        model,
        MODEL_LEVELS,
        id_columns,
    )
    return encoded.toDF(
        *id_columns,
        "outcome",
        "age_at_diagnosis_num",
        "sex_male",
        "race_other",
        "bmi_25_to_30",
        "bmi_30_up",
    )


def logistic_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a logistic model of CH status on age, sex and race."""
    features = read_features(spark, input_dir, required_columns([CLINICAL_MODEL]))
    return _coefficients(fit_logistic(features, [CLINICAL_MODEL], MODEL_LEVELS)).drop(
        *MODEL_KEY
    )


def logistic_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit all 81 logistic models and report their coefficients."""
    return _coefficients(
        fit_logistic(
            read_features(spark, input_dir, required_columns(GRID)), GRID, MODEL_LEVELS
        )
    )


def odds_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the odds ratios of all 81 models, with 95% profile-likelihood intervals."""
    return estimate_odds_ratios(read_features(spark, input_dir, required_columns(GRID)))


def level_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each model's rows and events per level to detect dropped rows and empty cells before fitting."""
    features = read_features(
        spark, input_dir, required_columns(GRID), outside_carriers=True
    )
    return count_levels(features, GRID, MODEL_LEVELS)


def subgroup_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refit the adjusted models in the prespecified subgroup (White patients) and compare to the full cohort."""
    return compare_subgroup(read_features(spark, input_dir, required_columns(GRID)))


def _coefficients(fitted: DataFrame) -> DataFrame:
    stat_exprs = (
        "beta",
        "std_error",
        "estimate",
        "p_value",
        "deviance",
        "model_n AS n",
        "model_events AS n_event",
    )
    return fitted.filter("status != 'reference'").selectExpr(
        *MODEL_KEY, "variable", "level", *stat_exprs, "status"
    )
