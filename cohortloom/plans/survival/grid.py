"""Cox model grids: univariable models and models adjusted for age, sex and CH status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.formatting import is_significant
from cohortloom.models.cox import fit_cox
from cohortloom.models.design import Model, required_columns
from cohortloom.plans.codebook import MODEL_LEVELS
from cohortloom.plans.features.composition import INDEX_BY_TISSUE, PROPORTIONS
from cohortloom.plans.features.exposures import TISSUE_COLUMNS
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import EVENT, TIME

COVARIATES = ("age_at_diagnosis_num", "sex", "ch_status")
SCREENING_SECTIONS = {
    "Clinical": ("age_at_diagnosis_num", "sex", "race", "ch_status", "bmi", "bmi_cat"),
    "1-SD normalized Indexed features": (
        "smi_sdhr",
        "sarcopenia",
        "muscle_hu_sdhr",
        "myosteatosis",
        "vat_cm2_index_sdhr",
        "sat_cm2_index_sdhr",
        "imat_cm2_index_sdhr",
        "tat_cm2_index_sdhr",
    ),
    "1-SD normalized Tissue proportion": tuple(f"{name}_sdhr" for name in PROPORTIONS),
}
SINGLE_EXPOSURES = (
    *TISSUE_COLUMNS,
    "bmi",
    "bmi_cat",
    "tat_cm2_index_sdhr",
    "v_s_ratio",
    "visceral_obesity",
    "sarcopenia",
    "myosteatosis",
)
# Terms each adjusted model adds to the covariates. Proportions sum to 1, so the last one is aliased (collinear).
ADDED_TERMS = {
    "reduced": (),
    "all_index": (
        "smi_sdhr",
        "sat_cm2_index_sdhr",
        "vat_cm2_index_sdhr",
        "imat_cm2_index_sdhr",
    ),
    "all_proportion": (
        "sat_proportion_sdhr",
        "vat_proportion_sdhr",
        "imat_proportion_sdhr",
        "muscle_proportion_sdhr",
    ),
    **{exposure: (exposure,) for exposure in SINGLE_EXPOSURES},
}
TERTILE_EXPOSURES = tuple(
    f"{name}_tertcat"
    for name in (*INDEX_BY_TISSUE.values(), "v_s_ratio", "tat_cm2", *PROPORTIONS)
)

SCREENING_MODELS = tuple(
    Model(EVENT, [variable], {"section": section, "section_order": order})
    for order, (section, variables) in enumerate(SCREENING_SECTIONS.items(), 1)
    for variable in variables
)
ADJUSTED_MODELS = {
    name: Model(EVENT, [*COVARIATES, *terms], {"model": name})
    for name, terms in ADDED_TERMS.items()
}
TERTILE_MODELS = tuple(
    Model(
        EVENT,
        [*(COVARIATES if adjusted else ()), exposure],
        {"exposure": exposure, "adjusted": adjusted},
    )
    for exposure in TERTILE_EXPOSURES
    for adjusted in (False, True)
)


def estimate_hazard_ratios(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Estimate hazard ratios with Wald confidence intervals, plus patient and death counts per level."""
    fitted = fit_cox(features, TIME, models, MODEL_LEVELS)
    return fitted.drop("model_n", "model_events", "deviance").withColumn(
        "significant", is_significant()
    )


def estimate_both_grids(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate hazard ratios for the screening and adjusted models, sharing one sort and each pass over the data."""
    default_tags = {"section": "", "section_order": 0, "model": ""}
    models = [
        Model(EVENT, m.terms, default_tags | m.tags)
        for m in (*SCREENING_MODELS, *ADJUSTED_MODELS.values())
    ]
    fitted = estimate_hazard_ratios(features, models)
    return fitted.filter("model = ''").drop("model"), fitted.filter("model != ''").drop(
        "section", "section_order"
    )


def fit_from_extracts(
    spark: SparkSession, input_dir: str, models: Sequence[Model]
) -> DataFrame:
    """Run `estimate_hazard_ratios` on only the feature columns the models require."""
    return estimate_hazard_ratios(
        read_features(spark, input_dir, [TIME, *required_columns(models)]), models
    )


def cox_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a univariable Cox model of overall survival on BMI category."""
    return fit_from_extracts(spark, input_dir, [Model(EVENT, ["bmi_cat"])]).drop(
        "significant"
    )


def cox_univariable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a univariable Cox model for each of eighteen clinical and body-composition variables."""
    return fit_from_extracts(spark, input_dir, SCREENING_MODELS)


def cox_adjusted_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the eighteen adjusted survival models, from covariates only to all four tissues together."""
    return fit_from_extracts(spark, input_dir, list(ADJUSTED_MODELS.values()))


def cox_tertile_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit Cox models on body-composition tertiles (Low, Medium, High) to detect non-linear effects."""
    fitted = fit_from_extracts(spark, input_dir, TERTILE_MODELS)
    return fitted.filter("variable = exposure").drop("variable", "significant")
