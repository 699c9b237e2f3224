"""Comparison tables, publication tables and forest plot data built from the adjusted hazard ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from cohortloom.functions.formatting import cell, p_value_text
from cohortloom.functions.levels import recode
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.results import pivot_results
from cohortloom.plans.codebook import LABELS
from cohortloom.plans.features.exposures import (
    TISSUE_COLUMNS,
    TISSUE_EXPOSURES,
    TISSUE_LABELS,
)
from cohortloom.plans.survival.grid import ADJUSTED_MODELS, fit_from_extracts

BMI_MODELS = ("bmi", "bmi_cat")
FULL_MODELS = {"Indexed": "all_index", "Proportion": "all_proportion"}
# Forest plot facets in display order: one per single-tissue model, then the full model.
FACETS = {"muscle": "SMI", "sat": "SAT", "vat": "VAT", "imat": "IMAT", "full": "Full"}
ALIASED_TERM = "muscle_proportion_sdhr"


def compare_models(adjusted_df: DataFrame) -> DataFrame:
    """Pivot the reduced, four single-tissue and full models into columns, with one row per approach and term."""
    blocks = list(TISSUE_EXPOSURES)
    for approach, full_model in FULL_MODELS.items():
        blocks += [(approach, "reduced", "reduced"), (approach, "full", full_model)]
    layout_df = literal_table(
        adjusted_df.sparkSession, blocks, "approach string, block string, model string"
    )
    return pivot_results(
        adjusted_df.join(layout_df, "model").withColumn(
            "is_reference", col("status") == "reference"
        ),
        ["approach", "variable", "level", "is_reference"],
        "block",
        {block: block for block in ("reduced", *FACETS)},
        {
            "n": "_n",
            "n_event": "_events",
            "estimate": "_hr",
            "conf_low": "_low",
            "conf_high": "_high",
            "p_value": "_p",
        },
    )


def format_bmi_models(adjusted_df: DataFrame) -> DataFrame:
    """Format the two BMI models with labels and cells such as '1.32 (1.10-1.58; p=0.003)'."""
    hr_text = concat(
        cell("{estimate} ({conf_low}-{conf_high}; p=", 2),
        p_value_text("p_value"),
        lit(")"),
    )
    status = col("status")
    return adjusted_df.filter(col("model").isin(*BMI_MODELS)).select(
        "model",
        "variable",
        "level",
        recode("variable", LABELS).alias("label"),
        cell("{n} ({n_event})").alias("counts"),
        when(status == "reference", "Reference")
        .when(status == "ok", hr_text)
        .alias("hazard_ratio"),
        "significant",
    )


def build_hazard_ratio_forest_data(adjusted_df: DataFrame) -> DataFrame:
    """Return the hazard ratios for CH and each tissue from the single-tissue and full models."""
    points = [
        (approach, "full", model, "ch_status", "CH")
        for approach, model in FULL_MODELS.items()
    ]
    for approach, tissue, column in TISSUE_EXPOSURES:
        label = TISSUE_LABELS[column]
        points += [
            (approach, tissue, column, "ch_status", "CH"),
            (approach, tissue, column, column, label),
        ]
        if column != ALIASED_TERM:
            points.append((approach, "full", FULL_MODELS[approach], column, label))
    layout_df = literal_table(
        adjusted_df.sparkSession,
        [
            (approach, FACETS[block], list(FACETS).index(block) + 1, *rest)
            for approach, block, *rest in points
        ],
        "approach string, facet string, facet_order int, model string, variable string, label string",
    )
    joined_df = layout_df.join(
        adjusted_df.filter("status != 'reference'"), ["model", "variable"]
    )
    return joined_df.select(
        "approach", "facet", "facet_order", "label", "estimate", "conf_low", "conf_high"
    )


def cox_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the reduced, single-tissue and full survival models and return their comparison table."""
    return compare_models(
        _fit_adjusted_models(
            spark, input_dir, "reduced", *TISSUE_COLUMNS, *FULL_MODELS.values()
        )
    )


def hazard_ratio_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the two adjusted BMI survival models for publication."""
    return format_bmi_models(_fit_adjusted_models(spark, input_dir, *BMI_MODELS))


def forest_hazard_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the adjusted hazard ratios of CH and each tissue for the survival forest plots."""
    return build_hazard_ratio_forest_data(
        _fit_adjusted_models(spark, input_dir, *TISSUE_COLUMNS, *FULL_MODELS.values())
    )


def _fit_adjusted_models(
    spark: SparkSession, input_dir: str, *model_names: str
) -> DataFrame:
    return fit_from_extracts(
        spark, input_dir, [ADJUSTED_MODELS[name] for name in model_names]
    )
