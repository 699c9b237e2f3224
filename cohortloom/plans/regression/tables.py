"""Comparison tables and forest-plot data from the odds ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.models.design import Model, required_columns
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.results import pivot_results
from cohortloom.plans.codebook import MODELLED_GENES
from cohortloom.plans.features.composition import TISSUES
from cohortloom.plans.features.exposures import (
    TISSUE_COLUMNS,
    TISSUE_EXPOSURES,
    TISSUE_LABELS,
    TISSUE_NAMES,
)
from cohortloom.plans.features.table import read_features
from cohortloom.plans.regression.grid import GRID, estimate_odds_ratios

FACETS = {"ch_status": "CH"} | {column: gene for gene, column in MODELLED_GENES.items()}
FOREST_ORDER = ("imat", "vat", "sat", "muscle")
TISSUE_MODELS = [model for model in GRID if model.tags["exposure"] in TISSUE_COLUMNS]


def compare_genes(odds_ratios: DataFrame) -> DataFrame:
    """Pivot to one row per tissue model and term, with each gene's odds ratio, confidence limits and p-value."""
    layout = literal_table(
        odds_ratios.sparkSession,
        [
            (approach, TISSUE_NAMES[tissue], TISSUES.index(tissue) + 1, column)
            for approach, tissue, column in TISSUE_EXPOSURES
        ],
        "approach string, tissue string, tissue_order int, exposure string",
    )
    return pivot_results(
        odds_ratios.join(layout, "exposure").withColumn(
            "is_reference", col("status") == "reference"
        ),
        [*layout.columns, "adjusted", "variable", "level", "is_reference"],
        "outcome",
        {column: gene.lower() for gene, column in MODELLED_GENES.items()},
        {"estimate": "_or", "conf_low": "_low", "conf_high": "_high", "p_value": "_p"},
    )


def build_odds_ratio_forest_data(odds_ratios: DataFrame) -> DataFrame:
    """Return each tissue's crude per-SD odds ratio, with a facet per outcome and a plot position per tissue."""
    layout = literal_table(
        odds_ratios.sparkSession,
        [
            (
                outcome,
                column,
                approach,
                facet,
                TISSUE_LABELS[column],
                FOREST_ORDER.index(tissue) + 1,
            )
            for outcome, facet in FACETS.items()
            for approach, tissue, column in TISSUE_EXPOSURES
        ],
        "outcome string, variable string, approach string, facet string, label string, position int",
    )
    crude_ratios = layout.join(
        odds_ratios.filter("NOT adjusted"), ["outcome", "variable"]
    )
    return crude_ratios.select(
        "approach", "facet", "label", "position", "estimate", "conf_low", "conf_high"
    )


def gene_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the models of the three gene mutations, with columns per gene and rows per tissue."""
    models = [
        model for model in TISSUE_MODELS if model.event in MODELLED_GENES.values()
    ]
    return compare_genes(_fit_from_extracts(spark, input_dir, models))


def forest_odds_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the crude odds ratios of body composition for CH and each gene, as data for two forest plots."""
    models = [model for model in TISSUE_MODELS if not model.tags["adjusted"]]
    return build_odds_ratio_forest_data(_fit_from_extracts(spark, input_dir, models))


def _fit_from_extracts(
    spark: SparkSession, input_dir: str, models: list[Model]
) -> DataFrame:
    return estimate_odds_ratios(
        read_features(spark, input_dir, required_columns(models)), models
    )
