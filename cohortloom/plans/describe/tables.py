"""The two published tables by CH status: patient characteristics and body composition."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cohortloom.functions.levels import get_label, level_position, recode
from cohortloom.operators.columns import clean_column_names
from cohortloom.operators.reshape import literal_table
from cohortloom.plans.codebook import CH_LEVELS, LEVELS
from cohortloom.plans.describe.summaries import compare_by_ch_status
from cohortloom.plans.features.composition import PROPORTIONS
from cohortloom.plans.features.table import read_features
from cohortloom.scratch import checkpoint
from cohortloom.sources.snapshots import Snapshots

HEADINGS = ("no_ch", "ch")

# (Format template, decimal places) for continuous variables that report more than quartiles.
FOLLOW_UP_STYLE = ("{median} [{minimum}-{maximum}] ({p25}, {p75})", 1)
SPREAD_STYLE = ("{median} [{sd}] ({p25}, {p75})", 1)
PROPORTION_STYLE = ("{median} [{sd}] ({minimum}, {maximum})", 2)

CHARACTERISTICS = (
    "age_at_diagnosis_num",
    "sex",
    "race",
    "race_cr_src_desc_1",
    "ethnicity_src_desc",
    "histology_desc",
    "survival_time_in_months",
    "os_months",
    "os_event",
    "bmi",
    "bmi_cat",
    "bsa_du_bois",
    "bsa_cat",
    "weight_kg",
    "height_m",
)
COMPOSITION_SECTIONS = {
    "Raw features": (
        "muscle_cm2",
        "imat_cm2",
        "vat_cm2",
        "sat_cm2",
        "muscle_hu",
        "myosteatosis",
        "v_s_ratio",
        "visceral_obesity",
        "tat_cm2",
    ),
    "Indexed features": (
        "smi",
        "sarcopenia",
        "vat_cm2_index",
        "sat_cm2_index",
        "imat_cm2_index",
        "tat_cm2_index",
    ),
    "Tissue proportion": PROPORTIONS,
}
COMPOSITION_VARIABLES = tuple(
    name for names in COMPOSITION_SECTIONS.values() for name in names
)


def tabulate_characteristics(features: DataFrame) -> DataFrame:
    """Summarise patient characteristics by CH status, in display order."""
    table = compare_by_ch_status(features, CHARACTERISTICS).table(
        HEADINGS, styles={"os_months": FOLLOW_UP_STYLE}
    )
    with_order = table.select(
        level_position("variable", CHARACTERISTICS).alias("variable_order"), "*"
    )
    return _sort_for_display(with_order, "variable_order")


def tabulate_composition(features: DataFrame) -> DataFrame:
    """Summarise body composition by CH status in raw, height-indexed and proportion sections."""
    layout = literal_table(
        features.sparkSession,
        [
            (section, section_order, variable_order, name)
            for section_order, (section, names) in enumerate(
                COMPOSITION_SECTIONS.items(), 1
            )
            for variable_order, name in enumerate(names, 1)
        ],
        "section string, section_order int, variable_order int, variable string",
    )
    styles = dict.fromkeys(PROPORTIONS, PROPORTION_STYLE)
    table = compare_by_ch_status(features, COMPOSITION_VARIABLES).table(
        HEADINGS, SPREAD_STYLE, styles
    )
    with_order = layout.join(table, "variable").select(
        "section", "section_order", "variable_order", *table.columns
    )
    return _sort_for_display(with_order, "section_order", "variable_order")


def group_size_columns() -> list[Column]:
    """Return aggregate expressions that count patients with a CH status, overall and per group."""
    group_counts = [
        count_if(col("ch_status") == level).alias(f"N {level}") for level in CH_LEVELS
    ]
    return [count("ch_status").alias("N overall"), *group_counts]


def group_sizes(features: DataFrame) -> DataFrame:
    """Return a single row of patient counts, overall and per CH group."""
    return clean_column_names(features.agg(*group_size_columns()))


def with_headings(table: DataFrame, features: DataFrame) -> DataFrame:
    """Add each variable's display `label` and the group size columns."""
    labels = {name: get_label(features, name) for name in features.columns}
    sizes = {
        name: lit(size).cast("bigint")
        for name, size in group_sizes(features).first().asDict().items()
    }
    return table.withColumns({"label": recode("variable", labels), **sizes})


def table_one(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish patient characteristics by CH status, with formatted cells and the appropriate test per variable."""
    features = checkpoint(
        read_features(spark, input_dir, ["ch_status", *CHARACTERISTICS])
    )
    table = tabulate_characteristics(features)
    snapshot = Snapshots(spark, output_dir, run_date).save(
        "table_one_labelled", with_headings(table, features)
    )
    return snapshot.select(*table.columns)


def body_composition_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tabulate body composition by CH status, with formatted cells and the appropriate test per feature."""
    return tabulate_composition(
        checkpoint(
            read_features(spark, input_dir, ["ch_status", *COMPOSITION_VARIABLES])
        )
    )


def _sort_for_display(table: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort by `sort_columns`, with each variable's reference level first and its other levels ordered by name."""
    is_reference = col("level").eqNullSafe(
        recode("variable", {name: levels[0] for name, levels in LEVELS.items()})
    )
    return table.orderBy(*sort_columns, is_reference.desc(), "level")
