"""Metadata for the result tables: variable labels and group sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from cohortloom.operators.columns import clean_column_names, rename_by_pattern
from cohortloom.operators.reshape import OVERALL, records
from cohortloom.plans.codebook import CH_LEVELS, MODELLED_GENES
from cohortloom.plans.describe.tables import group_size_columns
from cohortloom.plans.features.composition import INDEX_BY_TISSUE, PROPORTIONS
from cohortloom.plans.features.table import FEATURE_LABELS
from cohortloom.scratch import checkpoint

_PER_SD_FEATURES = tuple(
    dict.fromkeys((*INDEX_BY_TISSUE.values(), "tat_cm2_index", *PROPORTIONS))
)
LABELLED_VARIABLES = (
    *(
        "age_at_diagnosis_num",
        "sex",
        "race_cr_src_desc_1",
        "race",
        "ethnicity_src_desc",
        "histology_desc",
    ),
    *("bmi", "bmi_cat", "bsa_du_bois", "bsa_cat", "weight_kg", "height_m"),
    *(
        "v_s_ratio",
        "visceral_obesity",
        "tat_cm2",
        "sarcopenia",
        "os_event",
        "ch_status",
    ),
    *_PER_SD_FEATURES,
    *[f"{name}_sdhr" for name in _PER_SD_FEATURES],
)


def tabulate_headings(features: DataFrame) -> dict[str, DataFrame]:
    """Return the report's three metadata tables, keyed by name, from a single scan of the features.

    `report_labels` has a row of kind 'group' with the size of each CH group and overall, and a 'variable' row
    with the non-null count of each labelled variable. `report_group_sizes` has the same sizes in one row.
    `report_gene_carriers` counts the rows with a mutation in each modelled gene, among those with a CH status.
    """
    has_status = isnotnull("ch_status")
    carrier_counts = [
        F.sum(when(has_status, col(name))).alias(name)
        for name in MODELLED_GENES.values()
    ]
    totals = checkpoint(
        features.agg(
            _labels().alias("labels"),
            struct(*group_size_columns()).alias("sizes"),
            struct(count("ch_status").alias("n_total"), *carrier_counts).alias(
                "carriers"
            ),
        )
    )
    by_gene = rename_by_pattern(
        totals.select("carriers.*").filter("n_total > 0"), "^mutation_gene_"
    )
    by_gene = by_gene.unpivot("n_total", None, "gene", "n")
    return {
        "report_labels": totals.select(inline("labels")),
        "report_group_sizes": clean_column_names(totals.select("sizes.*")),
        "report_gene_carriers": by_gene.select(
            upper("gene").alias("gene"), "n", "n_total"
        ),
    }


def _labels() -> Column:
    sizes = {level: count_if(col("ch_status") == level) for level in CH_LEVELS} | {
        OVERALL: count("ch_status")
    }
    group_rows = [
        ("group", name, concat(lit(f"{name}, N = "), n.cast("string")), n)
        for name, n in sizes.items()
    ]
    variable_rows = [
        ("variable", name, FEATURE_LABELS[name], count(name))
        for name in LABELLED_VARIABLES
    ]
    return records([*group_rows, *variable_rows], ("kind", "name", "label", "n"))
