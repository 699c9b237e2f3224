"""Selection bias: compare selected patients with eligible patients who lack a specimen or a scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortloom.operators.picks import first_per_key
from cohortloom.operators.stratified import TwoGroupComparison, Variables
from cohortloom.plans.selection.cohorts import (
    SELECTION_INPUTS,
    build_cohorts_without_specimen_columns,
)
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extracts

GROUPS = LEFT_OUT, SELECTED = "left_out", "selected"
# Identifiers, the two columns that are constant after the eligibility filter, and free text.
EXCLUDED_COLUMNS = (
    "rid",
    "mrn",
    "tumor_id",
    "primary_site_region_desc",
    "histology_desc",
    "drug_given_as_part_of_therapy_desc",
)


def compare_selected(tumours: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Summarise and test each registry variable, comparing patients in any cohort with the rest of `tumours`.

    Patients are deduplicated to their first registry row. A variable's type and cardinality determine
    whether it is summarised by quartiles or by levels.
    """
    patients = first_per_key(tumours.filter("mrn IS NOT NULL"), ["mrn"], ["rid"])
    selected = cohorts.select("mrn").distinct().withColumn("selection", lit(SELECTED))
    labelled = checkpoint(
        patients.join(selected, "mrn", "left")
        .fillna({"selection": LEFT_OUT})
        .drop(*EXCLUDED_COLUMNS)
    )
    comparison = TwoGroupComparison(
        labelled, "selection", Variables.infer(labelled.drop("selection")), GROUPS
    )
    return comparison.table(GROUPS).orderBy("variable", "level")


def selection_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare selected patients with the other eligible patients to assess how representative the study is."""
    extracts = read_extracts(spark, input_dir, *SELECTION_INPUTS)
    return compare_selected(
        filter_eligible_tumours(extracts["registry"]),
        build_cohorts_without_specimen_columns(**extracts),
    )
