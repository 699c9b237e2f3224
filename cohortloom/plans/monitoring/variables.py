"""Infer the summary type of each variable in the extracts."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.reshape import union_tagged
from cohortloom.operators.summaries import classify_variables
from cohortloom.sources.extracts import read_extracts

CLASSIFIED_TABLES = (
    "registry",
    "vital_status",
    "ht_wt",
    "body_comp",
    "ch_calls",
    "imaging_types",
)
# In a small cohort, age has too few distinct values to be inferred as continuous.
SUMMARY_TYPE_OVERRIDES = {"age_at_diagnosis_num": "continuous"}


def summary_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each variable in the extracts as dichotomous, categorical or continuous."""
    tables = read_extracts(spark, input_dir, *CLASSIFIED_TABLES)
    classified = {
        name: classify_variables(table.drop("rid"), SUMMARY_TYPE_OVERRIDES)
        for name, table in tables.items()
    }
    return union_tagged(classified, "table_name")
