"""Tumour eligibility filtering for the cancer registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.functions.text import null_if, sentence_case
from cohortloom.operators.columns import find_columns, map_columns, null_non_finite
from cohortloom.plans.codebook import TARGET_HISTOLOGY, TARGET_SITE
from cohortloom.sources.extracts import read_extract


def filter_eligible_tumours(
    registry: DataFrame, site: str = TARGET_SITE, histology: str = TARGET_HISTOLOGY
) -> DataFrame:
    """Convert text to sentence case, filter to the target site and histology, and replace placeholders with null.

    Duplicate rows and a patient's additional tumours are kept. Whitespace is not trimmed before matching.
    """
    string_columns = find_columns(registry, dtype="string", excluding=["mrn"])
    tumours = map_columns(registry, string_columns, sentence_case).filter(
        (col("primary_site_region_desc") == site) & (col("histology_desc") == histology)
    )
    tumours = map_columns(tumours, string_columns, lambda column: null_if(column, "Na"))
    tumours = map_columns(
        tumours,
        ["surgery_radiation_seq_num"],
        lambda column: null_if(column, "Not appl"),
    )
    return null_non_finite(tumours)


def eligible_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the registry's text and keep the tumours of the target site and histology."""
    return filter_eligible_tumours(read_extract(spark, input_dir, "registry"))
