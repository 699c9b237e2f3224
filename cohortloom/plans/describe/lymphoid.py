"""Patient-level listing for lymphoid CH, which has too few cases to model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortloom.operators.joins import natural_join
from cohortloom.plans.cleaning.analysis import ROW_KEY
from cohortloom.plans.codebook import LYMPHOID_CH
from cohortloom.plans.features.mutations import with_patient_totals
from cohortloom.plans.features.table import read_features_and_calls
from cohortloom.scratch import checkpoint

CALL_JOIN_KEYS = ("mrn", "ch_status", "patient_l_ch", "n_mutations")
PATIENT_DETAILS = (
    "os_event",
    "os_months",
    "sex",
    "race",
    "ethnicity_src_desc",
    "myosteatosis",
    "sarcopenia",
    "bmi",
)
LISTED_COLUMNS = (*ROW_KEY, *CALL_JOIN_KEYS, *PATIENT_DETAILS)


def list_lymphoid_calls(features: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all variants, lymphoid or not, of patients with lymphoid CH, with outcome and body composition.

    `n_mutations` is a join key and is null on calls without a gene, so those calls are included
    only for patients who have no calls with a gene.
    """
    is_lymphoid = col("patient_l_ch") == LYMPHOID_CH
    patients = checkpoint(features.filter(is_lymphoid).select(*LISTED_COLUMNS))
    patient_calls = checkpoint(with_patient_totals(calls).filter(is_lymphoid))
    joined = natural_join(patients, patient_calls, row_ids=(struct(*ROW_KEY), "rid"))
    return joined.select("mrn", "rid", "gene", "variant_p", *PATIENT_DETAILS)


def lymphoid_ch_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the variants of every patient with lymphoid CH, with outcome, demographics and body composition."""
    return list_lymphoid_calls(
        *read_features_and_calls(spark, input_dir, LISTED_COLUMNS)
    )
