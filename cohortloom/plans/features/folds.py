"""Patient selection and cross-validation folds for training and evaluating risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod

from cohortloom.models.crossval import FOLD
from cohortloom.models.design import TermEncoder
from cohortloom.plans.codebook import LEVELS, MODEL_LEVELS
from cohortloom.scratch import checkpoint

N_FOLDS = 5
FOLD_INPUTS = ("mrn", "manifest_rid")
COMPOSITION_PREDICTORS = (
    "smi",
    "muscle_hu",
    "vat_cm2_index",
    "sat_cm2_index",
    "imat_cm2_index",
)
# Equivalent to about four patients: keeps estimates finite in small cohorts, with negligible bias in large ones.
RIDGE_PENALTY = 1.0


def assign_folds(
    features: DataFrame, outcomes: Sequence[str], predictors: Sequence[str]
) -> DataFrame:
    """Assign a fold to each patient with exactly one feature row and non-null outcomes; encode binary columns as 0/1.

    Patients with multiple rows are excluded to prevent leakage between training and test folds.
    """
    encoder = TermEncoder(features, LEVELS | MODEL_LEVELS)
    encoded = [
        (encoder.event(name) if encoder.levels[name] else col(name), name)
        for name in (*outcomes, *predictors)
    ]
    patients = features.groupBy("mrn").agg(
        count("*").alias("n_rows"),
        pmod(F.max("manifest_rid"), N_FOLDS).cast("int").alias(FOLD),
        *[F.max(column).alias(name) for column, name in encoded],
    )
    return checkpoint(
        patients.filter("n_rows = 1").dropna(subset=list(outcomes)).drop("n_rows")
    )
