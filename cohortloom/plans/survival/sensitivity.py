"""Sensitivity analysis: measure the effect of duplicate patient rows on the survival results.

The models treat each row as a separate patient. A second sample, tumour or status duplicates a patient, which biases
the estimates and makes the confidence intervals too narrow.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from cohortloom.models.design import Model, required_columns
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import union_tables
from cohortloom.plans.cleaning.analysis import ROW_KEY
from cohortloom.plans.features.table import read_features
from cohortloom.plans.survival.curves import EVENT, TIME
from cohortloom.plans.survival.grid import ADJUSTED_MODELS, estimate_hazard_ratios
from cohortloom.scratch import checkpoint

_PATIENT_EVENT = "patient_event"


def deduplicate_patients(features: DataFrame) -> DataFrame:
    """Keep each patient's row with the longest follow-up. Break ties by death, then CH, then earliest source rows."""
    order_by = [
        *map(desc_nulls_last, (TIME, EVENT)),
        *map(asc_nulls_last, ("ch_status", *ROW_KEY)),
    ]
    return first_per_key(features, ["mrn"], order_by)


def compare_deduplicated(features: DataFrame) -> DataFrame:
    """Compare the adjusted hazard ratios from deduplicated patients with those from all rows.

    Per-SD features keep the scaling from all rows, so both estimates have the same unit. Each dataset has an
    event column that is null in the other, so all models can share one sort and each pass over the data.
    """
    combined = union_tables(
        [
            features,
            deduplicate_patients(features).withColumnRenamed(EVENT, _PATIENT_EVENT),
        ]
    )
    models = [
        Model(
            event, model.terms, {"model": name, "per_patient": event == _PATIENT_EVENT}
        )
        for name, model in ADJUSTED_MODELS.items()
        for event in (EVENT, _PATIENT_EVENT)
    ]
    fitted = estimate_hazard_ratios(combined, models).filter("status != 'reference'")

    join_keys = ["model", "variable", "level"]
    compared_cols = ("n", "estimate", "p_value", "significant")
    per_patient = fitted.filter("per_patient").select(
        *join_keys,
        "n",
        "n_event",
        "estimate",
        "conf_low",
        "conf_high",
        "p_value",
        "significant",
        "status",
    )
    all_rows = fitted.filter("NOT per_patient").selectExpr(
        *join_keys, *[f"{c} AS all_rows_{c}" for c in compared_cols]
    )
    return per_patient.join(all_rows, join_keys)


def repeat_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refit the adjusted survival models on one row per patient to show the effect of duplicate rows."""
    columns = [*ROW_KEY, "mrn", TIME, *required_columns(list(ADJUSTED_MODELS.values()))]
    return compare_deduplicated(checkpoint(read_features(spark, input_dir, columns)))
