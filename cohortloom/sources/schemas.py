"""Schema definitions and validation for the raw extracts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.functions.text import id_text

Columns = Mapping[str, str]

# Column names and Spark SQL types. `rid` is a row's unique position in its source and is the final tiebreaker.
EXTRACT_SCHEMAS: dict[str, Columns] = {
    "registry": {
        "rid": "bigint",
        "mrn": "string",
        "tumor_id": "bigint",
        "first_treatment_dt": "timestamp_ntz",
        "age_at_diagnosis_num": "double",
        "survival_time_in_months": "double",
        "primary_site_region_desc": "string",
        "histology_desc": "string",
        "surgery_radiation_seq_num": "string",
        "gender_src_desc": "string",
        "race_cr_src_desc_1": "string",
        "ethnicity_src_desc": "string",
        "stage_2018_seer_at_first_contact": "string",
        "stage_tnm_clin_group_2018_cd": "string",
        "stage_tnm_cs_mixed_group_desc": "string",
        "drug_given_as_part_of_therapy_desc": "string",
    },
    "vital_status": {
        "rid": "bigint",
        "mrn": "string",
        "date_of_last_contact": "timestamp_ntz",
        "vital_status": "string",
        "cause_of_death_cd": "string",
        "cause_of_death_desc": "string",
    },
    "scans": {
        "rid": "bigint",
        "mrn": "string",
        "service_dt": "timestamp_ntz",
        "charge_service_desc": "string",
    },
    "imaging_types": {
        "rid": "bigint",
        "charge_service_desc": "string",
        "ideal_cohort_c_ts_post_contrast_only": "int",
        "ideal_cohort_pet_ct_only": "int",
    },
    "biobank": {
        "rid": "bigint",
        "mrn": "string",
        "tissue_type": "string",
        "sample_family_id": "string",
        "specimen_collection_dt": "timestamp_ntz",
        "sample_id": "string",
        "sample_type": "string",
    },
    "ht_wt": {
        "rid": "bigint",
        "mrn": "string",
        "treatment_start_dt": "timestamp_ntz",
        "vitals_dtm": "timestamp_ntz",
        "vitals_value_height": "double",
        "vitals_units_in": "string",
        "vitals_value_weight": "double",
        "vitals_units_lbs": "string",
    },
    "body_comp": {
        "rid": "bigint",
        "slice_name": "string",
        "muscle_cm2": "double",
        "imat_cm2": "double",
        "vat_cm2": "double",
        "sat_cm2": "double",
        "muscle_hu": "double",
    },
    "samples_selected": {
        "rid": "bigint",
        "mrn": "string",
        "tumor_id": "bigint",
        "collection_dt_germline": "timestamp_ntz",
        "sample_type_germline": "string",
        "sample_family_id_germline": "string",
        "sample_id_germline": "string",
    },
    "manifest": {
        "rid": "bigint",
        "plate": "string",
        "well": "string",
        "mrn": "string",
        "study_id": "string",
        "source_sample_id": "string",
        "dna_aliquot_number_1_lv_id": "string",
    },
    "ch_calls": {
        "rid": "bigint",
        "release_date": "date",
        "source_sample_id": "string",
        "ch_status": "string",
        "gene": "string",
        "variant_p": "string",
        "l_ch": "boolean",
    },
    "workbooks": {
        "file_name": "string",
        "delivered_on": "date",
        "kind": "string",
        "content": "binary",
    },
    "request_files": {
        "file_name": "string",
        "delivered_on": "date",
        "content": "string",
    },
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float"},
    "string": _INTEGER_TYPES | {"double"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def data_columns(table: str) -> dict[str, str]:
    """Return an extract's columns as delivered by a site, excluding those added during ingestion."""
    return {
        name: dtype
        for name, dtype in EXTRACT_SCHEMAS[table].items()
        if name not in ("rid", "release_date")
    }


def declared_schema(table: str) -> str:
    """Return an extract's schema as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in EXTRACT_SCHEMAS[table].items()
    )


def require_columns(df: DataFrame, required_columns: Iterable[str], table: str) -> None:
    """Raise a `SchemaError` listing any required columns that are missing from `df`."""
    actual_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise SchemaError(f"{table} lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, columns: Columns, table: str) -> DataFrame:
    """Select only the declared columns and cast them to their declared types. Numeric IDs become digit strings."""
    if df.dtypes == list(columns.items()):
        return df
    require_columns(df, columns, table)
    actual_types = dict(df.dtypes)
    select_exprs = []
    for name, dtype in columns.items():
        if actual_types[name] == dtype:
            select_exprs.append(name)
        elif actual_types[name] in _COMPATIBLE_TYPES.get(dtype, ()):
            select_exprs.append(
                (id_text(name) if dtype == "string" else col(name).cast(dtype)).alias(
                    name
                )
            )
        else:
            raise SchemaError(
                f"{table}.{name} is {actual_types[name]}, but must be {dtype}"
            )
    return df.select(*select_exprs)
