"""Validation job: check that the analysed rows meet the cohort inclusion criteria.

Cohort selection picks an eligible tumour, specimen and scan. Samples are then requested and slices measured
manually, so the analysis table may contain different ones. This audit validates the records actually analysed.
"""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from cohortloom.functions.dates import add_days, calendar_date
from cohortloom.operators.reshape import aggregate_to_rows
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.cleaning.analysis import ROW_KEY, get_or_create_analysis_snapshots
from cohortloom.plans.codebook import (
    BLOOD_SAMPLE_TYPES,
    BLOOD_TISSUE_TYPES,
    COHORTS,
    SPECIMEN_GRACE_DAYS,
)
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.plans.selection.scans import classify_scans
from cohortloom.plans.selection.specimens import matches_specimen_types
from cohortloom.sources.extracts import read_extracts

AUDIT_INPUTS = ("registry", "biobank", "scans", "imaging_types")
# Maps each check to the date column that must be on or before the first treatment date.
DATED_CHECKS = {
    "slice_before": "scan_date",
    "weight_before": "weight_date",
    "height_before": "height_date",
}
CHECKS = ("eligible", "blood_sample", "sample_before", *DATED_CHECKS)
SCAN_TYPES = (*COHORTS, "both", "none")
AUDITED_COLUMNS = (
    *ROW_KEY,
    "mrn",
    "sample_id_requested",
    "first_treatment_dt",
    *DATED_CHECKS.values(),
)


def audit_protocol(
    analysis: DataFrame,
    registry: DataFrame,
    biobank: DataFrame,
    scans: DataFrame,
    imaging_types: DataFrame,
) -> DataFrame:
    """Return each analysis row with a flag for each of `CHECKS`, an overall pass flag and its scan type.

    A check fails if a required value is null. If a sample has multiple biobank rows, a check passes when any
    of them passes. `scan_type` is derived from the usable scans billed to the patient on the slice date.
    """
    tumours = filter_eligible_tumours(registry).selectExpr(
        "rid AS registry_rid", "true AS is_eligible"
    )
    samples = biobank.groupBy("mrn", col("sample_id").alias("sample_id_requested")).agg(
        bool_or(matches_specimen_types(BLOOD_TISSUE_TYPES, BLOOD_SAMPLE_TYPES)).alias(
            "is_blood"
        ),
        F.min("specimen_collection_dt").alias("first_collected"),
    )
    daily_scans = (
        classify_scans(scans, imaging_types)
        .groupBy("mrn", calendar_date("service_dt").alias("scan_date"))
        .agg(*[bool_or(col("cohort") == cohort).alias(cohort) for cohort in COHORTS])
    )
    df = analysis.select(*AUDITED_COLUMNS)
    lookups = {
        ("registry_rid",): tumours,
        ("mrn", "sample_id_requested"): samples,
        ("mrn", "scan_date"): daily_scans,
    }
    for join_keys, lookup in lookups.items():
        df = HotKeys(analysis, join_keys).join(df, lookup, "left", struct(*ROW_KEY))

    check_exprs = {
        "eligible": col("is_eligible"),
        "blood_sample": col("is_blood"),
        "sample_before": col("first_collected")
        <= add_days("first_treatment_dt", SPECIMEN_GRACE_DAYS),
        **{
            check: col(date_col) <= calendar_date("first_treatment_dt")
            for check, date_col in DATED_CHECKS.items()
        },
    }
    scan_types = [when(col(cohort), cohort) for cohort in COHORTS]
    scan_type = coalesce(
        when(reduce(operator.and_, map(col, COHORTS)), "both"), *scan_types, lit("none")
    )
    per_protocol = reduce(operator.and_, map(col, CHECKS))
    checked = df.withColumns(
        {check: coalesce(expr, lit(False)) for check, expr in check_exprs.items()}
    )
    return checked.select(
        *ROW_KEY,
        "mrn",
        *CHECKS,
        per_protocol.alias("per_protocol"),
        scan_type.alias("scan_type")
    )


def list_failures(audit: DataFrame) -> DataFrame:
    """Unpivot the audit to one row per analysis row and failed `check`."""
    return (
        audit.unpivot([*ROW_KEY, "mrn"], list(CHECKS), "check", "holds")
        .filter("NOT holds")
        .drop("holds")
    )


def count_outcomes(audit: DataFrame) -> DataFrame:
    """Count rows per 'failed_check' and per 'scan_type', including zero counts."""
    failure_counts = [
        ("failed_check", check, count_if(~col(check)))
        for check in (*CHECKS, "per_protocol")
    ]
    scan_type_counts = [
        ("scan_type", name, count_if(col("scan_type") == name)) for name in SCAN_TYPES
    ]
    return aggregate_to_rows(
        audit, [*failure_counts, *scan_type_counts], ("kind", "name", "n_rows")
    )


def protocol_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """Validate the analysed tumours, samples, slices and measurements against the inclusion criteria.

    Reads the analysis table for `snapshot_date` from `output_dir` and writes the audit results there.
    If `output_dir` is not set, the analysis table is first built from the extracts.
    """
    snapshots = get_or_create_analysis_snapshots(
        spark, input_dir, output_dir, snapshot_date
    )
    analysis = snapshots.load("analysis_table", required=AUDITED_COLUMNS)
    audit = snapshots.save(
        "protocol_audit",
        audit_protocol(analysis, **read_extracts(spark, input_dir, *AUDIT_INPUTS)),
    )
    snapshots.save_all(
        {
            "protocol_failures": list_failures(audit),
            "protocol_counts": count_outcomes(audit),
        }
    )
    return audit
