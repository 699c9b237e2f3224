"""Cohort selection job: build one cohort per scan type from five raw extracts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.functions.body import (
    WEIGHT_STATUS_LEVELS,
    body_size_columns,
    weight_status,
)
from cohortloom.functions.levels import with_column_metadata
from cohortloom.operators.reshape import literal_table, union_tables
from cohortloom.operators.skew import lookup_join
from cohortloom.operators.summaries import frequency_table
from cohortloom.plans.codebook import (
    BLOOD_SAMPLE_TYPES,
    BLOOD_TISSUE_TYPES,
    COHORTS,
    SPECIMEN_GRACE_DAYS,
)
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.plans.selection.scans import select_closest_scans
from cohortloom.plans.selection.specimens import (
    GERMLINE_COLUMN_MAP,
    matches_specimen_types,
    patients_with_specimen,
    select_specimens,
)
from cohortloom.plans.selection.vitals import vitals_at_treatment
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

BASE_INPUTS = ("registry", "biobank", "ht_wt")
SELECTION_INPUTS = (*BASE_INPUTS, "scans", "imaging_types")


def build_base_cohort(
    registry: DataFrame,
    biobank: DataFrame,
    ht_wt: DataFrame,
    *,
    grace_days: int = SPECIMEN_GRACE_DAYS,
    blood_only: bool = False,
) -> DataFrame:
    """Return one row per eligible tumour whose patient has a specimen, with specimen and body size columns."""
    if blood_only:
        biobank = biobank.filter(
            matches_specimen_types(BLOOD_TISSUE_TYPES, BLOOD_SAMPLE_TYPES)
        )
    tumours = filter_eligible_tumours(registry)
    specimens = select_specimens(biobank, tumours, grace_days).select(
        "mrn", *GERMLINE_COLUMN_MAP.values()
    )
    base = lookup_join(
        tumours, specimens.join(vitals_at_treatment(ht_wt), "mrn", "left"), ["mrn"]
    )
    return _with_body_size(base.selectExpr("rid AS registry_rid", "* EXCEPT (rid)"))


def build_scan_cohorts(
    base: DataFrame, scans: DataFrame, imaging_types: DataFrame
) -> DataFrame:
    """Return one row per scan cohort and base-cohort patient with a pre-treatment scan of that type."""
    # Join the remaining columns afterwards to avoid sorting wide rows together with the scans.
    closest_scans = select_closest_scans(
        base.select("mrn", "registry_rid", "first_treatment_dt"), scans, imaging_types
    )
    closest_scans = closest_scans.drop("first_treatment_dt")
    details = base.drop("mrn")
    return closest_scans.join(details, "registry_rid").select(
        *closest_scans.columns, *details.drop("registry_rid").columns
    )


def build_cohorts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Build and checkpoint both scan cohorts from the extracts without publishing snapshots."""
    base = checkpoint(build_base_cohort(*[extracts[table] for table in BASE_INPUTS]))
    return checkpoint(
        build_scan_cohorts(base, extracts["scans"], extracts["imaging_types"])
    )


def build_cohorts_without_specimen_columns(
    registry: DataFrame,
    biobank: DataFrame,
    ht_wt: DataFrame,
    scans: DataFrame,
    imaging_types: DataFrame,
) -> DataFrame:
    """Build the scan cohorts without the four specimen columns, which counts and summaries do not need.

    Selecting scans first leaves one row per patient and cohort, so the later joins have no hot keys.
    """
    tumours = filter_eligible_tumours(registry).withColumnRenamed("rid", "registry_rid")
    selected = select_closest_scans(tumours, scans, imaging_types).join(
        patients_with_specimen(biobank, tumours), "mrn"
    )
    return _with_body_size(selected.join(vitals_at_treatment(ht_wt), "mrn", "left"))


def count_bmi_categories(cohorts: DataFrame) -> DataFrame:
    """Count patients per cohort and BMI category, including empty categories."""
    category_grid = literal_table(
        cohorts.sparkSession,
        [
            (cohort, level, order)
            for cohort in COHORTS
            for order, level in enumerate(WEIGHT_STATUS_LEVELS, 1)
        ],
        "cohort string, bmi_cat string, level_order int",
    )
    return frequency_table(cohorts, category_grid, ["cohort", "bmi_cat"], "n_patients")


def publish_cohorts(
    extracts: dict[str, DataFrame], snapshots: Snapshots, **criteria
) -> DataFrame:
    """Save the base cohort, each scan cohort and their BMI counts; return the saved scan cohorts.

    `criteria` are passed to `build_base_cohort` as keyword arguments.
    """
    base = snapshots.save(
        "base_cohort",
        build_base_cohort(*[extracts[table] for table in BASE_INPUTS], **criteria),
    )
    cohorts = checkpoint(
        build_scan_cohorts(base, extracts["scans"], extracts["imaging_types"])
    )
    cohort_tables = {
        f"{cohort}_cohort": cohorts.filter(col("cohort") == cohort)
        for cohort in COHORTS
    }
    saved_tables = snapshots.save_all(
        cohort_tables | {"bmi_category_counts": count_bmi_categories(cohorts)}
    )
    return union_tables(saved_tables[table] for table in cohort_tables)


def load_cohorts(snapshots: Snapshots) -> DataFrame:
    """Load and union both scan cohorts saved by the selection job for the run date."""
    return union_tables(snapshots.load(f"{cohort}_cohort") for cohort in COHORTS)


def base_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish the eligible tumours that have a germline specimen, with body size at treatment."""
    base = build_base_cohort(**read_extracts(spark, input_dir, *BASE_INPUTS))
    return Snapshots(spark, output_dir, run_date).save("base_cohort", base)


def select_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    grace_days: int = SPECIMEN_GRACE_DAYS,
    blood_only: bool = False,
) -> DataFrame:
    """Publish, per scan type, the eligible patients with a specimen and a pre-treatment scan."""
    extracts = read_extracts(spark, input_dir, *SELECTION_INPUTS)
    snapshots = Snapshots(spark, output_dir, run_date)
    return publish_cohorts(
        extracts, snapshots, grace_days=grace_days, blood_only=blood_only
    )


def _with_body_size(patients: DataFrame) -> DataFrame:
    enriched = patients.withColumns(body_size_columns("weight", "height")).withColumn(
        "bmi_cat", weight_status("bmi")
    )
    return with_column_metadata(enriched, {"bmi_cat": WEIGHT_STATUS_LEVELS})
