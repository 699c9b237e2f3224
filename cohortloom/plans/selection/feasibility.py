"""Study feasibility: cohort sizes, attrition and sensitivity to the selection criteria."""

from itertools import pairwise, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from cohortloom.functions.dates import add_days, calendar_date
from cohortloom.functions.numbers import is_finite
from cohortloom.operators.reshape import aggregate_to_rows, union_tables, union_tagged
from cohortloom.plans.codebook import BLOOD_SAMPLE_TYPES, BLOOD_TISSUE_TYPES, COHORTS
from cohortloom.plans.selection.cohorts import (
    SELECTION_INPUTS,
    count_bmi_categories,
    build_cohorts_without_specimen_columns,
)
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.plans.selection.scans import classify_scans
from cohortloom.plans.selection.specimens import (
    matches_specimen_types,
    patients_with_specimen,
)
from cohortloom.plans.selection.vitals import VALUE_COLUMNS
from cohortloom.sources.extracts import read_extracts

SHARED_STEPS = ("registry", "eligible", "specimen")
COHORT_STEPS = ("scan", "scan_before", "vitals_before")
SPECIMEN_GRACE_OPTIONS = (0, 5, 7)
SCAN_GRACE_OPTIONS = (0, 10)


def count_attrition(
    registry: DataFrame,
    biobank: DataFrame,
    ht_wt: DataFrame,
    scans: DataFrame,
    imaging_types: DataFrame,
) -> DataFrame:
    """Count the patients remaining and excluded at each successive selection step, per cohort."""
    tumours = filter_eligible_tumours(registry)
    with_specimen = patients_with_specimen(biobank, tumours).join(
        _first_scans(scans, imaging_types), "mrn", "left"
    )
    selected = build_cohorts_without_specimen_columns(
        registry, biobank, ht_wt, scans, imaging_types
    )
    cohort_filters = {cohort: col("cohort") == cohort for cohort in COHORTS}
    has_prior_vitals = isnotnull("weight_days_before") & isnotnull("height_days_before")
    partial_counts = union_tables(
        [
            registry.agg(count_distinct("mrn").alias("registry")),
            tumours.agg(count_distinct("mrn").alias("eligible")),
            with_specimen.agg(
                count("*").alias("specimen"),
                *[
                    count_if(f"has_{cohort}").alias(f"{cohort}_scan")
                    for cohort in COHORTS
                ],
            ),
            selected.agg(
                *[
                    count_if(in_cohort).alias(f"{cohort}_scan_before")
                    for cohort, in_cohort in cohort_filters.items()
                ],
                *[
                    count_if(in_cohort & has_prior_vitals).alias(
                        f"{cohort}_vitals_before"
                    )
                    for cohort, in_cohort in cohort_filters.items()
                ],
            ),
        ]
    )
    rows = []
    for cohort in COHORTS:
        counts = [
            F.sum(name)
            for name in (*SHARED_STEPS, *[f"{cohort}_{step}" for step in COHORT_STEPS])
        ]
        steps = zip(
            SHARED_STEPS + COHORT_STEPS, pairwise([counts[0], *counts]), strict=True
        )
        for step_no, (step, (n_before, n_after)) in enumerate(steps, 1):
            rows.append((cohort, step_no, step, n_after, n_before - n_after))
    return aggregate_to_rows(
        partial_counts, rows, ("cohort", "step_no", "step", "n_patients", "n_lost")
    )


def count_available(
    registry: DataFrame,
    biobank: DataFrame,
    ht_wt: DataFrame,
    scans: DataFrame,
    imaging_types: DataFrame,
) -> DataFrame:
    """Count the patients who meet each selection criterion independently, and how many of them are eligible."""
    prior_vitals = ht_wt.filter(
        calendar_date("vitals_dtm") <= calendar_date("treatment_start_dt")
    )
    usable_scans = classify_scans(scans, imaging_types)
    matches_by_criterion = {
        "registry": registry,
        "eligible": filter_eligible_tumours(registry),
        "blood_sample": biobank.filter(
            matches_specimen_types(BLOOD_TISSUE_TYPES, BLOOD_SAMPLE_TYPES)
        ),
        **{
            f"{measure}_before": prior_vitals.filter(is_finite(column))
            for measure, column in VALUE_COLUMNS.items()
        },
        "any_scan": scans,
        **{
            f"{cohort}_scan": usable_scans.filter(col("cohort") == cohort)
            for cohort in COHORTS
        },
    }
    patients = (
        union_tagged(
            {
                criterion: df.select("mrn")
                for criterion, df in matches_by_criterion.items()
            },
            "criterion",
        )
        .filter("mrn IS NOT NULL")
        .groupBy("mrn")
        .agg(
            *[
                bool_or(col("criterion") == criterion).alias(criterion)
                for criterion in matches_by_criterion
            ]
        )
    )
    rows = [
        (name, count_if(name), count_if(col(name) & col("eligible")))
        for name in matches_by_criterion
    ]
    return aggregate_to_rows(patients, rows, ("criterion", "n_patients", "n_eligible"))


def count_by_window(
    registry: DataFrame, biobank: DataFrame, scans: DataFrame, imaging_types: DataFrame
) -> DataFrame:
    """Return cohort sizes for each combination of specimen grace period, scan grace period and blood-only filter.

    A patient qualifies if their earliest specimen and scan qualify for their most recently treated tumour,
    so three minimum dates and one maximum per patient are enough to evaluate all settings in one pass.
    """
    is_blood = matches_specimen_types(BLOOD_TISSUE_TYPES, BLOOD_SAMPLE_TYPES)
    first_collections = biobank.groupBy("mrn").agg(
        F.min("specimen_collection_dt").alias("first_specimen"),
        F.min(when(is_blood, col("specimen_collection_dt"))).alias("first_blood"),
    )
    patients = (
        filter_eligible_tumours(registry)
        .groupBy("mrn")
        .agg(F.max("first_treatment_dt").alias("treated"))
        .join(first_collections, "mrn")
        .join(_first_scans(scans, imaging_types), "mrn")
    )
    cutoffs = {
        days: add_days("treated", days)
        for days in {*SPECIMEN_GRACE_OPTIONS, *SCAN_GRACE_OPTIONS}
    }
    rows = []
    for setting in product(
        COHORTS, SPECIMEN_GRACE_OPTIONS, SCAN_GRACE_OPTIONS, (False, True)
    ):
        cohort, specimen_grace, scan_grace, blood_only = setting
        has_specimen = (
            col("first_blood" if blood_only else "first_specimen")
            <= cutoffs[specimen_grace]
        )
        has_scan = col(f"first_{cohort}") <= cutoffs[scan_grace]
        rows.append((*setting, count_if(has_specimen & has_scan)))
    output_columns = (
        "cohort",
        "specimen_grace_days",
        "scan_grace_days",
        "blood_only",
        "n_patients",
    )
    return aggregate_to_rows(patients, rows, output_columns)


def pool_cohorts(cohorts: DataFrame) -> DataFrame:
    """Pivot the cohorts to one row per selected patient, with columns for each scan type."""
    scan_aggregates = [
        F.max(when(col("cohort") == cohort, col(source))).alias(f"{cohort}_{suffix}")
        for cohort in ("petct", "contrast")
        for source, suffix in (("scan_rid", "scan_rid"), ("scan_gap_days", "gap_days"))
    ]
    return cohorts.groupBy("mrn").agg(
        when(count("*") > 1, "both").otherwise(F.max("cohort")).alias("scan_types"),
        *scan_aggregates,
        F.max("bmi").alias("bmi"),
        F.max("bmi_cat").alias("bmi_cat"),
    )


def bmi_category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the selected patients in each BMI category, per scan type."""
    return count_bmi_categories(
        build_cohorts_without_specimen_columns(
            **read_extracts(spark, input_dir, *SELECTION_INPUTS)
        )
    )


def cohort_attrition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the patients remaining after each selection step to show where attrition occurs."""
    return count_attrition(**read_extracts(spark, input_dir, *SELECTION_INPUTS))


def criterion_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the patients who meet each selection criterion independently to assess data availability."""
    return count_available(**read_extracts(spark, input_dir, *SELECTION_INPUTS))


def window_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how cohort sizes change with longer grace periods and with blood samples only."""
    return count_by_window(
        **read_extracts(
            spark, input_dir, "registry", "biobank", "scans", "imaging_types"
        )
    )


def combined_scan_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pool both cohorts into one patient list with each patient's available scan types."""
    return pool_cohorts(
        build_cohorts_without_specimen_columns(
            **read_extracts(spark, input_dir, *SELECTION_INPUTS)
        )
    )


def _first_scans(scans: DataFrame, imaging_types: DataFrame) -> DataFrame:
    """Return `has_<cohort>` (any scan, even undated) and `first_<cohort>` (earliest scan time) per patient."""
    aggregates = []
    for cohort in COHORTS:
        in_cohort = col("cohort") == cohort
        aggregates.append(bool_or(in_cohort).alias(f"has_{cohort}"))
        aggregates.append(
            F.min(when(in_cohort, col("service_dt"))).alias(f"first_{cohort}")
        )
    return classify_scans(scans, imaging_types).groupBy("mrn").agg(*aggregates)
