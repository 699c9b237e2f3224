"""Feasibility report: patient characteristics and measurement recency for each scan cohort."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, when

from cohortloom.functions.body import WEIGHT_STATUS_LEVELS
from cohortloom.operators.columns import mask_columns
from cohortloom.operators.quantiles import QUARTILES
from cohortloom.operators.reshape import records, union_tables
from cohortloom.operators.summaries import (
    describe_categorical,
    describe_continuous,
    histogram,
)
from cohortloom.plans.selection.cohorts import (
    SELECTION_INPUTS,
    load_cohorts,
    build_cohorts_without_specimen_columns,
)
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

CONTINUOUS = (
    "age_at_diagnosis_num",
    "weight_kg",
    "height_m",
    "bmi",
    "scan_gap_days",
    "weight_days_before",
    "height_gap_days",
)
CATEGORICAL = (
    "gender_src_desc",
    "race_cr_src_desc_1",
    "ethnicity_src_desc",
    "bmi_cat",
    "stage_2018_seer_at_first_contact",
    "stage_tnm_clin_group_2018_cd",
    "stage_tnm_cs_mixed_group_desc",
    "drug_given_as_part_of_therapy_desc",
)
# Treatment changes body size, so values derived from post-treatment readings are excluded from the profile.
REQUIRES_PRIOR_READING = {
    "weight_days_before": ("weight_kg", "bmi", "bmi_cat"),
    "height_days_before": ("height_m", "bmi", "bmi_cat"),
}
BIN_WIDTH_DAYS = {"scan": 100, "weight": 1, "height": 20}
_MEASURES = ("height", "weight")


def summarise_cohorts(cohorts: DataFrame) -> DataFrame:
    """Summarise each cohort with quartiles for continuous variables and frequencies for categorical ones."""
    patients = mask_columns(cohorts, REQUIRES_PRIOR_READING).withColumn(
        "height_gap_days", _height_gap()
    )
    group_keys = ["cohort", "variable"]
    numeric_values = records(
        [(name, col(name).cast("double")) for name in CONTINUOUS], ("variable", "value")
    )
    continuous = describe_continuous(
        patients.select("cohort", inline(numeric_values)), group_keys
    )

    observed_levels = [(name, col(name), 1) for name in CATEGORICAL]
    required_levels = [("bmi_cat", level, 0) for level in WEIGHT_STATUS_LEVELS]
    levels = records(observed_levels + required_levels, ("variable", "level", "n"))
    categorical = describe_categorical(
        patients.select("cohort", inline(levels)), group_keys
    )
    return union_tables([continuous.withColumn("level", lit("")), categorical]).select(
        *group_keys, "level", "n", "n_missing", "percent", *QUARTILES
    )


def bin_gaps(
    cohorts: DataFrame, limits: Mapping[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Build histograms of the days from scan, weight and height to treatment.

    `limits` optionally maps a measure to inclusive bounds; values outside them are dropped before binning.
    """
    gaps = {
        "scan": col("scan_gap_days"),
        "weight": col("weight_days_before"),
        "height": _height_gap(),
    }
    for measure, (lower, upper) in (limits or {}).items():
        gaps[measure] = when(gaps[measure].between(lower, upper), gaps[measure])
    measures = [
        (measure, gap.cast("double"), BIN_WIDTH_DAYS[measure])
        for measure, gap in gaps.items()
    ]
    values = cohorts.select(
        "cohort", inline(records(measures, ("measure", "value", "width")))
    )
    return histogram(values, ["cohort", "measure"])


def list_post_treatment_readings(cohorts: DataFrame) -> DataFrame:
    """List the heights and weights first measured after treatment began, with negative `gap_days`."""
    readings = [
        (measure, col(measure), col(f"{measure}_date"), -col(f"{measure}_days_after"))
        for measure in _MEASURES
    ]
    field_names = ("measure", "value", "reading_date", "gap_days")
    return cohorts.select(
        "cohort", "mrn", inline(records(readings, field_names))
    ).filter("gap_days IS NOT NULL")


def publish_profile(cohorts: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Save the summary, gap histograms and post-treatment readings; return the saved summary."""
    tables = {
        "cohort_profile": summarise_cohorts(cohorts),
        "gap_histograms": bin_gaps(cohorts),
        "late_readings": list_post_treatment_readings(cohorts),
    }
    return snapshots.save_all(tables)["cohort_profile"]


def profile_saved_cohorts(
    spark: SparkSession, output_dir: str, snapshot_date: dt.date
) -> DataFrame:
    """Publish the feasibility report for the cohorts that the selection job saved on `snapshot_date`."""
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    return publish_profile(load_cohorts(snapshots), snapshots)


def cohort_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish the feasibility report for both scan cohorts directly from the raw extracts."""
    cohorts = _build_cohorts_from_extracts(spark, input_dir)
    profile_columns = {"cohort", "mrn", *CONTINUOUS, *CATEGORICAL}
    projected = cohorts.select(
        [
            name
            for name in cohorts.columns
            if name in profile_columns or name.startswith(_MEASURES)
        ]
    )
    return publish_profile(
        checkpoint(projected), Snapshots(spark, output_dir, run_date)
    )


def gap_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin the days from scan, weight and height to treatment to assess measurement recency."""
    return bin_gaps(_build_cohorts_from_extracts(spark, input_dir))


def late_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the selected patients whose height or weight was only measured after treatment began."""
    return list_post_treatment_readings(_build_cohorts_from_extracts(spark, input_dir))


def _build_cohorts_from_extracts(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_cohorts_without_specimen_columns(
        **read_extracts(spark, input_dir, *SELECTION_INPUTS)
    )


def _height_gap() -> Column:
    """Return days from height reading to treatment. Later readings are negative for PET/CT and null otherwise."""
    return coalesce(
        "height_days_before", when(col("cohort") == "petct", -col("height_days_after"))
    )
