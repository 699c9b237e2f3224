"""Classify billed scans by imaging type and select the closest pre-treatment scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    inline,
    struct,
    when,
)

from cohortloom.functions.columns import all_not_null
from cohortloom.functions.dates import elapsed_days
from cohortloom.operators.asof import asof_join
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import records
from cohortloom.operators.skew import is_small
from cohortloom.plans.codebook import COHORT_FLAGS, COHORTS
from cohortloom.sources.extracts import read_extracts


def with_cohorts(
    scans: DataFrame, imaging_types: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add a `cohorts` array listing the cohorts that each scan's type qualifies for.

    Unmatched scans are dropped, or get null with a left join. The lookup table is first aggregated to
    one row per type, so duplicate types cannot cause join fan-out.
    """
    qualifying_cohorts = [
        F.max(when(col(flag) == 1, cohort)) for cohort, flag in COHORT_FLAGS.items()
    ]
    usable_types = (
        imaging_types.groupBy("charge_service_desc")
        .agg(array_compact(array(*qualifying_cohorts)).alias("cohorts"))
        .filter("size(cohorts) > 0")
    )
    if is_small(imaging_types):
        usable_types = broadcast(usable_types)
    return scans.join(usable_types, "charge_service_desc", how)


def classify_scans(scans: DataFrame, imaging_types: DataFrame) -> DataFrame:
    """Return one row per scan and cohort that its type qualifies for."""
    return with_cohorts(scans, imaging_types).selectExpr(
        "explode(cohorts) AS cohort",
        "rid AS scan_rid",
        "mrn",
        "service_dt",
        "charge_service_desc",
    )


def select_closest_scans(
    tumours: DataFrame, scans: DataFrame, imaging_types: DataFrame
) -> DataFrame:
    """Select the closest pre-treatment scan per cohort and patient, across all of the patient's tumours.

    Ties are broken by the lowest `registry_rid` in `tumours`, then the lowest scan rid. The selected
    tumour's remaining columns follow the scan columns.
    """
    scan = struct(col("rid").alias("scan_rid"), "service_dt", "charge_service_desc")
    matched = asof_join(
        tumours.filter(all_not_null("mrn", "first_treatment_dt")),
        with_cohorts(scans, imaging_types),
        ["mrn"],
        anchor_time="first_treatment_dt",
        event_time="service_dt",
        values={
            cohort: when(array_contains("cohorts", cohort), scan) for cohort in COHORTS
        },
        tie_break=["rid"],
        anchor_id="registry_rid",
    )
    gap = elapsed_days("scan.service_dt", "first_treatment_dt").alias("scan_gap_days")
    # Unlike `unpivot`, `inline` keeps the rows partitioned by patient.
    cohort_scans = records(
        [(cohort, col(cohort)) for cohort in COHORTS], ("cohort", "scan")
    )
    candidates = (
        matched.select(*tumours.columns, inline(cohort_scans))
        .filter("scan IS NOT NULL")
        .select(
            "cohort",
            "mrn",
            "registry_rid",
            "scan.*",
            gap,
            *tumours.drop("mrn", "registry_rid").columns
        )
    )
    return first_per_key(
        candidates, ["cohort", "mrn"], ["scan_gap_days", "registry_rid"]
    )


def scans_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify billed scans as contrast or PET/CT using the manually maintained imaging type lookup."""
    return classify_scans(**read_extracts(spark, input_dir, "scans", "imaging_types"))
