"""Height and weight readings, the largest extract. It is skewed: ward scales record many readings under one MRN."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc_nulls_last,
    struct,
    when,
)

from cohortloom.functions.body import bmi
from cohortloom.functions.columns import nulls_last
from cohortloom.functions.dates import calendar_date
from cohortloom.functions.numbers import is_finite
from cohortloom.operators.asof import asof_join
from cohortloom.operators.joins import filter_by_substring
from cohortloom.operators.ordered import fill_gaps
from cohortloom.operators.skew import lookup_join
from cohortloom.plans.cleaning.samples import filter_study_shipments
from cohortloom.plans.cleaning.slices import join_latest_slices
from cohortloom.plans.selection.vitals import VALUE_COLUMNS, select_closest_readings
from cohortloom.sources.extracts import read_extract, read_extracts
from cohortloom.sources.snapshots import Snapshots
from cohortloom.sources.sorted_files import save_sorted


def vitals_at_scan(patients: DataFrame, ht_wt: DataFrame) -> DataFrame:
    """Return each patient's weight and height at `scan_date`, if both exist. Expects one row per patient."""
    readings = lookup_join(ht_wt, patients.select("mrn", "scan_date"), ["mrn"])
    return select_closest_readings(readings, col("scan_date")).drop("same_start")


def join_vitals_to_scans(scans: DataFrame, ht_wt: DataFrame) -> DataFrame:
    """As-of join each scan to the latest weight and height on or before its date, or else the earliest after it."""
    reading_date = calendar_date("vitals_dtm")
    joined = asof_join(
        scans.selectExpr("rid AS scan_rid", "mrn", "service_dt"),
        ht_wt,
        ["mrn"],
        anchor_time=calendar_date("service_dt"),
        event_time=reading_date,
        values={
            measure: when(
                is_finite(column),
                struct(col(column).alias("value"), reading_date.alias("day")),
            )
            for measure, column in VALUE_COLUMNS.items()
        },
        tie_break=["rid"],
        direction="before_else_after",
    )
    vitals_cols = []
    for measure in VALUE_COLUMNS:
        vitals_cols.append(col(f"{measure}.value").alias(measure))
        vitals_cols.append(
            datediff(calendar_date("service_dt"), f"{measure}.day").alias(
                f"{measure}_gap_days"
            )
        )
    return joined.select("scan_rid", "mrn", "service_dt", *vitals_cols).withColumn(
        "bmi", bmi("weight", "height")
    )


def impute_heights(ht_wt: DataFrame) -> DataFrame:
    """Return every reading with its height (imputed if missing), the height's source rid, and the BMI."""
    observed_height = struct(
        col("vitals_value_height").alias("height"), col("rid").alias("height_rid")
    )
    readings = ht_wt.withColumn(
        "supplied", when(is_finite("vitals_value_height"), observed_height)
    )
    imputed = fill_gaps(
        readings, ["mrn"], [*nulls_last("vitals_dtm"), "rid"], "supplied"
    )
    return imputed.select(
        "rid",
        "mrn",
        "vitals_dtm",
        "supplied.*",
        bmi("vitals_value_weight", "supplied.height").alias("bmi"),
    )


def scan_vitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each study patient's closest weight and height before the CT scan, falling back to the closest after."""
    extracts = read_extracts(spark, input_dir, "manifest", "body_comp", "ht_wt")
    patients = join_latest_slices(
        filter_study_shipments(extracts["manifest"]), extracts["body_comp"]
    )
    return vitals_at_scan(patients, extracts["ht_wt"])


def body_size_at_every_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every billed scan with the weight, height and BMI as of its date."""
    return join_vitals_to_scans(**read_extracts(spark, input_dir, "scans", "ht_wt"))


def fill_heights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backward-fill, then forward-fill, each patient's missing heights so BMI can be computed for every weight."""
    return impute_heights(read_extract(spark, input_dir, "ht_wt"))


def vitals_id_contains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find readings whose MRN contains a study patient's MRN as a substring, so padded MRNs also match."""
    extracts = read_extracts(spark, input_dir, "ht_wt", "manifest")
    matches = filter_by_substring(
        extracts["ht_wt"], filter_study_shipments(extracts["manifest"]), "mrn"
    )
    return matches.select("rid", "mrn", "vitals_dtm", "is_exact")


def sorted_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Write all readings to files in a deterministic order: by patient, newest first, nulls last."""
    sort_cols = [asc_nulls_last("mrn"), desc_nulls_last("vitals_dtm"), "rid"]
    readings = read_extract(spark, input_dir, "ht_wt")
    saved_df = save_sorted(
        Snapshots(spark, output_dir, run_date), "sorted_readings", readings, sort_cols
    )
    return saved_df.select("position", "rid", "mrn", "vitals_dtm")
