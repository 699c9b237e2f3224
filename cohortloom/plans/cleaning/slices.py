"""Clean CT slice measurements. The patient and scan date are only available in the slice name."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    regexp_extract,
    struct,
    substring,
    unix_date,
    when,
)

from cohortloom.functions.columns import nulls_last, sort_key
from cohortloom.functions.dates import parse_month_day_year
from cohortloom.functions.numbers import is_finite
from cohortloom.operators.columns import find_columns, null_non_finite
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.quantiles import SKETCH_ACCURACY, TERTILE_LEVELS
from cohortloom.operators.reshape import records, union_tables
from cohortloom.plans.codebook import SLICE_MEASURES
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.snapshots import Snapshots

# A slice is named <mrn>.<month>.<day>.<year>, followed by anything but a digit.
MRN_PREFIX_PATTERN = r"^[0-9]+"
BEFORE_DATE = r"[0-9]+\."
AFTER_DATE = r"(?![0-9]).*"
FACET_ORDER = ("muscle_hu", "muscle_cm2", "vat_cm2", "sat_cm2", "imat_cm2")


def parse_slice_names(body_comp: DataFrame) -> DataFrame:
    """Parse `mrn` and `scan_date` from slice names. Rows with no MRN prefix are dropped; invalid dates become null."""
    starts_with_digit = substring("slice_name", 1, 1).between("0", "9")
    return body_comp.filter(starts_with_digit).withColumns(
        {
            "mrn": regexp_extract("slice_name", MRN_PREFIX_PATTERN, 0),
            "scan_date": parse_month_day_year("slice_name", BEFORE_DATE, AFTER_DATE),
        }
    )


def pick_latest_slices(body_comp: DataFrame) -> DataFrame:
    """Return the latest slice for each patient, using an undated slice only if no dated one exists."""
    latest = first_per_key(parse_slice_names(body_comp), ["mrn"], _latest_first())
    return null_non_finite(
        latest.selectExpr(
            "mrn", "scan_date", "rid AS slice_rid", "slice_name", *SLICE_MEASURES
        )
    )


def join_latest_slices(patients: DataFrame, body_comp: DataFrame) -> DataFrame:
    """Return one row per `mrn` in `patients` with the latest slice's date, name and measures, or nulls if none exists.

    The slice is aggregated as a single struct, so all plan steps that use any of its fields share one scan and shuffle.
    """
    order_key = when(isnotnull("slice_name"), sort_key(_latest_first()))
    latest = min_by(struct("scan_date", "slice_name", *SLICE_MEASURES), order_key)
    by_patient = (
        union_tables(
            [
                patients.selectExpr("mrn", "true AS is_wanted"),
                parse_slice_names(body_comp),
            ]
        )
        .groupBy("mrn")
        .agg(bool_or("is_wanted").alias("is_wanted"), latest.alias("slice"))
    )
    return null_non_finite(
        by_patient.filter("is_wanted AND mrn IS NOT NULL").select("mrn", "slice.*")
    )


def unpivot_measures(body_comp: DataFrame) -> DataFrame:
    """Unpivot the columns ending in _cm2 or _hu into one row per slice and measure, keeping only finite values."""
    positions = {name: position for position, name in enumerate(FACET_ORDER, 1)}
    measures = [
        (*name.rsplit("_", 1), lit(positions.get(name)).cast("int"), col(name))
        for name in find_columns(body_comp, suffix=("_cm2", "_hu"))
    ]
    field_names = ("tissue", "unit", "measure_order", "value")
    return body_comp.select(
        "rid", "slice_name", inline(records(measures, field_names))
    ).filter(is_finite("value"))


def estimate_cut_points(body_comp: DataFrame) -> DataFrame:
    """Compute two approximate tertile cut points per measure across all slices. Both are observed values."""
    percentiles = percentile_approx("value", [1 / 3, 2 / 3], SKETCH_ACCURACY).alias(
        "thirds"
    )
    by_measure = _finite_measures(body_comp).groupBy("measure").agg(percentiles)
    return by_measure.selectExpr(
        "measure", "thirds[0] AS low_cut", "thirds[1] AS high_cut"
    )


def apply_cut_points(body_comp: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Bin each finite measure as Low, Medium or High. The cut points may come from earlier slices."""
    value = col("value")
    low, medium, high = TERTILE_LEVELS
    tertile = (
        when(value <= col("low_cut"), low)
        .when(value <= col("high_cut"), medium)
        .otherwise(high)
    )
    joined = _finite_measures(body_comp).join(broadcast_if_small(cut_points), "measure")
    return joined.select(
        "rid", "measure", "value", "low_cut", "high_cut", tertile.alias("tertile")
    )


def latest_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the patient and scan date from CT slice names and return each patient's latest slice."""
    return pick_latest_slices(read_extract(spark, input_dir, "body_comp"))


def slice_measures_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the slice measures to long format for summaries by tissue."""
    return unpivot_measures(read_extract(spark, input_dir, "body_comp"))


def approx_slice_tertiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Bin all slice measures into approximate tertiles and save the cut points for reuse on later slices."""
    body_comp = read_extract(spark, input_dir, "body_comp")
    cut_points = Snapshots(spark, output_dir, run_date).save(
        "slice_cut_points", estimate_cut_points(body_comp)
    )
    return apply_cut_points(body_comp, cut_points)


def _latest_first() -> list[Column]:
    return [*nulls_last(-unix_date("scan_date")), col("rid")]


def _finite_measures(body_comp: DataFrame) -> DataFrame:
    return body_comp.unpivot("rid", list(SLICE_MEASURES), "measure", "value").filter(
        is_finite("value")
    )
