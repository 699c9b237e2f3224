"""Summarise readings and scans by year to detect drift, unit errors and gaps in accrual."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from cohortloom.functions.dates import elapsed_days
from cohortloom.functions.numbers import finite
from cohortloom.operators.quantiles import QUARTILES, SKETCH_ACCURACY
from cohortloom.operators.reshape import explode_with_overall
from cohortloom.operators.summaries import describe_continuous
from cohortloom.plans.selection.scans import with_cohorts
from cohortloom.plans.selection.vitals import VALUE_COLUMNS
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extract, read_extracts

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_LOG_REGISTERS = 14


def summarise_readings(ht_wt: DataFrame) -> DataFrame:
    """Compute exact counts, range, quartiles and SD of raw heights and weights, per year and overall."""
    # Readings have limited precision, so one scan reduces any number of them to a small frequency table.
    readings = _unpivot_readings(
        ht_wt.filter("vitals_dtm IS NOT NULL").withColumn("year", year("vitals_dtm")),
        "year",
    )
    frequencies = checkpoint(readings.groupBy("measure", "year", "value").count())
    by_period = frequencies.withColumn("period", explode_with_overall("year"))
    return describe_continuous(by_period, ["measure", "period"], copies="count")


def estimate_gap_quartiles(ht_wt: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the days from reading to treatment, per measure and treatment year."""
    gaps = ht_wt.filter(
        "vitals_dtm IS NOT NULL AND treatment_start_dt IS NOT NULL"
    ).withColumns(
        {
            "gap": elapsed_days("vitals_dtm", "treatment_start_dt"),
            "treatment_year": year("treatment_start_dt"),
        }
    )
    quartiles = percentile_approx("gap", list(QUARTILES.values()), SKETCH_ACCURACY)
    return (
        _unpivot_readings(gaps, "gap", "treatment_year")
        .filter("value IS NOT NULL")
        .groupBy("measure", "treatment_year")
        .agg(
            count("*").alias("n"),
            *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)]
        )
    )


def estimate_scanned_patients(scans: DataFrame, imaging_types: DataFrame) -> DataFrame:
    """Count scans and estimate distinct patients per cohort and year. The overall row merges yearly HLL sketches."""
    valid_scans = with_cohorts(
        scans.filter("mrn IS NOT NULL AND service_dt IS NOT NULL"),
        imaging_types,
        "left",
    )
    # Hash the MRNs first because the HLL sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("mrn"), SKETCH_LOG_REGISTERS)
    return (
        valid_scans.withColumn(
            "cohort", expr("explode(array_prepend(ifnull(cohorts, array()), 'any'))")
        )
        .groupBy("cohort", year("service_dt").alias("year"))
        .agg(count("*").alias("n_scans"), patient_sketch.alias("patients"))
        .withColumn("period", explode_with_overall("year"))
        .groupBy("cohort", "period")
        .agg(
            F.sum("n_scans").alias("n_scans"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def reading_summary_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics for all raw heights and weights, per year and overall."""
    return summarise_readings(read_extract(spark, input_dir, "ht_wt"))


def approx_gap_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles of the days from height and weight readings to treatment, per treatment year."""
    return estimate_gap_quartiles(read_extract(spark, input_dir, "ht_wt"))


def approx_scanned_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many patients have any scan, a PET/CT scan or a contrast scan, per year and overall."""
    return estimate_scanned_patients(
        **read_extracts(spark, input_dir, "scans", "imaging_types")
    )


def _unpivot_readings(readings: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot height and weight into rows of `id_cols`, `measure` and `value`. Non-finite values become null."""
    cleaned = readings.withColumns(
        {measure: finite(column) for measure, column in VALUE_COLUMNS.items()}
    )
    return cleaned.unpivot(list(id_cols), list(VALUE_COLUMNS), "measure", "value")
