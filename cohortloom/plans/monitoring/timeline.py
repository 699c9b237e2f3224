"""Combine each patient's events into a single timeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from cohortloom.functions.dates import elapsed_days
from cohortloom.operators.columns import null_non_finite
from cohortloom.operators.reshape import union_tagged
from cohortloom.operators.skew import lookup_join
from cohortloom.sources.extracts import read_extracts

# Maps each source table to its (event time, event detail) columns.
EVENT_SOURCES = {
    "registry": ("first_treatment_dt", "tumor_id"),
    "scans": ("service_dt", "charge_service_desc"),
    "biobank": ("specimen_collection_dt", "sample_id"),
    "ht_wt": ("vitals_dtm", "vitals_value_weight"),
}


def build_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the four event sources and add the days since each patient's earliest treatment."""
    events = {
        source: tables[source].selectExpr(
            "rid", "mrn", f"{time_col} AS event_dt", detail_col
        )
        for source, (time_col, detail_col) in EVENT_SOURCES.items()
    }
    first_treatments = (
        tables["registry"]
        .groupBy("mrn")
        .agg(F.min("first_treatment_dt").alias("treated"))
    )
    days = elapsed_days("treated", "event_dt")
    return lookup_join(
        null_non_finite(union_tagged(events, "source")),
        first_treatments,
        ["mrn"],
        "left",
    ).select(
        "source",
        "rid",
        "mrn",
        "event_dt",
        days.alias("days_from_treatment"),
        rint(days).cast("bigint").alias("study_day"),
        *[detail_col for _, detail_col in EVENT_SOURCES.values()],
    )


def patient_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union treatments, scans, specimens and readings into one timeline relative to first treatment."""
    return build_timeline(read_extracts(spark, input_dir, *EVENT_SOURCES))
