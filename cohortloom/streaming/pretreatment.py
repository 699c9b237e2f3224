"""Maintain each patient's baseline weight and closest pre-treatment scans as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, struct

from cohortloom.functions.dates import calendar_date, elapsed_days
from cohortloom.functions.numbers import is_finite
from cohortloom.operators.asof import asof_join, closeness
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.plans.selection.scans import classify_scans
from cohortloom.scratch import checkpoint, output_folder
from cohortloom.sources.extracts import read_extracts, stream_extract
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.sink import upsert_stream


def select_closest_weights(readings_df: DataFrame) -> DataFrame:
    """Select each patient's closest weight before treatment, falling back to the closest after.

    On a stream, this keeps one state row per patient.
    """
    gap_days = datediff(
        calendar_date("treatment_start_dt"), calendar_date("vitals_dtm")
    )
    weight = col("vitals_value_weight").alias("weight")
    reading = struct(
        closeness(gap_days), "rid", "vitals_dtm", weight, gap_days.alias("gap_days")
    )
    return (
        readings_df.filter(
            isnotnull("mrn") & gap_days.isNotNull() & is_finite("vitals_value_weight")
        )
        .groupBy("mrn")
        .agg(F.min(reading).alias("best"), count("*").alias("n_readings"))
        .select(
            "mrn",
            "best.rid",
            "best.vitals_dtm",
            "best.weight",
            "best.gap_days",
            "n_readings",
        )
    )


def match_to_treatment(
    scans_df: DataFrame, imaging_types_df: DataFrame, tumours_df: DataFrame
) -> DataFrame:
    """Return the closest pre-treatment scan and the number of pre-treatment scans per cohort and patient."""
    joined_df = asof_join(
        classify_scans(scans_df, imaging_types_df).drop("charge_service_desc").dropna(),
        tumours_df,
        ["mrn"],
        anchor_time="service_dt",
        event_time="first_treatment_dt",
        values={"tumour": struct("rid", "first_treatment_dt")},
        tie_break=["rid"],
        direction="after",
    )
    gap_days = elapsed_days("service_dt", "tumour.first_treatment_dt")
    matched_df = joined_df.filter("tumour IS NOT NULL")
    return _reduce_to_closest(
        matched_df.withColumns(
            {"registry_rid": col("tumour.rid"), "gap_days": gap_days, "n_scans": lit(1)}
        )
    )


def stream_pretreatment_weight(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's baseline weight for the start of treatment as readings arrive."""
    table = KeyedTable(
        spark, f"{output_folder(spark, output_dir)}/pretreatment_weight", ["mrn"]
    )
    return upsert_stream(
        select_closest_weights(stream_extract(spark, input_dir, "ht_wt")), table
    )


def stream_pretreatment_scans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each eligible patient's closest pre-treatment scan of each type as scans arrive."""
    table = KeyedTable(
        spark,
        f"{output_folder(spark, output_dir)}/pretreatment_scans",
        ["cohort", "mrn"],
    )
    static_tables = read_extracts(spark, input_dir, "imaging_types", "registry")
    tumours_df = filter_eligible_tumours(static_tables["registry"])

    def merge_closest_scans(batch_df: DataFrame) -> DataFrame:
        updates_df = match_to_treatment(
            batch_df, static_tables["imaging_types"], tumours_df
        )
        if not table.labels():
            return updates_df
        updates_df = checkpoint(updates_df)
        return _reduce_to_closest(
            updates_df.unionByName(
                table.read().join(updates_df, table.keys, "left_semi")
            )
        )

    return upsert_stream(
        stream_extract(spark, input_dir, "scans"), table, merge_closest_scans
    )


def _reduce_to_closest(candidates_df: DataFrame) -> DataFrame:
    """Select the closest scan and sum the scan counts per cohort and patient.

    The aggregation is associative and commutative, so it can also merge partial results.
    """
    closest_scan = F.min(
        struct("gap_days", "registry_rid", "scan_rid", "service_dt")
    ).alias("best")
    aggregated_df = candidates_df.groupBy("cohort", "mrn").agg(
        closest_scan, F.sum("n_scans").alias("n_scans")
    )
    return aggregated_df.select(
        "cohort",
        "mrn",
        "best.registry_rid",
        "best.scan_rid",
        "best.service_dt",
        "best.gap_days",
        "n_scans",
    )
