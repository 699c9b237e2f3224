"""Streaming study accrual counts: usable scans and carriers of each mutated gene."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, trunc

from cohortloom.functions.dates import calendar_date
from cohortloom.functions.numbers import percent
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.cleaning.samples import (
    distinct_sample_patients,
    filter_study_shipments,
)
from cohortloom.plans.selection.scans import with_cohorts
from cohortloom.scratch import output_folder
from cohortloom.sources.extracts import read_extract, stream_extract
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.distinct_counts import maintain_distinct_counts


def stream_monthly_scan_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain scan counts per month and type, deduplicating scans that were billed more than once."""
    table_dir = f"{output_folder(spark, output_dir)}/monthly_scan_counts"
    scans_df = stream_extract(spark, input_dir, "scans").filter(
        "mrn IS NOT NULL AND service_dt IS NOT NULL"
    )
    classified_df = (
        with_cohorts(scans_df, read_extract(spark, input_dir, "imaging_types"), "left")
        .withColumn("cohort", expr("explode(ifnull(cohorts, array('other')))"))
        .withColumn("month_start", trunc(calendar_date("service_dt"), "month"))
    )
    scan_key = struct("mrn", "service_dt", "charge_service_desc")
    counts_df = maintain_distinct_counts(
        classified_df, scan_key, KeyedTable(spark, table_dir, ["cohort", "month_start"])
    )
    return counts_df.withColumnRenamed("n_distinct", "n_scans")


def stream_gene_carriers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the count and percentage of study patients carrying each gene, per release, as variant calls arrive."""
    table_dir = f"{output_folder(spark, output_dir)}/gene_carriers"
    sample_patients_df = distinct_sample_patients(
        filter_study_shipments(read_extract(spark, input_dir, "manifest"))
    )
    hot_keys = HotKeys(read_extract(spark, input_dir, "ch_calls"), ["source_sample_id"])
    calls_df = hot_keys.join(
        stream_extract(spark, input_dir, "ch_calls"), sample_patients_df
    )
    # Also count every call under a null gene, so that row holds the total number of sequenced patients.
    calls_df = calls_df.withColumn(
        "gene", expr("explode(array_distinct(array(gene, NULL)))")
    )
    counts_df = maintain_distinct_counts(
        calls_df, col("mrn"), KeyedTable(spark, table_dir, ["release_date", "gene"])
    )

    carriers_df = counts_df.filter("gene IS NOT NULL").selectExpr(
        "release_date", "gene", "n_distinct AS n_carriers"
    )
    sequenced_df = counts_df.filter("gene IS NULL").selectExpr(
        "release_date", "n_distinct AS n_sequenced"
    )
    return carriers_df.join(sequenced_df, "release_date").withColumn(
        "percent", percent("n_carriers", "n_sequenced")
    )
