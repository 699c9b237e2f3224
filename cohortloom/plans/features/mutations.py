"""Clonal haematopoiesis (CH) calls by patient: counts, indicator matrices and changes between releases."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from cohortloom.functions.levels import recode, restrict_to
from cohortloom.functions.text import unite
from cohortloom.operators.indicators import (
    dense_matrix,
    collect_item_sets,
    matrix_cells,
    with_column_names,
    build_vocabulary,
    sparse_matrix,
)
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import HotKeys, lookup_join
from cohortloom.plans.cleaning.samples import filter_release, distinct_sample_patients
from cohortloom.plans.codebook import CH_LEVELS, LYMPHOID_CH, MODELLED_GENES
from cohortloom.scratch import checkpoint
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

CALL_INPUTS = ("ch_calls", "manifest")


def link_latest_calls(ch_calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Apply `link_calls` to the lab's latest release."""
    return link_calls(filter_release(ch_calls, "newest"), manifest)


def link_calls(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join calls to patients, returning one row per call and patient with `variant` formatted as <gene>_<change>."""
    return lookup_join(
        calls, distinct_sample_patients(manifest), ["source_sample_id"]
    ).select(
        "rid",
        "mrn",
        "source_sample_id",
        restrict_to("ch_status", CH_LEVELS).alias("ch_status"),
        "gene",
        "variant_p",
        when(isnotnull("gene"), unite("gene", "variant_p")).alias("variant"),
        "l_ch",
    )


def mutation_profiles(calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per sequenced patient: statuses, lymphoid flag, mutation count, genes and variants.

    `statuses` holds each distinct status, including null. `n_mutations` follows the study definition: it counts all
    of a carrier's call rows, including duplicates and null-gene rows, and is null if no call has a gene.
    """
    status, gene = col("ch_status"), col("gene")
    # Using a flag per status instead of collect_set keeps this a plain hash aggregate when the list columns are pruned.
    statuses = [
        array_repeat(lit(level), _has_value(status, level))
        for level in (*CH_LEVELS, None)
    ]
    return calls.groupBy("mrn").agg(
        concat(*statuses).alias("statuses"),
        when(bool_or("l_ch"), LYMPHOID_CH).alias("patient_l_ch"),
        when(count(gene) > 0, count("*")).alias("n_mutations"),
        sort_array(collect_set(gene)).alias("genes"),
        sort_array(collect_set("variant")).alias("variants"),
        *[
            _has_value(gene, name).alias(column)
            for name, column in MODELLED_GENES.items()
        ],
    )


def with_patient_totals(calls: DataFrame) -> DataFrame:
    """Add the patient's lymphoid flag to every call, and their mutation count to calls with a non-null gene."""
    totals = mutation_profiles(calls).select("mrn", "patient_l_ch", "n_mutations")
    n_mutations = when(isnotnull("gene"), col("n_mutations")).alias("n_mutations")
    return lookup_join(calls, totals, ["mrn"]).select(
        *calls.columns, "patient_l_ch", n_mutations
    )


def compare_releases(ch_calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each patient's CH status and genes between the first and latest releases."""
    no_ch, ch = CH_LEVELS
    # The highest-ranked call determines a patient's status: 2 for CH, 1 for No CH and 0 otherwise.
    status_rank = (
        when(col("ch_status") == ch, 2).when(col("ch_status") == no_ch, 1).otherwise(0)
    )
    ranked_calls = union_tables(
        filter_release(ch_calls, release).select(
            "source_sample_id", "gene", status_rank.alias(side)
        )
        for release, side in (("first", "old"), ("newest", "new"))
    )
    max_ranks = [F.max("old").alias("old"), F.max("new").alias("new")]
    by_sample = ranked_calls.groupBy("source_sample_id", "gene").agg(*max_ranks)
    joined = HotKeys(manifest, ["source_sample_id"]).join(
        distinct_sample_patients(manifest), by_sample, spread_by="mrn"
    )
    by_gene = joined.groupBy("mrn", "gene").agg(*max_ranks)
    by_patient = by_gene.groupBy("mrn").agg(
        *max_ranks,
        sort_array(collect_list(when(isnull("old"), col("gene")))).alias(
            "genes_gained"
        ),
        sort_array(collect_list(when(isnull("new"), col("gene")))).alias("genes_lost"),
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(col("old") != col("new"), "status")
        .when(size("genes_gained") + size("genes_lost") > 0, "genes")
        .otherwise("same")
    )
    statuses = [
        recode(side, {1: no_ch, 2: ch}).alias(f"{side}_status")
        for side in ("old", "new")
    ]
    return by_patient.select(
        "mrn", *statuses, "genes_gained", "genes_lost", change_type.alias("change")
    )


def publish_gene_matrix(calls: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Save the wide gene matrix and its column-to-gene mapping, and return all cells in long format.

    The genes are collected to the driver because they define the matrix schema.
    """
    column_mapping = snapshots.save(
        "gene_matrix_columns",
        with_column_names(build_vocabulary(calls, "gene"), "gene"),
    )
    gene_by_column = {
        row.column_name: row.gene for row in sorted(column_mapping.collect())
    }
    snapshots.save("gene_matrix", dense_matrix(calls, "mrn", "gene", gene_by_column))
    return matrix_cells(
        collect_item_sets(calls, "mrn", "gene"), "mrn", "gene", column_mapping
    )


def patient_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the latest calls to patients and add each patient's mutation count and lymphoid flag."""
    return with_patient_totals(
        link_latest_calls(**read_extracts(spark, input_dir, *CALL_INPUTS))
    )


def ch_status_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-patient changes between the lab's first and latest releases."""
    return compare_releases(**read_extracts(spark, input_dir, *CALL_INPUTS))


def gene_indicator_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish the patient-by-gene matrix of 0/1 mutation indicators, and return it in long format."""
    calls = checkpoint(
        link_latest_calls(**read_extracts(spark, input_dir, *CALL_INPUTS)).select(
            "mrn", "gene"
        )
    )
    return publish_gene_matrix(calls, Snapshots(spark, output_dir, run_date))


def variant_indicator_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Build the very wide patient-by-variant matrix in sparse form, and publish its vocabulary."""
    calls = checkpoint(
        link_latest_calls(**read_extracts(spark, input_dir, *CALL_INPUTS)).select(
            "mrn", "variant"
        )
    )
    vocabulary = Snapshots(spark, output_dir, run_date).save(
        "variant_vocabulary", build_vocabulary(calls, "variant")
    )
    return sparse_matrix(calls, "mrn", "variant", vocabulary).toDF(
        "mrn", "n_columns", "variant_indexes", "variants"
    )


def _has_value(column: Column, value: str | None) -> Column:
    """Return an aggregate expression that is 1 if the group contains `value` (null-safe), otherwise 0."""
    return F.max(column.eqNullSafe(value).cast("int"))
