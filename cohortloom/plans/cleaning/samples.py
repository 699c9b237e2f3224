"""Link samples across requests, the shipping manifest and lab results."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    split,
    struct,
    when,
)

from cohortloom.functions.levels import restrict_to
from cohortloom.functions.text import replace_first
from cohortloom.operators.fan_out import find_fan_out_keys, tiled_join
from cohortloom.operators.reshape import explode_list, split_columns, union_tables
from cohortloom.operators.skew import HotKeys, lookup_join
from cohortloom.plans.codebook import CH_LEVELS, STUDY_ID_MARKER
from cohortloom.plans.selection.specimens import FAMILY_SEPARATOR, SAMPLE_SEPARATOR
from cohortloom.sources.extracts import read_extract, read_extracts

LINK_INPUTS = ("manifest", "ch_calls", "samples_selected")
ANY_SEPARATOR = f"{SAMPLE_SEPARATOR}|{FAMILY_SEPARATOR}"
REQUEST_DETAILS = (
    "tumor_id",
    "collection_dt_germline",
    "sample_type_germline",
    "sample_family_id_germline",
)


def filter_release(
    ch_calls: DataFrame, release: Literal["first", "newest"]
) -> DataFrame:
    """Filter the calls to the lab's first or latest release."""
    release_date = ch_calls.agg(
        {"first": F.min, "newest": F.max}[release]("release_date")
    ).scalar()
    return ch_calls.filter(col("release_date") == release_date)


def filter_study_shipments(manifest: DataFrame) -> DataFrame:
    """Filter the manifest to this study, excluding controls, blanks and other studies' samples."""
    return manifest.filter(col("study_id").contains(STUDY_ID_MARKER))


def distinct_sample_patients(manifest: DataFrame) -> DataFrame:
    """Return distinct non-null (sample, patient) pairs, so that a sample shipped twice counts once."""
    return manifest.select("source_sample_id", "mrn").dropna().distinct()


def first_release_statuses(ch_calls: DataFrame) -> DataFrame:
    """Return each sample's distinct CH statuses in the first release, with the lowest call `rid` for each."""
    sample_id = col("source_sample_id").alias("sample_id_requested")
    status = restrict_to("ch_status", CH_LEVELS).alias("ch_status")
    return (
        filter_release(ch_calls, "first")
        .groupBy(sample_id, status)
        .agg(F.min("rid").alias("call_rid"))
    )


def explode_requests_by_sample(samples_selected: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct sample ID."""
    sample_ids = array_remove(
        array_distinct(split("sample_id_germline", ANY_SEPARATOR)), ""
    )
    return samples_selected.select(
        col("rid").alias("request_rid"),
        "mrn",
        explode(sample_ids).alias("sample_id_requested"),
        *REQUEST_DETAILS,
    )


def link_shipments(
    manifest: DataFrame,
    ch_calls: DataFrame,
    samples_selected: DataFrame,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Left join shipped study samples to their first-release CH status and their request, which identifies the tumour.

    A sample with multiple statuses or requests gets a row for each; unmatched columns are null. If `busy`
    provides the hot patient keys, only those patients' samples are checked for join fan-out.
    """
    shipments = filter_study_shipments(manifest).selectExpr(
        "rid AS manifest_rid",
        "mrn",
        "study_id",
        "source_sample_id AS sample_id_requested",
        "dna_aliquot_number_1_lv_id AS sample_id_germline",
    )
    statuses = first_release_statuses(ch_calls)
    requests = explode_requests_by_sample(samples_selected)
    joined = lookup_join(
        shipments, statuses, ["sample_id_requested"], "left", "manifest_rid"
    )
    busy = busy or find_fan_out_keys([shipments, samples_selected], ["mrn"])
    shipment_key = struct("call_rid", "manifest_rid")
    joined = tiled_join(
        joined,
        requests,
        ["mrn", "sample_id_requested"],
        "left",
        shipment_key,
        "request_rid",
        busy,
    )
    sample_columns = (
        "mrn",
        "study_id",
        "ch_status",
        "sample_id_requested",
        "sample_id_germline",
    )
    return joined.select(
        "call_rid", "manifest_rid", "request_rid", *sample_columns, *REQUEST_DETAILS
    )


def reconcile_shipments(manifest: DataFrame, ch_calls: DataFrame) -> DataFrame:
    """Join shipped wells to their results in the latest release, keeping unmatched rows from both sides.

    The full outer join is implemented as a left join plus an anti join because a hot key, such as
    the null ID of blank wells, can be split in those join types but not in a full join.
    """
    wells = manifest.selectExpr(
        "rid AS manifest_rid", "source_sample_id", "mrn", "study_id"
    )
    results = (
        filter_release(ch_calls, "newest")
        .groupBy("source_sample_id", "ch_status")
        .agg(F.min("rid").alias("call_rid"), count("*").alias("n_calls"))
    )
    unshipped = results.join(
        wells.select("source_sample_id").distinct(), "source_sample_id", "left_anti"
    )
    state = when(isnull("manifest_rid"), "not_shipped").when(
        isnull("call_rid"), "no_result"
    )
    return (
        union_tables(
            [
                lookup_join(
                    wells, results, ["source_sample_id"], "left", "manifest_rid"
                ),
                unshipped,
            ]
        )
        .select(
            "manifest_rid",
            "call_rid",
            "source_sample_id",
            "mrn",
            "study_id",
            "ch_status",
            "n_calls",
        )
        .withColumn("state", state.otherwise("matched"))
    )


def unpack_requests(samples_selected: DataFrame, biobank: DataFrame) -> DataFrame:
    """Return one row per requested sample ID, flagging whether it exists in the biobank for that patient."""
    requested_samples = explode_list(
        samples_selected, "sample_id_germline", ANY_SEPARATOR, "sample_id"
    )
    biobank_samples = (
        biobank.select("mrn", "sample_id")
        .distinct()
        .withColumn("in_biobank", lit(True))
    )
    return lookup_join(
        requested_samples, biobank_samples, ["mrn", "sample_id"], "left"
    ).selectExpr(
        "rid AS request_rid",
        "position",
        "mrn",
        "tumor_id",
        "sample_id",
        "in_biobank IS NOT NULL AS in_biobank",
    )


def split_first_choice(samples_selected: DataFrame) -> DataFrame:
    """Split each request's ID list into two columns. `is_fused` is true if the second still holds multiple IDs."""
    id_columns = ("sample_id_1", "sample_id_2")
    ids = replace_first("sample_id_germline", FAMILY_SEPARATOR, SAMPLE_SEPARATOR)
    is_fused = coalesce(col("sample_id_2").rlike(ANY_SEPARATOR), lit(False)).alias(
        "is_fused"
    )
    return split_columns(samples_selected, ids, SAMPLE_SEPARATOR, id_columns).select(
        "rid", "mrn", *id_columns, is_fused
    )


def link_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each shipped study sample to its CH status and originating request."""
    return link_shipments(**read_extracts(spark, input_dir, *LINK_INPUTS))


def manifest_call_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report shipped samples with and without results, and results with no matching shipment."""
    return reconcile_shipments(
        **read_extracts(spark, input_dir, "manifest", "ch_calls")
    )


def requested_sample_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the requests' ID lists and check each ID against the biobank."""
    return unpack_requests(
        **read_extracts(spark, input_dir, "samples_selected", "biobank")
    )


def split_request_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each request into a first-choice sample and the remainder, flagging lists with more than two IDs."""
    return split_first_choice(read_extract(spark, input_dir, "samples_selected"))
