"""Select the biobank collection that supplies each patient's germline DNA."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from cohortloom.functions.columns import nulls_last
from cohortloom.functions.dates import add_days, elapsed_days
from cohortloom.operators.asof import asof_join
from cohortloom.operators.joins import join_on, null_safe_lookup
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import pack_lists
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.codebook import SPECIMEN_GRACE_DAYS
from cohortloom.plans.selection.registry import filter_eligible_tumours
from cohortloom.sources.extracts import read_extract, read_extracts

SAMPLE_SEPARATOR = "; "
FAMILY_SEPARATOR = " or "
COLLECTION_KEY = ("mrn", "tissue_type", "specimen_collection_dt")
GERMLINE_COLUMN_MAP = {
    "specimen_collection_dt": "collection_dt_germline",
    "sample_type": "sample_type_germline",
    "sample_family_id": "sample_family_id_germline",
    "sample_id": "sample_id_germline",
}


def matches_specimen_types(
    tissue_types: Sequence[str], sample_types: Sequence[str]
) -> Column:
    """Return a case-insensitive predicate matching one of the tissue types and one of the sample types."""
    matches_tissue = lower("tissue_type").isin([name.lower() for name in tissue_types])
    return matches_tissue & lower("sample_type").isin(
        [name.lower() for name in sample_types]
    )


def aggregate_collections(
    biobank: DataFrame, selected: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one row per collection, listing its samples in the biobank's request format.

    Family F1 with samples a and b, and F2 with c, give the ids 'a; b or c' and the families
    'F1 or F2'. A list is null if any entry is null. If given, `selected` has one row per collection
    to include; its non-key columns are passed through.
    """
    value_columns = ("sample_id", "sample_type")
    sample = struct(
        isnull("sample_family_id"), "sample_family_id", "rid", *value_columns
    )
    sample_rows, extra_columns = biobank, []
    if selected is not None:
        sample_rows = null_safe_lookup(biobank, selected, COLLECTION_KEY)
        extra_columns = selected.drop(*COLLECTION_KEY).columns

    # Skip collecting samples for a hot key (e.g. null patient and date) if all of its lists would be null.
    hot_keys = HotKeys(biobank, COLLECTION_KEY)
    if hot_keys.exist:
        has_list = greatest(
            *[
                bool_and(isnotnull(name))
                for name in ("sample_family_id", *value_columns)
            ]
        )
        flags = (
            biobank.filter(hot_keys.is_hot)
            .groupBy(*COLLECTION_KEY)
            .agg(has_list.alias("_has_list"))
        )
        sample_rows = join_on(
            sample_rows, broadcast(flags), COLLECTION_KEY, "left", null_safe=True
        )
        sample = when(coalesce("_has_list", lit(True)), sample)

    collections = sample_rows.groupBy(*COLLECTION_KEY, *extra_columns).agg(
        F.min("rid").alias("first_rid"),
        count("*").alias("n_samples"),
        sort_array(collect_list(sample)).alias("samples"),
    )
    samples = when(size("samples") > 0, col("samples"))
    list_columns = pack_lists(
        samples, "sample_family_id", value_columns, SAMPLE_SEPARATOR, FAMILY_SEPARATOR
    )
    return collections.select(
        "first_rid", *COLLECTION_KEY, *list_columns, "n_samples", *extra_columns
    )


def select_specimens(
    biobank: DataFrame, tumours: DataFrame, grace_days: int = SPECIMEN_GRACE_DAYS
) -> DataFrame:
    """Select each patient's latest collection up to `grace_days` after a tumour's first treatment.

    `gap_days` is negative within the grace period, and the smallest signed gap is selected. Selection
    uses only the key columns; samples are then aggregated into lists for the selected collections only.
    """
    matched = asof_join(
        tumours.select("mrn", "first_treatment_dt", "rid").dropna(),
        biobank,
        ["mrn"],
        anchor_time="first_treatment_dt",
        event_time="specimen_collection_dt",
        values={"collection": struct("tissue_type", "specimen_collection_dt")},
        tie_break=nulls_last("tissue_type"),
        grace_days=grace_days,
    )
    gap = elapsed_days("collection.specimen_collection_dt", "first_treatment_dt").alias(
        "gap_days"
    )
    selected = first_per_key(
        matched.filter("collection IS NOT NULL").select("mrn", "collection.*", gap),
        ["mrn"],
        ["gap_days", asc_nulls_last("tissue_type"), "specimen_collection_dt"],
    )
    return (
        aggregate_collections(biobank, selected)
        .withColumnsRenamed(GERMLINE_COLUMN_MAP)
        .select("mrn", "tissue_type", *GERMLINE_COLUMN_MAP.values(), "gap_days")
    )


def patients_with_specimen(
    biobank: DataFrame, tumours: DataFrame, grace_days: int = SPECIMEN_GRACE_DAYS
) -> DataFrame:
    """Return the same patients as `select_specimens`, for callers that do not need the collection details."""
    first_collections = biobank.groupBy("mrn").agg(
        F.min("specimen_collection_dt").alias("collected")
    )
    last_treatments = tumours.groupBy("mrn").agg(
        F.max("first_treatment_dt").alias("treated")
    )
    meets_cutoff = col("collected") <= add_days("treated", grace_days)
    return (
        first_collections.join(last_treatments, "mrn")
        .filter(meets_cutoff)
        .select("mrn")
    )


def collapse_specimens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the samples of every biobank collection into ordered lists of ids and types."""
    return aggregate_collections(read_extract(spark, input_dir, "biobank"))


def germline_specimen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each eligible patient's latest collection up to a week after first treatment."""
    extracts = read_extracts(spark, input_dir, "biobank", "registry")
    return select_specimens(
        extracts["biobank"], filter_eligible_tumours(extracts["registry"])
    )
