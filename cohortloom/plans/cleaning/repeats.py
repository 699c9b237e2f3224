"""Join fan-out diagnostics: each patient's row count in the analysis table, and the extract responsible.

Every summary and model counts rows of that table, so a patient with a stale second status is counted twice.
Duplicates across extracts multiply and can make the table too large to build. This module counts rows without
materialising them: each extract is pre-aggregated before joining, so cost scales with the input, not the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    lit,
    when,
)

from cohortloom.operators.skew import lookup_join
from cohortloom.plans.cleaning.samples import (
    first_release_statuses,
    explode_requests_by_sample,
    filter_study_shipments,
)
from cohortloom.sources.extracts import read_extracts

# Extracts that can cause fan-out, in join order, mapped to the column holding the row count after each join.
JOIN_STEPS = {
    "manifest": "n_shipped",
    "ch_calls": "n_with_calls",
    "samples_selected": "n_with_requests",
    "registry": "n_with_tumours",
    "vital_status": "n_rows",
}
_SAMPLE_KEY = "sample_id_requested"


def count_analysis_rows(
    manifest: DataFrame,
    ch_calls: DataFrame,
    samples_selected: DataFrame,
    registry: DataFrame,
    vital_status: DataFrame,
) -> DataFrame:
    """Compute the analysis table's exact row count per `mrn` after each of the `JOIN_STEPS`.

    `main_cause` is the extract with the largest fan-out factor: the earliest on ties, and null for a single row.
    Shipments with a null MRN form one group, so `n_rows` sums to the table's total row count. A count
    that overflows 64 bits is null, but its `main_cause` is still reported.
    """
    shipments = filter_study_shipments(manifest).select(
        "rid", "mrn", col("source_sample_id").alias(_SAMPLE_KEY)
    )
    shipments = lookup_join(
        shipments,
        _count_by_keys(first_release_statuses(ch_calls), "statuses", _SAMPLE_KEY),
        [_SAMPLE_KEY],
        "left",
    )
    shipments = lookup_join(
        shipments,
        _requests_per_sample(samples_selected, registry),
        ["mrn", _SAMPLE_KEY],
        "left",
    )
    counts = (
        shipments.groupBy("mrn")
        .agg(
            count("*").alias("n_shipped"),
            F.sum(_left_join_multiplier("statuses")).alias("n_with_calls"),
            F.sum(
                _left_join_multiplier("statuses") * _left_join_multiplier("requests")
            ).alias("n_with_requests"),
            F.sum(
                _left_join_multiplier("statuses")
                * _left_join_multiplier("requested_tumours")
            ).alias("n_with_tumours"),
        )
        .join(_count_by_keys(vital_status, "follow_ups", "mrn"), "mrn", "left")
        .withColumn(
            "n_rows", col("n_with_tumours") * _left_join_multiplier("follow_ups")
        )
    )
    bigint_counts = [
        col(name).try_cast("bigint").alias(name) for name in JOIN_STEPS.values()
    ]
    return counts.select("mrn", *bigint_counts, _main_cause().alias("main_cause"))


def analysis_fan_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each patient's rows in the analysis table without building it, and identify the main source of fan-out."""
    return count_analysis_rows(**read_extracts(spark, input_dir, *JOIN_STEPS))


def _requests_per_sample(samples_selected: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the `requests` per patient and sample, and the rows they produce when joined to their tumours."""
    join_keys = ["mrn", "tumor_id"]
    requests = explode_requests_by_sample(samples_selected)
    return (
        lookup_join(
            requests,
            _count_by_keys(registry, "tumours", *join_keys),
            join_keys,
            "left",
            "request_rid",
        )
        .groupBy("mrn", _SAMPLE_KEY)
        .agg(
            count("*").alias("requests"),
            F.sum(_left_join_multiplier("tumours")).alias("requested_tumours"),
        )
    )


def _count_by_keys(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def _left_join_multiplier(match_count_col: str) -> Column:
    """Return the match count, defaulting to 1 because a left join keeps unmatched rows."""
    return coalesce(match_count_col, lit(1)).cast("decimal(38,0)")


def _main_cause() -> Column:
    counts = [col(name).cast("double") for name in JOIN_STEPS.values()]
    factors = array(
        *[
            after / before
            for after, before in zip(counts, [lit(1.0), *counts], strict=False)
        ]
    )
    max_position = array_position(factors, array_max(factors)).cast("int")
    return when(col("n_rows") > 1, element_at(lit(list(JOIN_STEPS)), max_position))
