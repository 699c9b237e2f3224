"""The cleaning job: join all data for each shipped study sample into one wide analysis table."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from cohortloom.concurrency import run_concurrently
from cohortloom.functions import body
from cohortloom.functions.dates import elapsed_months
from cohortloom.functions.levels import with_column_metadata, recode, to_binary_factor
from cohortloom.functions.text import sentence_case
from cohortloom.operators.columns import null_non_finite
from cohortloom.operators.fan_out import find_fan_out_keys, tiled_join
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.cleaning.readings import vitals_at_scan
from cohortloom.plans.cleaning.samples import (
    LINK_INPUTS,
    link_shipments,
    filter_study_shipments,
)
from cohortloom.plans.cleaning.slices import join_latest_slices
from cohortloom.plans.codebook import LEVELS
from cohortloom.sources.csv_files import default_destinations, write_csv_copies
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

ANALYSIS_INPUTS = (*LINK_INPUTS, "registry", "vital_status", "body_comp", "ht_wt")
# Composite key of the analysis table: the IDs of the source rows joined into each row.
ROW_KEY = ("call_rid", "manifest_rid", "request_rid", "registry_rid", "status_rid")
SAMPLE_COLUMNS = (
    "mrn",
    "study_id",
    "ch_status",
    "sample_id_requested",
    "collection_dt_germline",
    "sample_type_germline",
    "sample_family_id_germline",
    "sample_id_germline",
    "tumor_id",
)
DEATH_CODES = {"ALIVE": 0, "DEAD": 1}


def survival_endpoint() -> dict[str, Column]:
    """Return overall survival columns: `os_months` (first treatment to last contact) and `os_event` (1 for death)."""
    return {
        "os_months": elapsed_months("first_treatment_dt", "date_of_last_contact"),
        "os_event": recode("vital_status", DEATH_CODES),
    }


def clean_demographics(registry: DataFrame) -> DataFrame:
    """Normalise the registry's `sex` and recorded race to sentence case, and derive `race` as White or Other."""
    recorded_race = sentence_case("race_cr_src_desc_1")
    replacements = {
        "gender_src_desc": [sentence_case("gender_src_desc").alias("sex")],
        "race_cr_src_desc_1": [
            to_binary_factor(recorded_race != "White", LEVELS["race"]).alias("race"),
            recorded_race.alias("race_cr_src_desc_1"),
        ],
    }
    return registry.select(
        *[
            column
            for name in registry.columns
            for column in replacements.get(name, [name])
        ]
    )


class Analysis(NamedTuple):
    """The analysis `table` and its hot keys (`busy`): patients who may have a very large number of rows."""

    table: DataFrame
    busy: HotKeys


def assemble_analysis(
    manifest: DataFrame,
    ch_calls: DataFrame,
    samples_selected: DataFrame,
    registry: DataFrame,
    vital_status: DataFrame,
    body_comp: DataFrame,
    ht_wt: DataFrame,
) -> Analysis:
    """Join each shipped sample to its tumour, follow-up, CT slice and readings; derive body size and survival.

    The result is not filtered or deduplicated: duplicate source rows produce multiple rows per sample,
    each uniquely identified by `ROW_KEY`.
    """
    shipments = filter_study_shipments(manifest)
    tasks = {
        "busy": lambda: find_fan_out_keys(
            [shipments, samples_selected, registry, vital_status], ["mrn"]
        ),
        "measurements": lambda: _build_patient_measurements(
            shipments, body_comp, ht_wt
        ),
        "tumours": lambda: clean_demographics(
            null_non_finite(registry)
        ).withColumnRenamed("rid", "registry_rid"),
    }
    hot_keys, measurements, tumours = run_concurrently(
        manifest.sparkSession, tasks
    ).values()
    statuses = vital_status.withColumnRenamed("rid", "status_rid")

    # Join the measurements first to avoid a shuffle after the fan-out joins.
    joined = link_shipments(manifest, ch_calls, samples_selected, hot_keys)
    joined = hot_keys.join(joined, measurements, "left", struct(*ROW_KEY[:3]))
    joined = tiled_join(
        joined,
        tumours,
        ["mrn", "tumor_id"],
        "left",
        struct(*ROW_KEY[:3]),
        "registry_rid",
        hot_keys,
    )
    joined = tiled_join(
        joined, statuses, ["mrn"], "left", struct(*ROW_KEY[:4]), "status_rid", hot_keys
    )
    columns = dict.fromkeys(
        [
            *ROW_KEY,
            *SAMPLE_COLUMNS,
            *tumours.columns,
            *statuses.columns,
            *measurements.columns,
        ]
    )
    analysis_df = (
        joined.select(*columns)
        .withColumns(body.body_size_columns("weight", "height"))
        .withColumns(
            {
                "bmi_cat": body.bmi_category("bmi"),
                "bsa_du_bois": body.body_surface_area("weight", "height"),
            }
        )
        .withColumns(
            {"bsa_cat": body.bsa_category("bsa_du_bois", "sex"), **survival_endpoint()}
        )
    )
    return Analysis(with_column_metadata(analysis_df, LEVELS), hot_keys)


def build_analysis_table(**extracts: DataFrame) -> DataFrame:
    """Run `assemble_analysis` and return only the table."""
    return assemble_analysis(**extracts).table


def read_analysis_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the analysis table's seven source extracts, keyed by name."""
    return read_extracts(spark, input_dir, *ANALYSIS_INPUTS)


def publish_analysis_table(
    extracts: dict[str, DataFrame],
    snapshots: Snapshots,
    csv_destinations: Sequence[str] = (),
) -> DataFrame:
    """Save the analysis table and its CSV copies, and return the saved snapshot."""
    analysis_df = build_analysis_table(
        **{name: extracts[name] for name in ANALYSIS_INPUTS}
    )
    snapshot_df = snapshots.save("analysis_table", analysis_df)
    destinations = csv_destinations or default_destinations(snapshots.folder)
    write_csv_copies(snapshot_df, "analysis_table", destinations, snapshots.run_date)
    return snapshot_df


def get_or_create_analysis_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: dt.date | None,
) -> Snapshots:
    """Return the snapshots in `output_dir` unchanged or, if it is unset, new ones with a rebuilt analysis table."""
    snapshots = Snapshots(spark, output_dir, run_date)
    if not output_dir:
        snapshots.save(
            "analysis_table",
            build_analysis_table(**read_analysis_inputs(spark, input_dir)),
        )
    return snapshots


def analysis_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    csv_destinations: Sequence[str] = (),
) -> DataFrame:
    """Publish the analysis table for the run date as a typed snapshot and as CSV in two locations."""
    extracts = read_analysis_inputs(spark, input_dir)
    return publish_analysis_table(
        extracts, Snapshots(spark, output_dir, run_date), csv_destinations
    )


def _build_patient_measurements(
    shipments: DataFrame, body_comp: DataFrame, ht_wt: DataFrame
) -> DataFrame:
    patients = join_latest_slices(shipments, body_comp)
    return patients.join(vitals_at_scan(patients, ht_wt), "mrn", "left")
