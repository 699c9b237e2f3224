"""Sample worklist: track each selected patient's progress towards analysis and list the samples to request.

A patient can be analysed once one of their samples has been requested from the biobank, shipped and sequenced, and
a CT slice has been measured. The coordinators work from this list and send its CSV to the biobank unmodified.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.picks import first_per_key
from cohortloom.operators.reshape import union_tables, union_tagged
from cohortloom.plans.cleaning.samples import LINK_INPUTS, filter_study_shipments
from cohortloom.plans.cleaning.slices import parse_slice_names
from cohortloom.plans.features.mutations import link_latest_calls
from cohortloom.plans.ingest.csv_jobs import REQUEST_COLUMNS
from cohortloom.plans.selection.cohorts import SELECTION_INPUTS, build_cohorts
from cohortloom.plans.selection.specimens import GERMLINE_COLUMN_MAP
from cohortloom.scratch import checkpoint
from cohortloom.sources.csv_files import write_csv_copies
from cohortloom.sources.deliveries import read_requests
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.schemas import data_columns
from cohortloom.sources.snapshots import Snapshots

# For patients in both cohorts, use the tumour and scan from this cohort.
PREFERRED_COHORT = "petct"
PATIENT_COLUMNS = (
    "mrn",
    "cohort",
    "tumor_id",
    "scan_rid",
    "service_dt",
    *GERMLINE_COLUMN_MAP.values(),
)
MILESTONES = ("requested", "shipped", "sequenced", "measured")


def track_progress(
    extracts: Mapping[str, DataFrame], delivered_requests: DataFrame
) -> DataFrame:
    """Flag the `MILESTONES` reached for each MRN, across all its samples, tumours and scans.

    `delivered_requests` contains the records from delivered request files. Malformed records are ignored.
    """
    sources = (
        union_tables(
            [extracts["samples_selected"], delivered_requests.filter("NOT is_bad")]
        ),
        filter_study_shipments(extracts["manifest"]),
        link_latest_calls(extracts["ch_calls"], extracts["manifest"]),
        parse_slice_names(extracts["body_comp"]),
    )
    milestones = union_tagged(
        {name: df.select("mrn") for name, df in zip(MILESTONES, sources, strict=True)},
        "step",
    )
    return milestones.groupBy("mrn").agg(
        *[bool_or(col("step") == name).alias(name) for name in MILESTONES]
    )


def build_worklist(cohorts: DataFrame, progress: DataFrame) -> DataFrame:
    """Return one row per selected patient with their milestone flags and next pending step.

    The request step is skipped if a sample has already shipped, even without a recorded request.
    """
    patients = first_per_key(
        cohorts.select(*PATIENT_COLUMNS), ["mrn"], [col("cohort") != PREFERRED_COHORT]
    )
    requested, shipped, sequenced, measured = map(col, MILESTONES)
    next_step = (
        when(~requested & ~shipped, "request")
        .when(~shipped, "ship")
        .when(~sequenced, "sequence")
        .when(~measured, "measure")
        .otherwise("done")
    )
    return (
        patients.join(progress, "mrn", "left")
        .fillna(False, list(MILESTONES))
        .withColumn("next_step", next_step)
    )


def list_pending_requests(worklist: DataFrame) -> DataFrame:
    """Return the pending sample requests, using the schema of the delivered request files."""
    return worklist.filter("next_step = 'request'").select(
        *data_columns("samples_selected")
    )


def sample_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish each selected patient's next step towards analysis and export the pending requests as CSV."""
    extracts = read_extracts(
        spark, input_dir, *SELECTION_INPUTS, *LINK_INPUTS, "body_comp"
    )
    snapshots = Snapshots(spark, output_dir, run_date)
    tasks = {
        "cohorts": lambda: build_cohorts(extracts),
        "progress": lambda: checkpoint(
            track_progress(extracts, read_requests(spark, input_dir, REQUEST_COLUMNS))
        ),
    }
    worklist = snapshots.save(
        "sample_worklist", build_worklist(**run_concurrently(spark, tasks))
    )
    write_csv_copies(
        list_pending_requests(worklist),
        "sample_requests",
        [f"{snapshots.folder}/csv"],
        snapshots.run_date,
    )
    return worklist
