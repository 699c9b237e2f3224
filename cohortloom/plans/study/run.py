"""End-to-end study pipeline: five resumable stages that pass data through dated snapshots."""

import datetime as dt
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.reshape import union_tables
from cohortloom.plans.cleaning.analysis import ANALYSIS_INPUTS, publish_analysis_table
from cohortloom.plans.features.mutations import link_latest_calls
from cohortloom.plans.features.table import build_feature_table
from cohortloom.plans.selection.cohorts import (
    SELECTION_INPUTS,
    load_cohorts,
    publish_cohorts,
)
from cohortloom.plans.selection.profile import publish_profile
from cohortloom.plans.study.report import publish_report
from cohortloom.scratch import columnar_copy
from cohortloom.sources import files
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

# Each stage reads the output of the previous stage in its chain. The chains are independent because
# samples for sequencing are requested manually between selection and analysis.
CHAINS = (
    ("select_cohort", "cohort_profile"),
    ("analysis_table", "feature_table", "study_report"),
)
STAGES = tuple(stage for chain in CHAINS for stage in chain)


def study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Run the study from raw extracts to result tables, skipping stages already completed for the run date."""
    extracts = read_extracts(spark, input_dir, *SELECTION_INPUTS, *ANALYSIS_INPUTS)
    snapshots = Snapshots(spark, output_dir, run_date)
    get_calls = cache(
        lambda: columnar_copy(
            link_latest_calls(extracts["ch_calls"], extracts["manifest"])
        )
    )
    tasks = {
        "select_cohort": lambda: publish_cohorts(extracts, snapshots),
        "cohort_profile": lambda: publish_profile(load_cohorts(snapshots), snapshots),
        "analysis_table": lambda: publish_analysis_table(extracts, snapshots),
        "feature_table": lambda: snapshots.save(
            "feature_table",
            build_feature_table(
                snapshots.load("analysis_table"), get_calls(), is_stored=True
            ),
        ),
        "study_report": lambda: publish_report(
            snapshots.load("feature_table"), get_calls(), snapshots
        ),
    }
    run_concurrently(
        spark, {chain: partial(_run_chain, chain, tasks, snapshots) for chain in CHAINS}
    )
    return union_tables(
        _stage_summary(stage_no, stage, snapshots)
        for stage_no, stage in enumerate(STAGES, 1)
    )


def completed_stages(snapshots: Snapshots) -> list[str]:
    """Return the stages that have written all their outputs for the run date."""
    completed = files.list_complete_subfolders(
        snapshots.spark, _progress_folder(snapshots)
    )
    return [stage for stage in STAGES if stage in completed]


def _progress_folder(snapshots: Snapshots) -> str:
    return f"{snapshots.folder}/completed_stages/{snapshots.run_date}"


def _run_chain(
    chain: tuple[str, ...], work: dict[str, Callable], snapshots: Snapshots
) -> None:
    completed = completed_stages(snapshots)
    for stage in chain:
        if stage not in completed:
            work[stage]()
            files.mark_complete(
                snapshots.spark, f"{_progress_folder(snapshots)}/{stage}"
            )


def _stage_summary(stage_no: int, stage: str, snapshots: Snapshots) -> DataFrame:
    output = (
        load_cohorts(snapshots) if stage == "select_cohort" else snapshots.load(stage)
    )
    n_patients = (
        count_distinct("mrn") if "mrn" in output.columns else lit(None).cast("bigint")
    )
    summary = output.agg(lit(stage_no), lit(stage), count("*"), n_patients)
    return summary.toDF("stage_no", "stage", "n_rows", "n_patients")
