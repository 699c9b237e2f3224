"""Cohort refresh job: rerun selection with later clinical deliveries and report added, dropped and changed patients."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.reshape import union_tables
from cohortloom.plans.codebook import COHORTS
from cohortloom.plans.ingest.appending import LandedWorkbooks
from cohortloom.plans.ingest.workbooks import WORKBOOK_KINDS
from cohortloom.plans.selection.cohorts import SELECTION_INPUTS, build_cohorts
from cohortloom.scratch import checkpoint
from cohortloom.sources.deliveries import read_workbooks
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

EXTENDED_TABLES = ("registry", "biobank", "ht_wt", "scans")
MEMBER_KEY = ("cohort", "mrn")
COMPARED_COLUMNS = (
    "tumor_id",
    "first_treatment_dt",
    "service_dt",
    "collection_dt_germline",
    "sample_id_germline",
    "weight",
    "height",
    "bmi_cat",
)


def compare_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label every member of `old` or `new` as 'added', 'dropped', 'changed' or 'same', with their latest values."""
    details = struct(*COMPARED_COLUMNS)
    before = old.select(*MEMBER_KEY, details.alias("old"))
    after = new.select(*MEMBER_KEY, details.alias("new"))
    change_type = when(isnull("old"), "added").when(isnull("new"), "dropped")
    change_type = change_type.when(col("old") == col("new"), "same").otherwise(
        "changed"
    )
    joined = before.join(after, list(MEMBER_KEY), "full").withColumn(
        "details", coalesce("new", "old")
    )
    return joined.select(*MEMBER_KEY, change_type.alias("change"), "details.*")


def cohort_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Rebuild the cohorts with later clinical deliveries and publish them with the changes and load errors."""
    extracts = read_extracts(spark, input_dir, *SELECTION_INPUTS)
    workbooks = read_workbooks(spark, input_dir, WORKBOOK_KINDS).filter(
        "kind = 'clinical'"
    )
    snapshots = Snapshots(spark, output_dir, run_date)

    def publish_refreshed_cohorts() -> DataFrame:
        landed = LandedWorkbooks(workbooks)
        updated = landed.extend(extracts, EXTENDED_TABLES)
        cohorts = build_cohorts(updated | {"registry": checkpoint(updated["registry"])})
        cohort_tables = {
            f"refreshed_{cohort}_cohort": cohorts.filter(col("cohort") == cohort)
            for cohort in COHORTS
        }
        saved = snapshots.save_all(
            cohort_tables | {"refresh_problems": landed.problems}
        )
        return union_tables(saved[table] for table in cohort_tables)

    cohorts = run_concurrently(
        spark,
        {"old": lambda: build_cohorts(extracts), "new": publish_refreshed_cohorts},
    )
    return snapshots.save("cohort_changes", compare_cohorts(**cohorts))
