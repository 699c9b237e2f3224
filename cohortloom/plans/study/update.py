"""Analysis refresh job: rerun the analysis with all later deliveries and report added, dropped and changed patients."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.cleaning.analysis import (
    ROW_KEY,
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.cleaning.samples import filter_release
from cohortloom.plans.features.mutations import link_calls
from cohortloom.plans.features.table import build_feature_table, read_features
from cohortloom.plans.ingest.appending import (
    LandedWorkbooks,
    append_delivered,
    number_deliveries,
)
from cohortloom.plans.ingest.csv_jobs import REQUEST_COLUMNS
from cohortloom.plans.ingest.workbooks import WORKBOOK_KINDS
from cohortloom.scratch import checkpoint, columnar_copy
from cohortloom.sources.deliveries import (
    read_request_files,
    read_requests,
    read_workbooks,
)
from cohortloom.sources.snapshots import Snapshots

DELIVERED_TABLES = ("registry", "vital_status", "ht_wt", "manifest", "body_comp")
COMPARED_COLUMNS = (
    "sample_id_requested",
    "tumor_id",
    "ch_status",
    "n_mutations",
    "genes",
    "age_at_diagnosis_num",
    "sex",
    "race",
    "scan_date",
    "bmi",
    "smi",
    "os_months",
    "os_event",
)


def compare_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every new row with its `change` type, plus the old rows of patients missing from `new` as 'dropped'.

    A new row is 'added' if its patient has no old rows, 'same' if any of them matches it on
    `COMPARED_COLUMNS`, and 'changed' otherwise. Rows are joined only to the other side's distinct patients and
    distinct details, which avoids a many-to-many join between a patient's old and new rows.
    """
    columns = (
        "mrn",
        struct(*ROW_KEY).alias("row"),
        struct("mrn", *COMPARED_COLUMNS).alias("details"),
    )
    old = old.select(*columns)
    new = new.select(*columns)

    def flag_matches(
        df: DataFrame, hot_key_source: DataFrame, other: DataFrame, join_key: str
    ) -> DataFrame:
        distinct_keys = (
            other.select(join_key).distinct().withColumn(f"has_{join_key}", lit(True))
        )
        return HotKeys(hot_key_source, [join_key]).join(
            df, distinct_keys, "left", spread_by="row"
        )

    change_type = (
        when(col("has_details"), "same")
        .when(col("has_mrn"), "changed")
        .otherwise("added")
    )
    current = flag_matches(
        flag_matches(new, new, old, "mrn"), new, old, "details"
    ).withColumn("change", change_type)
    dropped = (
        flag_matches(old, old, new, "mrn")
        .filter("has_mrn IS NULL")
        .withColumn("change", lit("dropped"))
    )
    return union_tables([current, dropped]).select(
        "mrn", "change", *[f"details.{name}" for name in COMPARED_COLUMNS]
    )


def analysis_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    outside_carriers: bool = True,
) -> DataFrame:
    """Publish the analysis and feature tables rebuilt with later deliveries, plus the changes and load errors."""
    snapshots = Snapshots(spark, output_dir, run_date)
    old_columns = ["mrn", *ROW_KEY, *COMPARED_COLUMNS]
    tasks = {
        "old": lambda: columnar_copy(
            read_features(spark, input_dir, old_columns, outside_carriers)
        ),
        "new": lambda: _publish_refreshed(input_dir, snapshots, outside_carriers),
    }
    return snapshots.save(
        "analysis_changes", compare_features(**run_concurrently(spark, tasks))
    )


def _publish_refreshed(
    input_dir: str, snapshots: Snapshots, outside_carriers: bool
) -> DataFrame:
    """Save the refreshed tables and load errors, and return the saved feature table."""
    spark = snapshots.spark
    extracts = read_analysis_inputs(spark, input_dir)
    workbooks, requests, request_files = run_concurrently(
        spark,
        {
            "workbooks": lambda: LandedWorkbooks(
                read_workbooks(spark, input_dir, WORKBOOK_KINDS)
            ),
            "requests": lambda: checkpoint(
                read_requests(spark, input_dir, REQUEST_COLUMNS)
            ),
            "request_files": lambda: number_deliveries(
                read_request_files(spark, input_dir)
            ),
        },
    ).values()
    bad_records = requests.filter("is_bad").selectExpr(
        "file_name",
        "'samples_selected' AS target",
        "'bad_record' AS status",
        "record_no",
    )
    snapshots.save(
        "analysis_refresh_problems", union_tables([workbooks.problems, bad_records])
    )

    # Delivered variant calls apply to the latest release only. Each sample's original status is unchanged.
    latest_release = {
        "ch_calls": filter_release(extracts["ch_calls"], "newest").drop("release_date")
    }
    updated = workbooks.extend(
        extracts | latest_release, [*DELIVERED_TABLES, "ch_calls"]
    )
    valid = requests.filter("NOT is_bad").withColumnRenamed("record_no", "row_no")
    updated["samples_selected"] = append_delivered(
        extracts["samples_selected"], valid, request_files
    ).drop("file_no")
    # Materialise these tables because the analysis reads them several times.
    reused_tables = (
        "manifest",
        "samples_selected",
        "registry",
        "vital_status",
        "ch_calls",
    )
    updated |= run_concurrently(
        spark,
        {table: partial(columnar_copy, updated[table]) for table in reused_tables},
    )

    calls = link_calls(updated.pop("ch_calls"), updated["manifest"])
    analysis = snapshots.save(
        "refreshed_analysis_table", build_analysis_table(**extracts | updated)
    )
    features = build_feature_table(
        analysis, calls, outside_carriers=outside_carriers, is_stored=True
    )
    return snapshots.save("refreshed_feature_table", features)
