"""Ingest each delivered workbook into typed landing tables exactly once (see `loads`)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    when,
)

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.reshape import literal_table, union_tagged
from cohortloom.plans.ingest.loads import (
    QUARANTINE_TABLE,
    TableWriter,
    load_incrementally,
)
from cohortloom.plans.ingest.workbooks import WORKBOOK_KINDS, TARGETS
from cohortloom.scratch import checkpoint, output_folder
from cohortloom.sources.deliveries import read_workbooks
from cohortloom.sources.workbooks import decode_rows, parse_sheet_rows, unreadable_files


def ingest_new_workbooks(workbooks: DataFrame, folder: str) -> DataFrame:
    """Ingest workbooks that have not been loaded yet and return the cumulative load report."""
    return load_incrementally(
        workbooks.filter(col("kind").isin(*WORKBOOK_KINDS)), folder, _write_load
    )


def land_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new workbooks into typed tables and report each file's sheets as loaded, missing or unreadable."""
    return ingest_new_workbooks(
        read_workbooks(spark, input_dir, WORKBOOK_KINDS),
        f"{output_folder(spark, output_dir)}/landed",
    )


def _write_load(deliveries: DataFrame, write: TableWriter) -> DataFrame:
    workbooks = deliveries.select("file_name", "kind", "content")
    target = coalesce(
        *[
            when((col("kind") == kind) & sheet.is_chosen(), table)
            for table, (kind, sheet) in TARGETS.items()
        ]
    )
    decoded = checkpoint(
        decode_rows(workbooks)
        .withColumn("target", target)
        .filter("coalesce(target, error) IS NOT NULL")
    )

    def write_target(table: str) -> DataFrame:
        parsed = parse_sheet_rows(
            decoded.filter(col("target") == table), TARGETS[table].sheet
        )
        return write(table, parsed).select("file_name", "n_bad_cells")

    write_tasks = {table: partial(write_target, table) for table in TARGETS}
    write_tasks[QUARANTINE_TABLE] = partial(
        write, QUARANTINE_TABLE, unreadable_files(decoded)
    )
    written = run_concurrently(workbooks.sparkSession, write_tasks)
    unreadable = written.pop(QUARANTINE_TABLE)
    return _build_load_report(
        workbooks, decoded, union_tagged(written, "target"), unreadable
    )


def _build_load_report(
    workbooks: DataFrame, decoded: DataFrame, landed: DataFrame, unreadable: DataFrame
) -> DataFrame:
    join_keys = ["file_name", "target"]
    expected = literal_table(
        workbooks.sparkSession,
        [
            (kind, table, sorted(sheet.columns))
            for table, (kind, sheet) in TARGETS.items()
        ],
        "kind string, target string, declared array<string>",
    )
    headers = decoded.filter("row_no = 1").selectExpr(*join_keys, "cells.name AS found")
    counts = landed.groupBy(*join_keys).agg(
        count("*").alias("n_rows"), expr("count_if(n_bad_cells > 0) AS n_bad_rows")
    )
    status = (
        when(isnotnull("reason"), "unreadable")
        .when(isnull("found"), "missing_sheet")
        .otherwise("loaded")
    )
    missing_cols = array_except("declared", coalesce("found", "declared"))
    return (
        workbooks.join(expected, "kind")
        .join(unreadable, "file_name", "left")
        .join(headers, join_keys, "left")
        .join(counts, join_keys, "left")
        .fillna(0, ["n_rows", "n_bad_rows"])
        .select(
            *join_keys,
            status.alias("status"),
            "n_rows",
            "n_bad_rows",
            missing_cols.alias("missing_columns"),
        )
    )
