"""Sheet definitions for the workbooks that sites deliver, and jobs to read and inspect them."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.scratch import checkpoint
from cohortloom.sources.deliveries import read_workbooks
from cohortloom.sources.schemas import data_columns
from cohortloom.sources.snapshots import Snapshots
from cohortloom.sources.workbooks import (
    Sheet,
    cell_values,
    decode_rows,
    header_names,
    parse_sheet_rows,
    unreadable_files,
)

# Number of rows in the slice form; any rows below it contain remarks.
SLICE_FORM_LINES = 105


class Target(NamedTuple):
    """The source workbook kind and sheet for a target table."""

    kind: str
    sheet: Sheet


TARGETS = {
    "registry": Target("clinical", Sheet(data_columns("registry"), "Cancer Registry")),
    "vital_status": Target(
        "clinical", Sheet(data_columns("vital_status"), "Vital Status")
    ),
    "ht_wt": Target("clinical", Sheet(data_columns("ht_wt"), "HT_WT")),
    "scans": Target("clinical", Sheet(data_columns("scans"), "PET_CT scans")),
    "biobank": Target("clinical", Sheet(data_columns("biobank"), "BioBanking Data")),
    "manifest": Target(
        "manifest", Sheet(data_columns("manifest"), "Shipping Manifest_w PHI")
    ),
    "body_comp": Target(
        "slices", Sheet(data_columns("body_comp"), max_rows=SLICE_FORM_LINES)
    ),
    "ch_calls": Target("calls", Sheet(data_columns("ch_calls"), null_tokens=("NA",))),
}
WORKBOOK_KINDS = tuple(dict.fromkeys(target.kind for target in TARGETS.values()))


def read_target(
    workbooks: DataFrame, table: str, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse typed rows for one target table from the workbooks. Files of other kinds are not opened."""
    kind, sheet = TARGETS[table]
    return parse_sheet_rows(
        decode_rows(
            workbooks.filter(col("kind") == kind).select(*keep, "content"), sheet
        ),
        sheet,
        keep,
    )


def workbook_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Read all workbooks into one searchable table of cell values, and save the list of unreadable files."""
    decoded = checkpoint(decode_rows(_read_all_workbooks(spark, input_dir)))
    Snapshots(spark, output_dir, run_date).save(
        "unreadable_workbooks", unreadable_files(decoded)
    )
    return cell_values(decoded)


def workbook_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the headers of every delivered sheet to unique snake_case column names."""
    return header_names(decode_rows(_read_all_workbooks(spark, input_dir), last_row=1))


def workbook_vitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the height and weight sheet of every clinical workbook as typed rows."""
    return read_target(read_workbooks(spark, input_dir, WORKBOOK_KINDS), "ht_wt")


def workbook_slices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the form in every slice workbook as typed rows, excluding the trailing remarks."""
    return read_target(read_workbooks(spark, input_dir, WORKBOOK_KINDS), "body_comp")


def workbook_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the lab's variant-call workbooks, treating NA as null."""
    return read_target(read_workbooks(spark, input_dir, WORKBOOK_KINDS), "ch_calls")


def _read_all_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_workbooks(spark, input_dir, WORKBOOK_KINDS).select(
        "file_name", "content"
    )
