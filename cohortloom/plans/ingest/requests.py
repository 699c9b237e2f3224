"""Ingest the coordinators' sample request CSV files exactly once (see `loads`), with a per-file report.

The report exposes two problems that the records alone do not: an empty file produces no records, and a misspelt
header produces records that look valid but have an all-null column.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, size, when

from cohortloom.concurrency import run_concurrently
from cohortloom.operators.reshape import union_tagged
from cohortloom.plans.ingest.csv_jobs import REQUEST_COLUMNS
from cohortloom.plans.ingest.loads import (
    QUARANTINE_TABLE,
    TableWriter,
    load_incrementally,
)
from cohortloom.scratch import checkpoint, output_folder
from cohortloom.sources.csv_files import (
    RECORD_KEY,
    has_declared_column,
    missing_columns,
    parse_records,
)
from cohortloom.sources.deliveries import read_request_files, split_requests

REQUESTS_TABLE = "samples_selected"


def land_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new sample request CSV files and report record counts and missing columns per file.

    Valid records are written to `samples_selected`, and invalid ones are quarantined with their raw text.
    A file's `status` is 'empty' if it has no header, 'unrecognised' if the header has no declared column, and
    'loaded' otherwise. All records in an unrecognised file are invalid. `n_rows` includes `n_bad_rows`.
    """
    folder = f"{output_folder(spark, output_dir)}/landed_requests"
    return load_incrementally(
        read_request_files(spark, input_dir), folder, partial(_write_load, input_dir)
    )


def _write_load(input_dir: str, deliveries: DataFrame, write: TableWriter) -> DataFrame:
    # Checkpoint the file list first so that files arriving mid-run are deferred to the next load.
    spark = deliveries.sparkSession
    deliveries = checkpoint(deliveries)
    records = checkpoint(
        split_requests(spark, input_dir, REQUEST_COLUMNS, only=deliveries)
    )
    flagged = records.withColumn("is_recognised", has_declared_column())
    parsed = checkpoint(
        parse_records(
            flagged, REQUEST_COLUMNS, keep=(*RECORD_KEY, "record", "is_recognised")
        )
    )
    is_valid = col("is_recognised") & ~col("is_bad")
    tables = {
        REQUESTS_TABLE: parsed.filter(is_valid).select(*RECORD_KEY, *REQUEST_COLUMNS),
        QUARANTINE_TABLE: parsed.filter(~is_valid).select(*RECORD_KEY, "record"),
    }
    written = run_concurrently(
        spark, {name: partial(write, name, df) for name, df in tables.items()}
    )
    return _build_load_report(
        deliveries,
        missing_columns(records, REQUEST_COLUMNS),
        union_tagged(written, "target"),
    )


def _build_load_report(
    deliveries: DataFrame, headers: DataFrame, landed: DataFrame
) -> DataFrame:
    counts = landed.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_if(col("target") == QUARANTINE_TABLE).alias("n_bad_rows"),
    )
    missing_cols = col("missing_columns")
    status = when(missing_cols.isNull(), "empty").when(
        size(missing_cols) == len(REQUEST_COLUMNS), "unrecognised"
    )
    return (
        deliveries.join(headers, "file_name", "left")
        .join(counts, "file_name", "left")
        .fillna(0, ["n_rows", "n_bad_rows"])
        .withColumns(
            {
                "status": status.otherwise("loaded"),
                "missing_columns": coalesce(missing_cols, array()),
            }
        )
        .select("file_name", "status", "n_rows", "n_bad_rows", "missing_columns")
    )
