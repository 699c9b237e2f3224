"""Incremental, exactly-once loading of delivered files.

Each run that finds new files writes a numbered load to `<table>/load=<number>/`. The load report is
written last and acts as the commit marker. An interrupted run leaves no report, so the next run reuses
the load number and overwrites the partial output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources import files
from cohortloom.sources.deliveries import filter_new_deliveries

REPORT_TABLE = "load_report"
QUARANTINE_TABLE = "quarantine"

# Writes a load's rows to the named table and returns them as written.
TableWriter = Callable[[str, DataFrame], DataFrame]


def load_incrementally(
    deliveries: DataFrame,
    folder: str,
    load_fn: Callable[[DataFrame, TableWriter], DataFrame],
) -> DataFrame:
    """Pass unprocessed deliveries to `load_fn` and return the cumulative load report.

    `load_fn` writes its tables and returns a report, which must include the `file_name` of every delivery it received.
    """
    spark = deliveries.sparkSession
    load_id = len(files.list_complete_subfolders(spark, f"{folder}/{REPORT_TABLE}"))

    def write_partition(table: str, df: DataFrame) -> DataFrame:
        return files.write_table(df, f"{folder}/{table}", f"load={load_id:06d}")

    new_deliveries = (
        filter_new_deliveries(deliveries, read_landed(spark, folder, REPORT_TABLE))
        if load_id
        else deliveries
    )
    if new_deliveries is not None:
        write_partition(REPORT_TABLE, load_fn(new_deliveries, write_partition))
    return read_landed(spark, folder, REPORT_TABLE)


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the committed partitions of a landing table, the quarantine or the load report."""
    partitions = files.list_complete_subfolders(spark, f"{folder}/{REPORT_TABLE}")
    if not partitions:
        raise FileNotFoundError(f"Nothing has been landed in {folder}.")
    return spark.read.parquet(
        *[f"{folder}/{table}/{partition}" for partition in partitions]
    )
