"""CSV jobs that import the coordinators' sample requests and export the registry for downstream tools."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.scratch import checkpoint, output_folder
from cohortloom.sources.csv_files import (
    default_destinations,
    read_csv_copy,
    write_csv_copies,
)
from cohortloom.sources.deliveries import read_requests
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.schemas import data_columns
from cohortloom.sources.snapshots import Snapshots

REQUEST_COLUMNS = data_columns("samples_selected") | {"note": "string"}


def request_csv_scan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Read sample request files with a common schema; flag and quarantine malformed records."""
    requests = checkpoint(read_requests(spark, input_dir, REQUEST_COLUMNS))
    Snapshots(spark, output_dir, run_date).save(
        "request_quarantine", requests.filter("is_bad")
    )
    return requests


def registry_csv_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    csv_destinations: Sequence[str] = (),
) -> DataFrame:
    """Export the registry as date-stamped CSV to each destination (two by default) and read back the last copy."""
    registry = read_extract(spark, input_dir, "registry")
    destinations = csv_destinations or default_destinations(
        output_folder(spark, output_dir)
    )
    export_paths = write_csv_copies(
        registry, "registry", destinations, run_date or dt.date.today()
    )
    return read_csv_copy(spark, export_paths[-1], registry.schema)
