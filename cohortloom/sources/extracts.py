"""Readers for raw extracts, stored as one `<table>.parquet` file or directory per table."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.concurrency import run_concurrently
from cohortloom.sources.schemas import (
    EXTRACT_SCHEMAS,
    conform_to_schema,
    declared_schema,
    require_columns,
)

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an extract with its declared schema. Missing columns raise an error instead of being null-filled."""
    return conform_to_schema(
        spark.read.parquet(f"{folder}/{table}.parquet"), EXTRACT_SCHEMAS[table], table
    )


def read_extracts(
    spark: SparkSession, folder: str, *tables: str
) -> dict[str, DataFrame]:
    """Read multiple extracts, keyed by table name. All are validated before any is used."""
    return run_concurrently(
        spark, {table: partial(read_extract, spark, folder, table) for table in tables}
    )


def stream_extract(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read an extract as a stream with its declared schema. New files are processed in micro-batches."""
    require_columns(
        spark.read.parquet(f"{folder}/{table}.parquet"), EXTRACT_SCHEMAS[table], table
    )
    # The file source accepts a single file only when its path is a glob pattern.
    glob_pattern = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder)) + f"/{{{table}.parquet}}"
    )
    reader = spark.readStream.schema(declared_schema(table)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default the source ignores files a week older than the newest; late-arriving files must still be read.
    return reader.option("maxFileAge", "36500d").parquet(glob_pattern)
