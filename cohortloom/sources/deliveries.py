"""Readers for site deliveries, stored either in a Parquet extract or as raw files in a directory."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    to_date,
    url_decode,
)

from cohortloom.functions.columns import sort_key
from cohortloom.functions.text import extract
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.operators.skew import lookup_join
from cohortloom.scratch import checkpoint
from cohortloom.sources import files
from cohortloom.sources.csv_files import split_csv_files, split_csv_lines, parse_records
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.schemas import Columns

# Matches a URI's scheme and authority, which Spark does not format consistently.
_URI_PREFIX = "^[^:/]+:(//[^/]*)?"


def read_workbooks(spark: SparkSession, folder: str, kinds: Sequence[str]) -> DataFrame:
    """Read the `workbooks` extract in `folder`, falling back to a recursive scan for xlsx files.

    A raw file's kind is whichever of `kinds` occurs first in its name.
    """
    if files.exists(spark, f"{folder}/workbooks.parquet"):
        return read_extract(spark, folder, "workbooks")
    kind = extract(lower(substring_index("file_name", "/", -1)), "|".join(kinds))
    return _read_raw_files(spark, folder, "xlsx").select(
        "file_name", "delivered_on", kind.alias("kind"), "content"
    )


def read_requests(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read typed records from the `request_files` extract in `folder`, falling back to a recursive CSV scan."""
    return parse_records(split_requests(spark, folder, columns), columns)


def split_requests(
    spark: SparkSession, folder: str, columns: Columns, only: DataFrame | None = None
) -> DataFrame:
    """Return the unparsed request records, including headers. `only` selects a subset of `read_request_files`."""
    if files.exists(spark, f"{folder}/request_files.parquet"):
        extract_df = read_extract(spark, folder, "request_files")
        return split_csv_files(
            extract_df if only is None else _filter_deliveries(extract_df, only),
            columns,
        )
    return split_csv_lines(_read_raw_lines(spark, folder, "csv", only), columns)


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` and `delivered_on` of each file that `read_requests` reads."""
    has_extract = files.exists(spark, f"{folder}/request_files.parquet")
    files_df = (
        read_extract(spark, folder, "request_files")
        if has_extract
        else _read_raw_files(spark, folder, "csv")
    )
    return files_df.select("file_name", "delivered_on")


def filter_new_deliveries(
    deliveries_df: DataFrame, processed_df: DataFrame
) -> DataFrame | None:
    """Return the deliveries whose `file_name` is not in `processed_df`, or None if there are none.

    File names are compared first, without reading contents. Contents are then read only from the earliest
    new delivery date onward, and are not shuffled unless there are too many new names to broadcast.
    """
    metadata_df = deliveries_df.select("file_name", "delivered_on")
    new_files_df = checkpoint(
        metadata_df.join(processed_df.select("file_name"), "file_name", "left_anti")
    )
    return (
        None
        if new_files_df.isEmpty()
        else _filter_deliveries(deliveries_df, new_files_df)
    )


def _filter_deliveries(deliveries_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    recent_df = deliveries_df.filter(
        isnull("delivered_on")
        | (col("delivered_on") >= _min_delivery_date(selected_df))
    )
    return recent_df.join(
        broadcast_if_small(selected_df.select("file_name")), "file_name", "left_semi"
    )


def _min_delivery_date(deliveries_df: DataFrame) -> Column:
    """Return the earliest delivery date as a literal, so that scans can prune older files."""
    return lit(deliveries_df.agg(F.min("delivered_on")).first()[0])


def _read_raw_lines(
    spark: SparkSession, folder: str, extension: str, only: DataFrame | None
) -> DataFrame:
    """Read rows of file_name, `place` (a sort key within the file) and `line`. Spark strips any byte-order mark."""
    raw_df = _reader(spark, extension).text(folder, lineSep="\n")
    if only is not None:
        raw_df = raw_df.filter(
            to_date("_metadata.file_modification_time") >= _min_delivery_date(only)
        )
    lines_df = raw_df.select(
        _relative_file_name(spark, folder, col("_metadata.file_path")),
        sort_key(["_metadata.file_block_start", monotonically_increasing_id()]).alias(
            "place"
        ),
        make_valid_utf8("value").alias("line"),
    )
    return (
        lines_df
        if only is None
        else lookup_join(
            lines_df, only.select("file_name"), ["file_name"], "left_semi", "place"
        )
    )


def _reader(spark: SparkSession, extension: str) -> DataFrameReader:
    return spark.read.options(
        pathGlobFilter=f"*.{{{extension},{extension.upper()}}}",
        recursiveFileLookup="true",
    )


def _read_raw_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read file_name (relative to `folder`), delivered_on (modification date, null for empty files) and content."""
    raw_df = _reader(spark, extension).load(folder, "binaryFile")
    file_name = _relative_file_name(spark, folder, col("_metadata.file_path"))
    non_empty_df = raw_df.select(
        file_name, to_date("modificationTime").alias("delivered_on"), "content"
    )
    # Empty deliveries must be reported too. They are detected without opening any files.
    listing_df = files.list_input_files(raw_df).select(
        _relative_file_name(spark, folder, col("uri"))
    )
    empty_files_df = checkpoint(
        listing_df.join(non_empty_df.select("file_name"), "file_name", "left_anti")
    )
    return non_empty_df.unionByName(
        empty_files_df.withColumn("content", lit(b"")), allowMissingColumns=True
    )


def _relative_file_name(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI to a `file_name` relative to `folder`. Plus signs are not decoded as spaces."""
    path = url_decode(
        replace(regexp_replace(uri, _URI_PREFIX, ""), lit("+"), lit("%2B"))
    )
    folder_path = re.sub(_URI_PREFIX, "", files.qualify_path(spark, folder)).rstrip("/")
    return substr(path, lit(len(folder_path) + 2)).alias("file_name")
