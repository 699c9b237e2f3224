"""Lossless, date-stamped CSV exports and parsing of delivered CSV files."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.columns import ColumnLike
from cohortloom.functions.text import null_if
from cohortloom.operators.columns import find_columns, map_columns, null_non_finite
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.skew import HotKeys
from cohortloom.scratch import checkpoint
from cohortloom.sources.schemas import Columns

NULL_TOKEN = "NA"
LONG_FILE_BYTES = 2**20
RECORDS_PER_CHUNK = 256
RECORD_KEY = ("file_name", "record_no")

# Standard quoting that preserves whitespace, line breaks and timestamp precision.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180. Possessive quantifiers prevent a stack overflow on very long fields.
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_CHUNK = rf"(?:{_RECORD}(?:\r?\n)*+){{1,{RECORDS_PER_CHUNK}}}+"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = r"^\x{FEFF}"
_UNSIGNED_INTEGER = r"^[0-9]{1,18}\z"
_DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_ISO_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)?\z"


def default_destinations(output_dir: str) -> list[str]:
    """Return the default CSV export directories: one for the project and one for sharing."""
    return [f"{output_dir}/csv/project", f"{output_dir}/csv/shared"]


def write_csv_copies(
    df: DataFrame, name: str, destinations: Sequence[str], run_date: dt.date
) -> list[str]:
    """Write `df` to a `<name>_<yyyymmdd>` directory in each destination and return the paths.

    Overwrites any export with the same name and date. Nulls and non-finite numbers are written as NA.
    """
    out_df = null_non_finite(df)
    paths = [f"{destination}/{name}_{run_date:%Y%m%d}" for destination in destinations]
    write_tasks = {
        path: partial(out_df.write.options(**DIALECT).csv, path, mode="overwrite")
        for path in paths
    }
    run_concurrently(df.sparkSession, write_tasks)
    return paths


def read_csv_copy(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with `schema`. Empty strings and NA become null; malformed records raise an error."""
    reader = spark.read.options(
        **DIALECT, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    df = reader.csv(folder, schema=schema)
    return map_columns(
        df, find_columns(df, dtype="string"), lambda column: null_if(column, "")
    )


def parse_csv_files(
    files: DataFrame, columns: Columns, long_file_bytes: int = LONG_FILE_BYTES
) -> DataFrame:
    """Parse each file's `content` into one typed row per record, using `split_csv_files` and `parse_records`."""
    return parse_records(split_csv_files(files, columns, long_file_bytes), columns)


def split_csv_files(
    files: DataFrame, columns: Columns, long_file_bytes: int = LONG_FILE_BYTES
) -> DataFrame:
    """Split each file's `content` into one row per `record`, with its file_name, record_no and header layout.

    Spark's CSV reader matches columns by position against a single header, but each delivery has its own
    header and column order, so records are split here instead. The header is record 0; empty lines are skipped.

    The task that reads a file only splits it into chunks of whole records, in one cheap pass. Chunks of files
    larger than `long_file_bytes` are repartitioned round-robin for parallel parsing. Other files are not shuffled.
    """
    is_large = octet_length("content") > long_file_bytes
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = _pieces(files.filter(is_large), columns).repartitionById(
        n_partitions, _round_robin_partition(n_partitions)
    )
    return (
        _pieces(files.filter(~is_large), columns)
        .union(repartitioned_df)
        .select(
            "file_name",
            "width",
            "at",
            "piece_no",
            posexplode_outer(_extract_matches("piece", _RECORD)),
        )
        .withColumns(
            {
                "record_no": col("piece_no") * RECORDS_PER_CHUNK + col("pos"),
                "record": col("col"),
            }
        )
        .filter("record_no IS NOT NULL")
        .select(*RECORD_KEY, "record", "width", "at")
    )


def split_csv_lines(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Split files of any size like `split_csv_files`, given rows of file_name, ascending `place` and `line`.

    A line that starts inside a quoted field continues the previous record; a running quote count detects this.
    Large files are therefore parsed in parallel, and no aggregation group holds more than one record's lines.
    """
    lines_df = checkpoint(lines_df.withColumn("quotes", regexp_count("line", lit('"'))))
    ordered_groups = OrderedGroups(lines_df, ["file_name"], ["place"])
    quotes_before = col("quotes_so_far") - col("quotes")
    is_continuation = (quotes_before % 2 == 1) & (quotes_before < col("quotes_total"))
    flagged_df = checkpoint(
        ordered_groups.running_totals(lines_df, ["quotes"])
        .filter(is_continuation | ~col("line").isin("", "\r"))
        .select(
            "file_name", "place", "line", (~is_continuation).cast("int").alias("starts")
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", "line")))["line"], "\n"
    )
    records_df = (
        ordered_groups.running_totals(flagged_df, ["starts"])
        .withColumn("record_no", (col("starts_so_far") - 1).cast("int"))
        .groupBy("file_name", "record_no")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
    layouts_df = _with_layout(
        records_df.filter("record_no = 0"), col("record"), columns
    ).select("file_name", "width", "at")
    return HotKeys(lines_df, ["file_name"]).join(
        records_df, layouts_df, spread_by="record_no"
    )


def parse_records(
    records_df: DataFrame, columns: Columns, keep: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Parse the non-header records, returning the `keep` columns, the declared columns and is_bad.

    Fields are matched by header name and trimmed; '' and NA become null. A record is flagged as bad if a
    value fails to cast, which leaves the value null, or if its field count differs from the header's.
    """
    split_df = records_df.filter("record_no > 0").withColumn(
        "fields", _split_fields(col("record"))
    )
    raw_fields_df = split_df.select(
        *keep,
        (size("fields") != col("width")).alias("is_bad"),
        *[
            trim(_unquote(get("fields", col("at")[name] - 1))).alias(name)
            for name in columns
        ],
    )
    is_bad = col("is_bad")
    typed_columns = []
    for name, dtype in columns.items():
        field = null_if(name, "", NULL_TOKEN)
        value = _convert(field, dtype)
        typed_columns.append(value.alias(name))
        is_bad |= field.isNotNull() & value.isNull()
    return raw_fields_df.select(*keep, *typed_columns, is_bad.alias("is_bad"))


def missing_columns(records_df: DataFrame, columns: Columns) -> DataFrame:
    """Return the sorted `missing_columns` for each file with a header. These are null in all of its records."""
    missing = array(*[when(col("at")[name] == 0, name) for name in sorted(columns)])
    return records_df.filter("record_no = 0").select(
        "file_name", array_compact(missing).alias("missing_columns")
    )


def has_declared_column() -> Column:
    """Return whether the header of a split record's file contains any declared column."""
    return array_max(array("at.*")) > 0


def _pieces(files: DataFrame, columns: Columns) -> DataFrame:
    """Split each file into numbered chunks (`piece`), each with the file's header layout."""
    return (
        files.select(
            "file_name",
            _extract_matches(
                regexp_replace("content", _BYTE_ORDER_MARK, ""), _CHUNK
            ).alias("pieces"),
        )
        .transform(_with_layout, regexp_extract(get("pieces", 0), _RECORD, 0), columns)
        .select(
            "file_name",
            "width",
            "at",
            posexplode_outer("pieces").alias("piece_no", "piece"),
        )
    )


def _round_robin_partition(n_partitions: int) -> Column:
    """Assign a file's chunks to partitions round-robin, offset by a hash of the file name."""
    return pmod(
        F.hash("file_name").cast("long") + col("piece_no"), lit(n_partitions)
    ).cast("int")


def _extract_matches(text: ColumnLike, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _with_layout(files: DataFrame, header: Column, columns: Columns) -> DataFrame:
    """Add the header's field count (`width`) and a struct of 1-based column positions (`at`), with 0 if missing."""
    positions = struct(
        *[array_position("header", name).cast("int").alias(name) for name in columns]
    )
    with_header_df = files.withColumn(
        "header", transform(_split_fields(header), _unquote)
    )
    return with_header_df.withColumns({"width": size("header"), "at": positions})


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _convert(text: Column, dtype: str) -> Column:
    """Cast `text` to `dtype`, returning null if it is not a valid value of that type."""
    if dtype == "string":
        return text
    if dtype in ("int", "bigint"):
        return when(text.rlike(_UNSIGNED_INTEGER), text.try_cast(dtype))
    if dtype == "double":
        return when(text.rlike(_DECIMAL_NUMBER), text.try_cast(dtype))
    if dtype == "timestamp_ntz":
        return when(text.rlike(_ISO_TIME), rtrim(text, lit("Z")).try_cast(dtype))
    raise ValueError(f"CSV fields cannot be read as {dtype}.")
