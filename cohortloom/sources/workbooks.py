"""Read Excel workbooks into DataFrames. Files are decoded in parallel; later steps are projections with no shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, trim, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.functions.dates import SECONDS_PER_DAY
from cohortloom.functions.names import clean_names
from cohortloom.functions.numbers import finite, whole_number
from cohortloom.functions.text import id_text, null_if
from cohortloom.sources.schemas import Columns
from cohortloom.sources.xlsx import DECODING_ERRORS, LAST_ROW, decode_workbook

ROWS_PER_BATCH = 10_000
# Serial dates below this range are affected by Excel's 1900 leap year bug; values above it are not treated as dates.
SERIAL_DATE_RANGE = (61, 100_000)

_DECODED_SCHEMA = """
    error string, counts_from_1904 boolean, sheet_no int, sheet_name string, lookup_name string, row_no int,
    cells array<struct<column_no: int, cell_type: string, text_value: string, number_value: double, name: string>>
"""


@dataclass(frozen=True)
class Sheet:
    """Schema and read options for a worksheet. Selects the first sheet if no name is given."""

    columns: Columns
    name: str | None = None
    null_tokens: Sequence[str] = ()
    max_rows: int | None = None

    def is_chosen(self) -> Column:
        """Return a predicate that selects this sheet's decoded rows."""
        return self.matches(col("lookup_name"), col("sheet_no"))

    def matches(
        self, lookup_name: Column | str | None, sheet_no: Column | int
    ) -> Column | bool:
        """Check whether a lookup name and sheet number identify this sheet. Accepts Columns or Python values."""
        return lookup_name == self.name.strip(" ") if self.name else sheet_no == 1


def decode_rows(
    files_df: DataFrame, only: Sheet | None = None, last_row: int = LAST_ROW
) -> DataFrame:
    """Decode each file's `content` into one row per worksheet row, with a `cells` array.

    Each cell includes its column's normalized header as `name`. Row 1 of a sheet is emitted even if
    empty. `lookup_name` is the trimmed sheet name, set only on the sheet it resolves to: an exact match,
    otherwise the first match. An unreadable file produces a single row with the reason in `error`.

    Use `only` and `last_row` to skip decoding unneeded cells. A checksum mismatch or malformed
    XML in any sheet still makes the file unreadable.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_name")
    schema = StructType(
        files_df.drop("content").schema.fields
        + StructType.fromDDL(_DECODED_SCHEMA).fields
    )
    decode = partial(_decode_file, only, last_row)
    return files_df.mapInArrow(
        partial(_decode_batches, to_arrow_schema(schema), decode), schema
    )


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the failure reason."""
    return decoded_df.where("error IS NOT NULL").selectExpr(
        "file_name", "error AS reason"
    )


def cell_values(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its address."""
    return decoded_df.select(
        "file_name", "sheet_no", "sheet_name", "row_no", inline("cells")
    ).drop("name")


def header_names(df: DataFrame) -> DataFrame:
    """Return one row per text cell in each sheet's header row, with its normalized column name."""
    headers_df = (
        df.where("row_no = 1")
        .select("file_name", "sheet_no", inline("cells"))
        .where("cell_type = 'text'")
    )
    return headers_df.selectExpr(
        "file_name",
        "sheet_no",
        "column_no",
        "text_value AS header",
        "name AS clean_name",
    )


def parse_sheet_rows(
    df: DataFrame, sheet: Sheet, keep_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse a sheet's data rows into `keep_cols`, `row_no`, the declared columns and `n_bad_cells`.

    Columns are matched by normalized header, and missing columns are null. Text is trimmed. Values that
    cannot be converted to the declared type become null and are counted in `n_bad_cells`.
    """
    in_range = (
        col("row_no") > 1
        if sheet.max_rows is None
        else col("row_no").between(2, sheet.max_rows + 1)
    )
    cell_exprs = [
        f"get(cells, int(array_position(cells.name, '{name}')) - 1) AS {name}"
        for name in sheet.columns
    ]
    cells_df = df.where(sheet.is_chosen() & in_range).selectExpr(
        *keep_cols, "row_no", "counts_from_1904", *cell_exprs
    )

    typed_cols, populated_flags = [], []
    for name, dtype in sheet.columns.items():
        text = null_if(trim(f"{name}.text_value"), "", *sheet.null_tokens)
        number = col(f"{name}.number_value")
        populated_flags.append(text.isNotNull() | number.isNotNull())
        typed_cols.append(
            _convert(text, number, col(f"{name}.cell_type"), dtype).alias(name)
        )
    n_valid = " + ".join(f"int({name} IS NOT NULL)" for name in sheet.columns)
    n_populated = sum(flag.cast("int") for flag in populated_flags).alias("n_given")
    return cells_df.select(*keep_cols, "row_no", *typed_cols, n_populated).selectExpr(
        "* EXCEPT (n_given)", f"n_given - ({n_valid}) AS n_bad_cells"
    )


def _convert(text: Column, number: Column, cell_type: Column, dtype: str) -> Column:
    """Convert a cell to `dtype`, returning null if the value is invalid for that type."""
    if dtype == "string":
        return when(cell_type == "text", text).otherwise(id_text(number))
    if dtype == "boolean":
        return when(text.isin("TRUE", "FALSE"), text == "TRUE")
    if dtype == "double":
        return when(
            text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), finite(text.try_cast(dtype))
        ).otherwise(number)
    if dtype in ("int", "bigint"):
        parsed_text = when(
            text.rlike(r"^-?[0-9]+(\.0+)?\z"), text.try_cast("decimal(38,0)")
        )
        return parsed_text.otherwise(whole_number(number)).try_cast(dtype)
    if dtype == "timestamp_ntz":
        epoch = expr(
            "if(counts_from_1904, TIMESTAMP_NTZ '1904-01-01', TIMESTAMP_NTZ '1899-12-30')"
        )
        seconds = (
            F.round(number * SECONDS_PER_DAY).cast("bigint").cast("interval second")
        )
        return when(number.between(*SERIAL_DATE_RANGE), epoch + seconds)
    raise ValueError(f"Cells cannot be read as {dtype}.")


def _decode_batches(
    schema: pa.Schema,
    decode: Callable[[bytes], Iterator[tuple]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    rows = (
        (*file.values(), *row) for file in files for row in decode(file.pop("content"))
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _decode_file(only: Sheet | None, last_row: int, content: bytes) -> Iterator[tuple]:
    try:
        workbook = decode_workbook(content, only and only.matches, last_row)
    except DECODING_ERRORS as error:
        yield f"{type(error).__name__}: {error}" if content else "The file is empty", *[
            None
        ] * 6
        return
    for *sheet_metadata, rows in workbook.sheets:
        headers = {
            cell.column_no: cell.text_value
            for cell in rows.setdefault(1, [])
            if cell.cell_type == "text"
        }
        column_names = dict(zip(headers, clean_names(headers.values()), strict=True))
        for row_no, cells in rows.items():
            named_cells = [(*cell, column_names.get(cell.column_no)) for cell in cells]
            yield None, workbook.counts_from_1904, *sheet_metadata, row_no, named_cells
