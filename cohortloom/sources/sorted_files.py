"""Write a globally sorted table and assign row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cohortloom.functions.columns import ColumnLike
from cohortloom.operators.reshape import literal_table
from cohortloom.sources.snapshots import Snapshots


def save_sorted(
    snapshots: Snapshots,
    table: str,
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    output_col: str = "position",
) -> DataFrame:
    """Write `df` sorted by `order_by` across consecutive part files and return it with 1-based row numbers.

    A row's number is its position in its file plus the row count of all earlier files. Only one count
    per file is collected to the driver, and there is one file per sort partition.
    """
    saved_df = snapshots.save(table, df.orderBy(*order_by))
    indexed_df = saved_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    row_counts = sorted(
        indexed_df.groupBy("_file").count().collect(),
        key=lambda row: _part_number(row[0]),
    )
    offsets = zip(
        (name for name, _ in row_counts),
        accumulate((n for _, n in row_counts), initial=1),
        strict=False,
    )
    offsets_df = broadcast(
        literal_table(df.sparkSession, offsets, "_file string, _start bigint")
    )
    return indexed_df.join(offsets_df, "_file").select(
        (col("_start") + col("_row")).alias(output_col), *df.columns
    )


def _part_number(file_name: str) -> tuple[int, str]:
    return int(file_name.split("-")[1]), file_name
