"""Select, transform and rename columns in bulk."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from cohortloom.functions.columns import quote_identifier
from cohortloom.functions.names import clean_names
from cohortloom.functions.numbers import finite


def find_columns(
    df: DataFrame,
    *,
    prefix: str | tuple[str, ...] = "",
    suffix: str | tuple[str, ...] = "",
    containing: str = "",
    dtype: str | None = None,
    first: str | None = None,
    last: str | None = None,
    excluding: Iterable[str] = (),
) -> list[str]:
    """Return the names of the columns that match all given filters, in schema order.

    A tuple of prefixes or suffixes matches any of them; `first` and `last` define an inclusive column range.
    """
    columns = df.columns
    excluded = set(excluding)
    column_range = slice(
        columns.index(first) if first else None,
        columns.index(last) + 1 if last else None,
    )
    return [
        name
        for name, column_type in df.dtypes[column_range]
        if name.startswith(prefix)
        and name.endswith(suffix)
        and containing in name
        and dtype in (None, column_type)
        and name not in excluded
    ]


def map_columns(
    df: DataFrame,
    columns: Iterable[str],
    func: Callable[[Column], Column],
    name_template: str = "{}",
) -> DataFrame:
    """Apply `func` to each column, either in place or naming the result with a template such as '{}_index'."""
    return df.withColumns(
        {
            name_template.format(name): func(col(quote_identifier(name)))
            for name in columns
        }
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return map_columns(df, find_columns(df, dtype="double"), finite)


def mask_columns(
    df: DataFrame, columns_by_guard: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Set the listed columns to null in rows where their guard column is null."""
    for guard, columns in columns_by_guard.items():
        df = df.withColumns(
            {name: when(isnotnull(guard), col(name)) for name in columns}
        )
    return df


def rename_by_pattern(df: DataFrame, pattern: str, replacement: str = "") -> DataFrame:
    """Replace every match of a regular expression in every column name."""
    return df.toDF(*[re.sub(pattern, replacement, name) for name in df.columns])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Normalise display headers to unique snake_case column names."""
    return df.toDF(*clean_names(df.columns))
