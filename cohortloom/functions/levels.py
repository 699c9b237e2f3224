"""Ordered categorical levels and display labels.

Both are stored in column metadata, which is preserved through filters, joins and Parquet round trips.
The first level is the reference level in models.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    create_map,
    get,
    lit,
    nullif,
    try_element_at,
    when,
)

from cohortloom.functions.columns import ColumnLike, as_column, quote_identifier


def restrict_to(value: ColumnLike, levels: Sequence[str]) -> Column:
    """Return the value if it exactly matches one of `levels`, otherwise null."""
    value = as_column(value)
    return when(value.isin(*levels), value)


def level_position(value: ColumnLike, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the value in `levels`, or null if it is not found."""
    return nullif(array_position(lit(list(levels)), as_column(value)), lit(0)).cast(
        "int"
    )


def recode(value: ColumnLike, mapping: Mapping) -> Column:
    """Look up the value in a small literal map. Return null if it is not found."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), value
    )


def bucketize(
    value: ColumnLike, edges: Sequence[float], levels: Sequence[str]
) -> Column:
    """Assign a number to one of the buckets defined by `edges`. Lower bounds are inclusive."""
    value = as_column(value)
    result = when(value >= edges[-1], levels[-1])
    for edge, level in zip(edges, levels[:-1], strict=True):
        result = result.when(value < edge, level)
    return result


def to_binary_factor(condition: Column, levels: Sequence[str]) -> Column:
    """Map false to the first level and true to the second. Nulls propagate."""
    return get(lit(list(levels)), condition.cast("int"))


def with_column_metadata(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]] | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Attach ordered levels and labels as column metadata, ignoring columns that are not in `df`.

    Values outside a column's levels become null.
    """
    levels, labels = levels or {}, labels or {}
    columns: list[ColumnLike] = []
    for field in df.schema:
        column = quote_identifier(field.name)
        metadata = {}
        if field.name in levels:
            column = restrict_to(column, levels[field.name])
            metadata = {"levels": list(levels[field.name])}
        if field.name in labels:
            metadata["label"] = labels[field.name]
        if metadata:
            column = as_column(column).alias(
                field.name, metadata={**field.metadata, **metadata}
            )
        columns.append(column)
    return df.select(*columns)


def get_levels(df: DataFrame, name: str) -> tuple[str, ...]:
    """Return a column's ordered levels, or an empty tuple if it has none."""
    return tuple(df.schema[name].metadata.get("levels", ()))


def get_label(df: DataFrame, name: str) -> str:
    """Return a column's display label, falling back to its name."""
    return df.schema[name].metadata.get("label", name)
