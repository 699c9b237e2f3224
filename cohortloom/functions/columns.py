"""Helpers for column references, null checks and sort keys."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, struct

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, including any dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, columns))


def sort_key(order_by: Iterable[ColumnLike]) -> Column:
    """Build a struct with fields `k0`, `k1`, ... that sorts by `order_by`, ascending with nulls first."""
    return struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(order_by)]
    )


def nulls_last(*columns: ColumnLike) -> list[Column]:
    """Return sort key expressions that order each column ascending with nulls last."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]
