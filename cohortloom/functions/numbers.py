"""Numeric expressions that always represent missing or undefined values as null.

Spark orders NaN above every number, so an unhandled NaN would fall into the highest bucket of
every categorical variable.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from cohortloom.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite numbers and false for NaN or infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient, or null if the denominator is zero or the result is not finite."""
    return finite(try_divide(numerator, denominator))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(as_column(part) * 100.0, total)


def whole_number(value: ColumnLike) -> Column:
    """Cast an integral value to a decimal, which avoids scientific notation. Return null for other values."""
    value = as_column(value)
    return when(value == rint(value), value.try_cast("decimal(38,0)"))
