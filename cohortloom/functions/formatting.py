"""Cell formatting for published tables. Numbers keep full precision until this final step."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_string, lit, when

from cohortloom.functions.columns import ColumnLike, as_column

SIGNIFICANCE_LEVEL = 0.05


def format_fixed(number: ColumnLike, decimals: int) -> Column:
    """Format a number to `decimals` places, rounding half away from zero. Null becomes 'NA'.

    Casting to eight decimal places first absorbs floating-point error, so 1.2499999999 rounds like 1.25.
    """
    number = as_column(number)
    decimal_text = F.round(number.try_cast("decimal(38,8)"), decimals).cast("string")
    overflow_fallback = format_string(f"%.{decimals}f", number.cast("double"))
    return when(number.isNull(), "NA").otherwise(
        coalesce(decimal_text, overflow_fallback)
    )


def cell(template: str, decimals: int = 0) -> Column:
    """Fill a template such as '{median} ({p25}, {p75})' with the numeric columns that it names."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(format_fixed(name, decimals))
    return concat(*parts)


def p_value_text(p_value: ColumnLike) -> Column:
    """Format a p-value to three decimal places, or as '<0.001'."""
    return when(as_column(p_value) < 0.001, "<0.001").otherwise(
        format_fixed(p_value, 3)
    )


def is_significant(
    p_value: ColumnLike = "p_value", alpha: float = SIGNIFICANCE_LEVEL
) -> Column:
    """Check whether a p-value is below `alpha`, with no multiple-testing correction. Nulls propagate."""
    return as_column(p_value) < alpha
